"""Read the latest readings of a stored time series without scanning its full history.

Month partitions are read newest first, in batches that start at one month and double in size, until every requested
station has enough readings. An active station needs only one partition. A long-inactive station still gets an exact
result, in a few iterations that scan at most twice as many partitions as necessary.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.grouping import top_per_group
from sensorlake.operators.series import newest_first
from sensorlake.sources.key_filters import build_in_filter, collect_keys_within_limit
from sensorlake.sources.scratch import spill_to_parquet
from sensorlake.sources.timeseries import TimeSeriesStore


def read_recent_for_station(
    store: TimeSeriesStore, station_id: str, count: int
) -> DataFrame:
    """Return a station's readings from enough recent months to include its latest ``count`` readings."""
    scanned_months = []
    for months in _doubling_batches(store.months()):
        scanned_months += months
        count -= len(store.read_months(months, station_id).select("fecha").take(count))
        if not count:
            break
    return store.read_months(scanned_months, station_id)


def read_latest_per_station(
    store: TimeSeriesStore, stations: DataFrame, count: int
) -> DataFrame:
    """Return the latest ``count`` readings for each ``estacion_id`` in ``stations``.

    Each iteration continues only with the stations that still need readings. Once few remain, their ids are
    pushed down as a filter. The files are sorted by station, so the scan skips the other stations' rows.
    """
    latest = store.read_months([])
    pending_stations = stations.select("estacion_id")
    for months in _doubling_batches(store.months()):
        pending_ids = collect_keys_within_limit(pending_stations)
        readings = store.read_months(months)
        if pending_ids == []:
            break
        readings = (
            readings.filter(build_in_filter("estacion_id", pending_ids))
            if pending_ids
            else readings
        )
        ranked = top_per_group(
            latest.unionByName(readings),
            ["estacion_id"],
            newest_first(),
            count,
            "posicion",
        )
        ranked = spill_to_parquet(
            ranked.join(stations.select("estacion_id"), "estacion_id", "left_semi")
        )
        latest = ranked.drop("posicion")
        pending_stations = stations.select("estacion_id").join(
            ranked.filter(F.col("posicion") == count), "estacion_id", "anti"
        )
    return latest


def _doubling_batches(months: list[str]) -> Iterator[list[str]]:
    return (
        months[2**step - 1 : 2 ** (step + 1) - 1]
        for step in range(len(months).bit_length())
    )
