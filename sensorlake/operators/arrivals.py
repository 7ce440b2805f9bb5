"""Incremental deduplication against stored readings. Cost scales with the incoming batch, not the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import day_of
from sensorlake.operators.readings import READING_KEY
from sensorlake.operators.skew import hot_key_predicate
from sensorlake.session import is_broadcastable
from sensorlake.sources.scratch import spill_to_parquet
from sensorlake.sources.timeseries import MONTH_COLUMN


def prune_to_incoming_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored readings that ``incoming`` could duplicate, without shuffling them.

    The month list prunes partitions, the date range skips Parquet pages, and the day list filters the remaining
    rows. If the incoming station-days are small enough to broadcast, a semi join also drops other stations.
    """
    day = F.unix_date(day_of(F.col("fecha")))
    station_days = spill_to_parquet(
        incoming.select("estacion_id", day.alias("_day")).distinct()
    )
    month = F.unix_date(F.trunc(F.date_from_unix_date("_day"), "month"))
    days, months = station_days.agg(F.collect_set("_day"), F.collect_set(month)).first()
    if not days:
        return stored.limit(0)
    start, end = (
        F.date_from_unix_date(F.lit(bound)) for bound in (min(days), max(days) + 1)
    )
    in_range = (F.col("fecha") >= start.cast("timestamp_ntz")) & (
        F.col("fecha") < end.cast("timestamp_ntz")
    )
    if MONTH_COLUMN in stored.columns:
        in_range &= F.unix_date(MONTH_COLUMN).isin(months)
    pruned = stored.filter(in_range & day.isin(days))
    if is_broadcastable(station_days):
        pruned = pruned.withColumn("_day", day).join(
            F.broadcast(station_days), station_days.columns, "left_semi"
        )
    return pruned.select(*stored.columns)


def filter_new_records(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return rows with no stored match on ``keys``, which must include station and time. ``incoming`` must be distinct."""
    stored_keys = prune_to_incoming_days(stored, incoming).select(*keys)
    # Deduplicating adds a shuffle, which only pays off when a key is heavily duplicated.
    if (
        not is_broadcastable(stored_keys)
        and hot_key_predicate(stored_keys, keys) is not None
    ):
        stored_keys = stored_keys.distinct()
    return incoming.join(stored_keys, list(keys), "left_anti").select(*incoming.columns)
