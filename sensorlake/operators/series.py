"""Per-station time series queries: latest readings, period averages and resampling."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import finite_or_null, round_half_even
from sensorlake.functions.times import (
    TimestampLike,
    day_of,
    from_hours,
    in_period,
    interval,
    to_hours,
)
from sensorlake.operators.grouping import top_per_group
from sensorlake.operators.ordered import RunningAggregate, with_running_aggregates
from sensorlake.operators.readings import plausible, summarise, summary_mean
from sensorlake.operators.skew import hot_key_predicate, force_shuffle_join, salted_join
from sensorlake.sources.scratch import materialize

_SUMMARY_AGGREGATES = {
    "lecturas": "sum",
    "suma": "sum",
    "minimo": "min",
    "maximo": "max",
}


def _filter_by_station(readings: DataFrame, station: str | None) -> DataFrame:
    """Filter to ``station``, or to all readings with a non-null station id if it is None."""
    station_id = F.col("estacion_id")
    return readings.filter(
        station_id.isNotNull() if station is None else station_id == station
    )


def newest_first(key: str = "_id") -> list[Column]:
    """Return sort expressions for descending timestamp, breaking ties by descending ``key``."""
    return [F.desc("fecha"), F.desc(key)]


def latest_readings(
    readings: DataFrame, station: str, count: int = 5, key: str = "_id"
) -> DataFrame:
    """Return the latest ``count`` readings for a station, newest first."""
    latest = (
        _filter_by_station(readings, station).orderBy(*newest_first(key)).limit(count)
    )
    return latest.select("fecha", "valor", "unidad_medida")


def latest_readings_with_station_name(
    readings: DataFrame,
    stations: DataFrame,
    station: str | None = None,
    count: int = 5,
    key: str = "_id",
) -> DataFrame:
    """Return the latest readings for one or every station, with its name. Unknown stations are dropped."""
    latest = top_per_group(
        _filter_by_station(readings, station),
        ["estacion_id"],
        newest_first(key),
        count,
        "posicion",
    )
    station_names = stations.select(
        F.col(key).alias("estacion_id"), F.col("nombre").alias("nombre_estacion")
    )
    return latest.join(station_names, "estacion_id").select(
        "estacion_id", "posicion", "fecha", "nombre_estacion", "valor", "unidad_medida"
    )


def _values_in_period(
    readings: DataFrame, start: TimestampLike, end: TimestampLike, station: str | None
) -> DataFrame:
    filtered = _filter_by_station(readings, station).filter(
        in_period(F.col("fecha"), start, end)
    )
    return filtered.withColumn("valor", finite_or_null(F.col("valor")))


def period_summary(
    readings: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    station: str | None = None,
) -> DataFrame:
    """Return the mean, min, max and count per station from ``start`` up to ``end``. The count includes null values."""
    return (
        _values_in_period(readings, start, end, station)
        .groupBy("estacion_id")
        .agg(
            round_half_even(F.avg("valor"), 2).alias("temperatura_promedio"),
            F.min("valor").alias("temperatura_minima"),
            F.max("valor").alias("temperatura_maxima"),
            F.count("*").alias("total_mediciones"),
        )
    )


def daily_average(
    readings: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    station: str | None = None,
) -> DataFrame:
    """Return `daily_means` sorted by station and day."""
    return daily_means(readings, start, end, station).orderBy("estacion_id", "fecha")


def daily_means(
    readings: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    station: str | None = None,
) -> DataFrame:
    """Return the mean and count per station and day from ``start`` up to ``end``. Days are YYYY-MM-DD strings."""
    return (
        _values_in_period(readings, start, end, station)
        .groupBy("estacion_id", day_of(F.col("fecha")).alias("fecha"))
        .agg(
            round_half_even(F.avg("valor"), 2).alias("temperatura_promedio"),
            F.count("*").alias("total_mediciones"),
        )
        .withColumn("fecha", F.col("fecha").cast("string"))
    )


def hourly_series(readings: DataFrame, max_missing_hours: int = 3) -> DataFrame:
    """Resample each station's readings to hourly means, filling short gaps by linear interpolation."""
    hourly = summarise(plausible(readings), hour=to_hours(F.col("fecha"))).withColumn(
        "valor", summary_mean()
    )
    window = Window.partitionBy("estacion_id").orderBy("hour")
    value = F.col("valor")
    step = F.col("step")
    hours_to_next = F.col("distance")
    hours_to_fill = F.when(
        hours_to_next - 1 <= max_missing_hours, hours_to_next - 1
    ).otherwise(0)
    is_interpolated = step > 0
    return (
        hourly.withColumns(
            {
                "distance": F.lead("hour").over(window) - F.col("hour"),
                "rise": F.lead(value).over(window) - value,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "estacion_id",
            from_hours(F.col("hour") + step).alias("hora"),
            F.when(is_interpolated, value + F.col("rise") * step / hours_to_next)
            .otherwise(value)
            .alias("valor"),
            F.when(is_interpolated, 0).otherwise(F.col("lecturas")).alias("lecturas"),
            is_interpolated.alias("interpolado"),
        )
    )


def rolling_day_stats(readings: DataFrame) -> DataFrame:
    """Return each plausible reading with its station's count, mean, min and max over the trailing 24 hours.

    If any (station, timestamp) key has too many rows for one task, the readings are pre-aggregated by
    that key and the results are joined back.
    """
    df = plausible(readings).select(
        F.col("id").alias("observacion_id"), "estacion_id", "fecha", "valor"
    )
    keys = ["estacion_id", "fecha"]
    if hot_key_predicate(df, keys) is None:
        agg_inputs = {
            "lecturas": F.lit(1),
            **dict.fromkeys(("suma", "minimo", "maximo"), F.col("valor")),
        }
        with_stats = _aggregate_trailing_day(df, agg_inputs)
    else:
        pre_aggregated = materialize(summarise(df, fecha=F.col("fecha")))
        rolling_stats = _aggregate_trailing_day(
            pre_aggregated, {name: F.col(name) for name in _SUMMARY_AGGREGATES}
        )
        with_stats = salted_join(df, force_shuffle_join(rolling_stats), keys)
    return with_stats.select(
        *df.columns, "lecturas", summary_mean().alias("promedio"), "minimo", "maximo"
    )


def _aggregate_trailing_day(
    df: DataFrame, agg_inputs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``agg_inputs`` per station over the 24 hours ending at each row.

    A sliding window frame would be recomputed for every row, in one task per station. Instead, split
    the window into today so far and the remainder of yesterday. Both are running aggregates, partitioned
    by station and day after shifting a copy of the rows forward by one day.
    """
    timestamp = F.col("fecha")
    is_today = F.col("today")
    exploded = (
        df.withColumn("today", F.explode(F.lit([True, False])))
        .withColumn(
            "fecha",
            F.when(is_today, timestamp).otherwise(
                timestamp + interval(timedelta(days=1))
            ),
        )
        .withColumn("dia", day_of(timestamp))
    )
    partial_aggs, merged_cols = {}, {}
    for name, aggregate in _SUMMARY_AGGREGATES.items():
        partial_aggs[f"{name}_today"] = today_agg = RunningAggregate(
            aggregate, F.when(is_today, agg_inputs[name])
        )
        partial_aggs[f"{name}_yesterday"] = RunningAggregate(
            aggregate, F.when(~is_today, agg_inputs[name]), backwards=True
        )
        merged_cols[name] = today_agg.merge(
            F.col(f"{name}_today"), F.col(f"{name}_yesterday")
        )
    # Yesterday's rows sort first on ties, which excludes readings exactly 24 hours earlier.
    totals = with_running_aggregates(
        exploded, ["estacion_id", "dia"], ["fecha", "today"], **partial_aggs
    )
    return totals.filter(is_today).withColumns(merged_cols)
