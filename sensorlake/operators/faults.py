"""Detect sequence-dependent sensor faults that IQR outlier detection misses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import exceeds
from sensorlake.functions.times import interval
from sensorlake.operators.ordered import (
    RunningAggregate,
    find_reading_runs,
    with_adjacent,
    with_running_aggregates,
)
from sensorlake.operators.readings import SERIES_KEY, filter_finite, plausible
from sensorlake.operators.skew import lookup_join
from sensorlake.sources.scratch import materialize

# Stuck-sensor thresholds for a run of equal values: maximum gap, minimum duration and minimum reading count.
STUCK_GAP = timedelta(hours=6)
STUCK_SPAN = timedelta(hours=3)
STUCK_READINGS = 3


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Return the timestamps at which a sensor has multiple distinct values, with the most recently loaded value."""
    return (
        filter_finite(readings)
        .groupBy(*SERIES_KEY, "fecha", "valor")
        .agg(F.count("*").alias("lecturas"), F.max("id").alias("id"))
        .groupBy(*SERIES_KEY, "fecha")
        .agg(
            F.sum("lecturas").alias("lecturas"),
            F.count("*").alias("valores"),
            F.min("valor").alias("minimo"),
            F.max("valor").alias("maximo"),
            F.max_by("valor", "id").alias("ultimo_valor"),
        )
        .filter(F.col("valores") > 1)
    )


def find_stuck_sensor_runs(
    readings: DataFrame,
    max_gap: timedelta = STUCK_GAP,
    min_span: timedelta = STUCK_SPAN,
    min_readings: int = STUCK_READINGS,
) -> DataFrame:
    """Return each sensor's runs of identical values that reach both ``min_span`` and ``min_readings``."""

    def with_label(df: DataFrame) -> DataFrame:
        return df.withColumn("label", F.col("valor"))

    return (
        find_reading_runs(
            filter_finite(readings), SERIES_KEY, with_label, max_gap, min_readings
        )
        .filter(F.col("hasta") - F.col("desde") >= interval(min_span))
        .select(
            "primera_id",
            *SERIES_KEY,
            F.col("label").alias("valor"),
            "desde",
            "hasta",
            "lecturas",
        )
    )


def detect_spikes(
    readings: DataFrame, threshold: float = 5.0, max_gap: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Return readings more than ``threshold`` above or below both adjacent readings, each within ``max_gap``."""
    ts, value = F.col("fecha"), F.col("valor")
    before = F.col("previous.valor")
    after = F.col("next.valor")
    is_spike = exceeds(value - F.greatest(before, after), threshold) | exceeds(
        F.least(before, after) - value, threshold
    )
    within_gap = (ts - F.col("previous.fecha") <= interval(max_gap)) & (
        F.col("next.fecha") - ts <= interval(max_gap)
    )
    finite_readings = filter_finite(readings).select("id", *SERIES_KEY, ts, value)
    return (
        with_adjacent(finite_readings, SERIES_KEY, ["fecha", "id"], F.struct(ts, value))
        .filter(is_spike & within_gap)
        .select(
            F.col("id").alias("observacion_id"),
            *SERIES_KEY,
            ts,
            value,
            before.alias("valor_anterior"),
            after.alias("valor_siguiente"),
            (value - (before + after) / 2).alias("salto"),
        )
    )


def sensor_agreement(
    readings: DataFrame, tolerance: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the bias and absolute error between near-simultaneous readings for each sensor pair at a station.

    Each ``sensor_a`` timestamp is matched to the nearest ``sensor_b`` timestamp within ``tolerance``,
    preferring the earlier on a tie. This as-of join sorts both sensors into one sequence and scans it in
    both directions, avoiding a pairwise join. A hot station's sequence is split across tasks to handle skew.
    """
    ts, max_gap = F.col("fecha"), interval(tolerance)
    # There are only a few sensor types, so the list collected per station is small.
    station_sensors = readings.select(*SERIES_KEY).distinct().groupBy("estacion_id")
    multi_sensor = station_sensors.agg(
        F.sort_array(F.collect_list("sensor_id")).alias("sensors")
    ).filter(F.size("sensors") > 1)
    timestamp_means = materialize(
        lookup_join(
            plausible(readings), multi_sensor, ["estacion_id"], derived_from=readings
        )
        .groupBy(*SERIES_KEY, "sensors", "fecha")
        .agg(F.avg("valor").alias("valor"))
    )
    pair_series = (
        timestamp_means.withColumn(
            "other", F.explode(F.array_remove("sensors", F.col("sensor_id")))
        )
        .withColumns(
            {
                "sensor_a": F.least("sensor_id", "other"),
                "sensor_b": F.greatest("sensor_id", "other"),
            }
        )
        .drop("sensors", "other")
    )
    reading_b = F.when(F.col("sensor_id") == F.col("sensor_b"), F.struct(ts, "valor"))
    aggs = {
        "earlier": RunningAggregate("max", reading_b),
        "later": RunningAggregate("min", reading_b, backwards=True),
    }
    earlier, later = map(F.col, aggs)
    later_is_nearer = earlier.isNull() | (later["fecha"] - ts < ts - earlier["fecha"])
    difference = F.col("valor") - F.col("nearest.valor")
    return (
        with_running_aggregates(
            pair_series, ["estacion_id", "sensor_a", "sensor_b"], ["fecha"], **aggs
        )
        .filter(reading_b.isNull())
        .withColumn("nearest", F.when(later_is_nearer, later).otherwise(earlier))
        .filter(F.abs(F.col("nearest.fecha") - ts) <= max_gap)
        .groupBy("estacion_id", "sensor_a", "sensor_b")
        .agg(
            F.count("*").alias("pares"),
            F.avg(difference).alias("sesgo"),
            F.avg(F.abs(difference)).alias("error_medio"),
            F.max(F.abs(difference)).alias("error_maximo"),
        )
    )
