"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import is_finite
from sensorlake.functions.times import day_of, month_of
from sensorlake.operators.locations import with_zone
from sensorlake.operators.readings import filter_finite
from sensorlake.operators.screening import READING_COLUMNS
from sensorlake.schemas import Model

_PERCENTILES = (5, 25, 50, 75, 95)
_MERGE_GROUPS = 256


def _merge_group_key() -> Column:
    """Return a grouping key for a two-stage merge, so that no task receives a sketch from every other task."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def zone_quantiles(model: Model, accuracy: int = 1_000) -> DataFrame:
    """Estimate five percentiles per zone and month, with a relative rank error of at most ``1 / accuracy``."""
    readings = filter_finite(model["observaciones"]).select(
        "estacion_id", "fecha", "valor"
    )
    estimates = F.percentile_approx(
        "valor", [percent / 100 for percent in _PERCENTILES], accuracy
    )
    return (
        with_zone(readings, model)
        .groupBy("zona_id", month_of(F.col("fecha")).alias("mes"))
        .agg(
            F.count("*").alias("lecturas"),
            *(
                estimates[index].alias(f"p{percent:02d}")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def daily_station_sketches(readings: DataFrame, precision: int = 15) -> DataFrame:
    """Return the count (``lecturas``) and a HyperLogLog sketch of station ids per ``dia`` (standard error 0.6%)."""
    return readings.groupBy(day_of(F.col("fecha")).alias("dia")).agg(
        F.count("*").alias("lecturas"),
        F.hll_sketch_agg(F.xxhash64("estacion_id"), precision).alias("resumen"),
    )


def station_coverage(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into reading counts and approximate distinct stations per day, month and year."""
    period_starts = {
        "dia": F.col("dia"),
        "mes": F.trunc("dia", "month"),
        "anio": F.trunc("dia", "year"),
    }
    periods = [
        F.struct(F.lit(level).alias("nivel"), start.alias("desde"))
        for level, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "lecturas", "resumen")
        .groupBy("nivel", "desde")
        .agg(
            F.sum("lecturas").alias("lecturas"),
            F.hll_sketch_estimate(F.hll_union_agg("resumen")).alias("estaciones"),
        )
    )


def duplicate_rate(raw: DataFrame, precision: int = 16) -> DataFrame:
    """Estimate the fraction of duplicate raw rows per upper-cased province (standard error 0.4%)."""
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    reading_hash = F.xxhash64(
        *READING_COLUMNS, *(F.col(name).isNull() for name in READING_COLUMNS)
    )
    approx_distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        raw.groupBy("departamento", _merge_group_key())
        .agg(
            F.count("*").alias("filas"),
            F.hll_sketch_agg(reading_hash, precision).alias("sketch"),
        )
        .groupBy(F.upper("departamento").alias("departamento"))
        .agg(
            F.sum("filas").alias("filas"),
            F.least(approx_distinct, F.sum("filas")).alias("distintas"),
        )
        .withColumn("proporcion_duplicada", 1 - F.col("distintas") / F.col("filas"))
    )


def frequent_values(
    raw: DataFrame, min_support: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Return the values per sensor code whose estimated relative frequency is at least ``min_support``.

    For any input, the frequent-items sketch's count error is at most ``max_error`` times the sensor's row count.
    """
    # The sketch's error is below 4 * row count / number of tracked items.
    max_tracked = F.lit(math.ceil(4 / max_error))
    top_k = F.lit(math.ceil(1 / (min_support - max_error)))
    # Adding zero normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("valorobservado") + 0.0, max_tracked
    )
    top_items = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", "sketch", max_tracked),
        top_k,
    )
    return (
        raw.filter(
            F.col("codigosensor").isNotNull() & is_finite(F.col("valorobservado"))
        )
        .groupBy("codigosensor", _merge_group_key())
        .agg(F.count("*").alias("lecturas"), sketch.alias("sketch"))
        .groupBy("codigosensor")
        .agg(F.sum("lecturas").alias("lecturas"), top_items.alias("top"))
        .select(
            "codigosensor", F.inline("top").alias("valor", "frecuencia"), "lecturas"
        )
        .filter(F.col("frecuencia") >= min_support * F.col("lecturas"))
    )
