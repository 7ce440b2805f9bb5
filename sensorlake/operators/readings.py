"""Common reading filters and per-station summaries used by downstream analyses.

Summaries use map-side partial aggregation before the shuffle and have at most one row per station
and hour, day or month. Downstream data volume per station is therefore bounded by the number of
periods, regardless of how many readings it reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import is_finite
from sensorlake.functions.times import day_of, in_year, month_of
from sensorlake.schemas import TEMPERATURE_RANGE

# Columns that identify a time series.
SERIES_KEY = ("estacion_id", "sensor_id")

# Deduplication key for readings. The column order is also the sort order used to assign IDs.
READING_KEY = ("estacion_id", "fecha", "sensor_id", "valor", "unidad_medida")


def filter_finite(readings: DataFrame) -> DataFrame:
    """Return readings with a finite value, including sentinel values that indicate faults."""
    return readings.filter(is_finite(F.col("valor")))


def plausible(readings: DataFrame) -> DataFrame:
    """Return readings within the plausible air temperature range."""
    return readings.filter(F.col("valor").between(*TEMPERATURE_RANGE))


def filter_by_year(readings: DataFrame, year: int) -> DataFrame:
    """Return readings from the given calendar year."""
    return readings.filter(in_year(F.col("fecha"), year))


def summarise(readings: DataFrame, **periods: Column) -> DataFrame:
    """Aggregate readings by station and the named periods into ``lecturas``, ``suma``, ``minimo`` and ``maximo``."""
    return readings.groupBy(
        "estacion_id", *(period.alias(name) for name, period in periods.items())
    ).agg(
        F.count("*").alias("lecturas"),
        F.sum("valor").alias("suma"),
        F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"),
    )


def summary_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up `summarise` rows, keeping the same column names."""
    return [
        F.sum("lecturas").alias("lecturas"),
        F.sum("suma").alias("suma"),
        F.min("minimo").alias("minimo"),
        F.max("maximo").alias("maximo"),
    ]


def summary_mean() -> Column:
    """Compute the mean from a summary row's sum and count."""
    return F.try_divide("suma", "lecturas")


def station_days(readings: DataFrame) -> DataFrame:
    """Summarise plausible readings per station and day (``dia``), adding the mean as ``promedio``."""
    return summarise(plausible(readings), dia=day_of(F.col("fecha"))).withColumn(
        "promedio", summary_mean()
    )


def station_months(readings: DataFrame) -> DataFrame:
    """Summarise plausible readings per station and month (``mes``), adding the mean as ``promedio``."""
    return summarise(plausible(readings), mes=month_of(F.col("fecha"))).withColumn(
        "promedio", summary_mean()
    )
