"""Reporting coverage, gaps and late arrivals for the station network. Measured values are not used."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import integer_divide
from sensorlake.functions.times import (
    DAY_SECONDS,
    day_of,
    from_seconds,
    in_period,
    to_seconds,
)
from sensorlake.operators.ordered import (
    RunningAggregate,
    with_adjacent,
    with_running_aggregates,
)
from sensorlake.operators.readings import SERIES_KEY, filter_by_year

_DAY = timedelta(days=1)


def _filter_date_range(readings: DataFrame, start: date, end: date) -> DataFrame:
    if start > end:
        raise ValueError(f"The period starts on {start}, after its last day {end}.")
    return readings.filter(in_period(F.col("fecha"), start, end + _DAY))


def missing_days(readings: DataFrame, start: date, end: date) -> DataFrame:
    """Return the days from ``start`` to ``end`` (inclusive) on which no station reported."""
    date_col = "fecha_sin_observaciones"
    covered_days = (
        _filter_date_range(readings, start, end)
        .select(day_of(F.col("fecha")).alias(date_col))
        .distinct()
    )
    offsets = readings.sparkSession.range((end - start).days + 1, numPartitions=1)
    calendar = offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(date_col)
    )
    return calendar.join(covered_days, date_col, "left_anti").orderBy(date_col)


def hourly_coverage(readings: DataFrame, year: int) -> DataFrame:
    """Return a year's reading count, station count and percentage of readings for each hour of the day.

    All 24 hours are included, sorted by ascending percentage.
    """
    hourly_counts = (
        filter_by_year(readings, year)
        .groupBy(F.hour("fecha").alias("hora"))
        .agg(
            F.count("*").alias("lecturas"),
            F.count_distinct("estacion_id").alias("estaciones"),
        )
    )
    # A global aggregate returns one row with the hourly counts and their total, even if the year has no readings.
    summary = hourly_counts.agg(
        F.map_from_entries(
            F.collect_list(F.struct("hora", F.struct("lecturas", "estaciones")))
        ).alias("hours"),
        F.sum("lecturas").alias("total"),
    )
    hour_stats = F.try_element_at("hours", "hora")
    total = F.col("total")
    count = F.coalesce(hour_stats["lecturas"], F.lit(0))
    # Use integer arithmetic so that the percentage is rounded half up to two decimals exactly.
    basis_points = integer_divide(2 * 10_000 * count + total, 2 * total)
    return (
        summary.withColumn("hora", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "hora",
            count.alias("numero_observaciones"),
            F.coalesce(hour_stats["estaciones"], F.lit(0)).alias("numero_estaciones"),
            (basis_points / 100).alias("porcentaje_del_total"),
        )
        .orderBy("porcentaje_del_total", "hora")
    )


def station_gap_runs(
    readings: DataFrame, stations: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each station's runs of consecutive days without readings, clipped to ``start`` and ``end``."""
    station_ids = stations.select(F.col("id").alias("estacion_id"))
    reported_days = _filter_date_range(readings, start, end).select(
        "estacion_id", day_of(F.col("fecha")).alias("dia")
    )
    # Add a sentinel row per station on the day after the period to capture trailing gaps.
    days = (
        reported_days.distinct()
        .join(station_ids, "estacion_id")
        .unionByName(station_ids.withColumn("dia", F.lit(end + _DAY)))
    )
    prev_day = F.lag("dia").over(Window.partitionBy("estacion_id").orderBy("dia"))
    return (
        days.select(
            "estacion_id",
            F.coalesce(F.date_add(prev_day, 1), F.lit(start)).alias("desde"),
            F.date_sub("dia", 1).alias("hasta"),
        )
        .withColumn("dias", F.datediff("hasta", "desde") + 1)
        .filter(F.col("dias") > 0)
    )


def station_completeness(readings: DataFrame) -> DataFrame:
    """Return the modal reporting interval and the ratio of actual to expected timestamps per station and sensor."""
    second, gap = F.col("second"), F.col("gap")
    timestamps = readings.select(
        *SERIES_KEY, "id", to_seconds(F.col("fecha")).alias("second")
    )
    gap_counts = (
        with_adjacent(timestamps, SERIES_KEY, ["second", "id"], second)
        .withColumn("gap", second - F.col("previous"))
        .filter(gap.isNull() | (gap > 0))
        .groupBy(*SERIES_KEY, "gap")
        .agg(
            F.count("*").alias("times"),
            F.min(second).alias("first"),
            F.max(second).alias("last"),
        )
    )
    modal_interval = F.max_by(gap, F.when(gap.isNotNull(), F.struct("times", -gap)))
    expected_count = integer_divide(F.max("last") - F.min("first"), modal_interval) + 1
    return gap_counts.groupBy(*SERIES_KEY).agg(
        F.sum("times").alias("instantes"),
        from_seconds(F.min("first")).alias("primera"),
        from_seconds(F.max("last")).alias("ultima"),
        modal_interval.alias("intervalo_s"),
        F.max(gap).alias("mayor_hueco_s"),
        expected_count.alias("esperados"),
        (F.sum("times") / expected_count).alias("completitud"),
    )


def _with_max_loaded_time(readings: DataFrame) -> DataFrame:
    return with_running_aggregates(
        readings,
        ["estacion_id"],
        ["id"],
        latest=RunningAggregate("max", F.col("fecha")),
    )


def late_arrival_audit(readings: DataFrame) -> DataFrame:
    """Summarise late arrivals per station, measuring each reading's delay from the latest event time loaded so far."""
    delay = F.col("delay")
    return (
        _with_max_loaded_time(readings.select("estacion_id", "id", "fecha"))
        .withColumn("delay", to_seconds(F.col("latest")) - to_seconds(F.col("fecha")))
        .groupBy("estacion_id")
        .agg(
            F.count("*").alias("lecturas"),
            F.count_if(delay > 0).alias("tardias"),
            F.count_if(delay > DAY_SECONDS).alias("mas_de_un_dia"),
            F.count_if(delay > 7 * DAY_SECONDS).alias("mas_de_una_semana"),
            F.max(delay).alias("retraso_maximo_s"),
        )
    )


def flag_late_arrivals(readings: DataFrame) -> DataFrame:
    """Add a ``tardia`` flag for readings loaded after a reading from a later day at the same station."""
    is_late = day_of(F.col("latest")) > day_of(F.col("fecha"))
    return _with_max_loaded_time(readings).withColumn("tardia", is_late).drop("latest")
