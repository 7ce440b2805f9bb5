"""Recurring temperature patterns: weekday-hour profiles, daily cycles and warm spells."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import FLOAT_TOLERANCE, exceeds
from sensorlake.operators.locations import with_location
from sensorlake.operators.readings import (
    filter_finite,
    plausible,
    station_days,
    summarise,
)
from sensorlake.schemas import Model

# Fitting three coefficients requires readings from at least three distinct hours.
_MIN_HOURS_FOR_CYCLE = 3


def weekday_hour_profile(model: Model) -> DataFrame:
    """Compute the mean and reading count per zone, weekday (Sunday is 0) and hour, across all years."""
    summary_df = summarise(
        filter_finite(model["observaciones"]),
        dia_semana=F.dayofweek("fecha") - 1,
        hora=F.hour("fecha"),
    )
    return (
        with_location(summary_df, model, "zona")
        .groupBy("zona_id", "zona_nombre", "dia_semana", "hora")
        .agg(
            (F.sum("suma") / F.sum("lecturas")).alias("temperatura_promedio"),
            F.sum("lecturas").alias("num_observaciones"),
        )
    )


def cyclic_patterns(model: Model) -> DataFrame:
    """Compare each `weekday_hour_profile` bucket with its zone's baseline and add moving averages by day and hour.

    The baseline is the unweighted mean of the zone's buckets, of which there are at most 168.
    Moving averages skip missing buckets and do not wrap around the week or the day.
    """
    mean = F.col("temperatura_promedio")
    zone_window = Window.partitionBy("zona_id")
    zone_mean = F.avg(mean).over(zone_window)
    zone_stddev = F.stddev_samp(mean).over(zone_window)

    def moving_average(order_col: str, partition_col: str) -> Column:
        return F.avg(mean).over(
            Window.partitionBy("zona_id", partition_col)
            .orderBy(order_col)
            .rowsBetween(-1, 1)
        )

    return (
        weekday_hour_profile(model)
        .select(
            "zona_nombre",
            "dia_semana",
            "hora",
            mean,
            "num_observaciones",
            zone_mean.alias("promedio_general"),
            (mean - zone_mean).alias("diferencia_promedio"),
            F.when(
                zone_stddev >= FLOAT_TOLERANCE, (mean - zone_mean) / zone_stddev
            ).alias("z_score"),
            moving_average("dia_semana", partition_col="hora").alias(
                "promedio_movil_dia"
            ),
            moving_average("hora", partition_col="dia_semana").alias(
                "promedio_movil_hora"
            ),
        )
        .orderBy("zona_nombre", "dia_semana", "hora")
    )


def _phase(hour: Column) -> Column:
    return hour * (2 * math.pi / 24)


def cycle_value(hour: Column) -> Column:
    """Predict the temperature at an hour of the day for a row joined to the output of `fit_station_cycles`."""
    return (
        F.col("nivel")
        + F.col("coseno") * F.cos(_phase(hour))
        + F.col("seno") * F.sin(_phase(hour))
    )


def fit_station_cycles(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit the daily cycle ``nivel + coseno * cos(w) + seno * sin(w)`` for each station by least squares.

    The fit only needs the count, mean and variance for each hour, so it is solved in closed form
    on at most 24 rows per station.
    """
    station_window = Window.partitionBy("estacion_id")
    count = F.col("count")
    hour = F.col("hour")
    mean = F.col("mean")

    def weighted_mean(column: Column) -> Column:
        return F.sum(count * column).over(station_window) / F.col("lecturas")

    terms = {"c": F.cos(_phase(hour)), "s": F.sin(_phase(hour)), "y": mean}
    cc, ss, cs, cy, sy = (F.col(pair) for pair in ("cc", "ss", "cs", "cy", "sy"))
    determinant = cc * ss - cs * cs
    fitted_df = (
        plausible(readings)
        .groupBy("estacion_id", F.hour("fecha").alias("hour"))
        .agg(
            F.count("*").alias("count"),
            F.avg("valor").alias("mean"),
            F.var_pop("valor").alias("variance"),
        )
        .withColumns(
            {
                "lecturas": F.sum(count).over(station_window),
                "hours": F.count("*").over(station_window),
            }
        )
        .filter(
            (F.col("lecturas") >= min_readings)
            & (F.col("hours") >= _MIN_HOURS_FOR_CYCLE)
        )
        .withColumns({name: term - weighted_mean(term) for name, term in terms.items()})
        .withColumns(
            {
                a + b: weighted_mean(F.col(a) * F.col(b))
                for a, b in ("cc", "ss", "cs", "cy", "sy")
            }
        )
        .withColumns(
            {
                "coseno": (cy * ss - sy * cs) / determinant,
                "seno": (sy * cc - cy * cs) / determinant,
            }
        )
        .withColumn(
            "nivel",
            weighted_mean(
                mean - F.col("coseno") * terms["c"] - F.col("seno") * terms["s"]
            ),
        )
    )
    squared_error = F.sum(count * (F.col("variance") + (mean - cycle_value(hour)) ** 2))
    return fitted_df.groupBy("estacion_id", "lecturas", "nivel", "coseno", "seno").agg(
        F.hypot("coseno", "seno").alias("amplitud"),
        F.sqrt(squared_error / F.col("lecturas")).alias("rmse"),
    )


def find_warm_spells(
    readings: DataFrame, quantile: float = 0.9, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a station's mean exceeds the given quantile of its daily means."""
    station_window = Window.partitionBy("estacion_id")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    spell_id = F.date_sub("dia", F.row_number().over(station_window.orderBy("dia")))
    return (
        station_days(readings)
        .withColumn("umbral", F.percentile("promedio", quantile).over(station_window))
        .filter(exceeds(F.col("promedio"), F.col("umbral")))
        .withColumn("spell", spell_id)
        .groupBy("estacion_id", "spell")
        .agg(
            F.min("dia").alias("desde"),
            F.max("dia").alias("hasta"),
            F.count("*").cast("int").alias("dias"),
            F.max("umbral").alias("umbral"),
            F.max("promedio").alias("promedio_maximo"),
        )
        .filter(F.col("dias") >= min_days)
        .drop("spell")
    )
