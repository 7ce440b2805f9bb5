"""Temperature trends by zone, province and municipality.

Readings are pre-aggregated per station, so no task processes all readings of a zone. Single-zone
queries filter out the other stations' readings before aggregating.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import exceeds, round_half_up
from sensorlake.functions.times import day_of, month_of
from sensorlake.operators.locations import with_location, station_locations
from sensorlake.operators.outliers import OutlierConfig, fence_counts
from sensorlake.operators.readings import (
    summary_merge_aggregates,
    filter_finite,
    filter_by_year,
    plausible,
    station_months,
    summarise,
    summary_mean,
)
from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import Model

# Month names are padded to the length of the longest, September.
_MONTH_NAME_WIDTH = 9


def monthly_trend(model: Model, year: int, province: str, zone: str) -> DataFrame:
    """Compute a zone's monthly mean within a province and its change from the previous month with data.

    Name matching is case-insensitive. Only the displayed mean is rounded, so two months can show
    the same value and still have an up or down trend arrow.
    """
    in_province = F.upper("departamento_nombre") == F.upper(F.lit(province))
    locations = station_locations(model).where(
        in_province & (F.upper("zona_nombre") == F.upper(F.lit(zone)))
    )
    stations = locations.select("estacion_id", "zona_id", "zona_nombre")
    year_readings = filter_finite(filter_by_year(model["observaciones"], year)).select(
        "estacion_id", "fecha", "valor"
    )
    readings = lookup_join(
        year_readings, stations, ["estacion_id"], derived_from=model["estaciones"]
    )
    mean = F.col("mean")
    prev_mean = F.lag(mean).over(Window.partitionBy("zona_id").orderBy("month"))
    trend = (
        F.when(exceeds(mean, prev_mean), "↑")
        .when(exceeds(prev_mean, mean), "↓")
        .otherwise("→")
    )
    return (
        summarise(
            readings,
            zona_id=F.col("zona_id"),
            zona_nombre=F.col("zona_nombre"),
            month=month_of(F.col("fecha")),
        )
        .groupBy("zona_id", "zona_nombre", "month")
        .agg(
            (F.sum("suma") / F.sum("lecturas")).alias("mean"),
            F.sum("lecturas").alias("num_observaciones"),
            F.count("*").alias("num_estaciones"),
        )
        .select(
            "zona_nombre",
            F.year("month").alias("anio"),
            F.month("month").alias("mes"),
            F.rpad(F.date_format("month", "MMMM"), _MONTH_NAME_WIDTH, " ").alias(
                "nombre_mes"
            ),
            round_half_up(mean, 3).alias("temperatura_promedio"),
            "num_observaciones",
            "num_estaciones",
            prev_mean.alias("temperatura_mes_anterior"),
            (mean - prev_mean).alias("variacion_mensual"),
            trend.alias("tendencia"),
        )
        .orderBy("zona_nombre", "anio", "mes")
    )


def clean_monthly_trend(model: Model, config: OutlierConfig) -> DataFrame:
    """Compute the monthly mean per province and zone, both including and excluding outliers."""
    area_keys = ["departamento_id", "zona_id"]
    clean_mean = F.col("promedio_limpio")
    return (
        with_location(fence_counts(model["observaciones"], config), model)
        .groupBy(*area_keys, "mes")
        .agg(
            F.sum("lecturas").alias("lecturas"),
            F.sum("atipicas").alias("descartadas"),
            (F.sum("suma") / F.sum("lecturas")).alias("promedio_bruto"),
            F.try_divide(
                F.sum("suma_limpia"), F.sum("lecturas") - F.sum("atipicas")
            ).alias("promedio_limpio"),
        )
        .withColumn(
            "variacion_mensual",
            clean_mean
            - F.lag(clean_mean).over(Window.partitionBy(*area_keys).orderBy("mes")),
        )
    )


def location_rollup(model: Model) -> DataFrame:
    """Roll up monthly statistics by municipality, zone and province, and for the whole network (``red``)."""

    def location_struct(level: str, key: Column, name: Column) -> Column:
        return F.struct(
            F.lit(level).alias("nivel"),
            key.alias("lugar_id"),
            name.alias("lugar_nombre"),
        )

    levels = ("municipio", "zona", "departamento")
    locations = [
        location_struct(level, F.col(f"{level}_id"), F.col(f"{level}_nombre"))
        for level in levels
    ]
    group_keys = ["nivel", "lugar_id", "lugar_nombre", "mes"]
    return (
        with_location(
            station_months(model["observaciones"]), model, "zona", "departamento"
        )
        .select(
            "*",
            F.inline(
                F.array(*locations, location_struct("red", F.lit(None), F.lit(None)))
            ),
        )
        .groupBy(*group_keys)
        .agg(*summary_merge_aggregates(), F.count("*").alias("estaciones"))
        .select(
            *group_keys,
            "lecturas",
            "estaciones",
            summary_mean().alias("promedio"),
            "minimo",
            "maximo",
        )
    )


def zone_daily_extremes(model: Model) -> DataFrame:
    """Return each zone's daily maximum and minimum with station and time, and its stations' mean diurnal range.

    Ties are broken by earliest timestamp, then by smallest station code.
    """
    value = F.col("valor")
    warmest = F.min("warmest")
    coldest = F.min("coldest")
    station_extremes = (
        plausible(model["observaciones"])
        .groupBy("estacion_id", day_of(F.col("fecha")).alias("dia"))
        .agg(
            F.min(
                F.struct((-value).alias("negated"), "fecha", "estacion_id", value)
            ).alias("warmest"),
            F.min(F.struct(value, "fecha", "estacion_id")).alias("coldest"),
        )
    )
    return (
        with_location(station_extremes, model)
        .groupBy("zona_id", "dia")
        .agg(
            warmest["valor"].alias("maximo"),
            warmest["estacion_id"].alias("estacion_maximo"),
            warmest["fecha"].alias("fecha_maximo"),
            coldest["valor"].alias("minimo"),
            coldest["estacion_id"].alias("estacion_minimo"),
            coldest["fecha"].alias("fecha_minimo"),
            F.avg(F.col("warmest.valor") - F.col("coldest.valor")).alias(
                "amplitud_media"
            ),
        )
    )


def station_adjusted_trend(model: Model) -> DataFrame:
    """Estimate each zone's monthly mean by least squares with station fixed effects.

    Eliminating the station effects leaves one equation per zone and month. Spark aggregates the
    coefficients across stations, so NumPy only solves one months-by-months system per zone.
    """
    station_window = Window.partitionBy("estacion_id")
    monthly_means = station_months(model["observaciones"]).select(
        "estacion_id",
        "mes",
        "promedio",
        (F.col("promedio") - F.avg("promedio").over(station_window)).alias("deviation"),
        F.collect_list("mes").over(station_window).alias("months"),
    )
    coefficients = (
        with_location(monthly_means, model)
        .withColumn("other", F.explode("months"))
        .groupBy("zona_id", "mes", "other")
        .agg(
            F.sum(1 / F.size("months")).alias("link"),
            F.count("*").alias("estaciones"),
            F.avg("promedio").alias("promedio_simple"),
            F.sum("deviation").alias("deviation"),
        )
    )

    def solve_zone(zone_pdf: pd.DataFrame) -> pd.DataFrame:
        months = zone_pdf[zone_pdf["mes"] == zone_pdf["other"]].sort_values("mes")
        weights = (
            zone_pdf.pivot(index="mes", columns="other", values="link")
            .fillna(0.0)
            .to_numpy()
        )
        connected = weights > 0
        for _ in range(len(weights).bit_length()):
            connected = connected @ connected
        # The equations only determine differences within a connected component of months, so constrain its mean.
        mean_constraint = connected * weights.diagonal()[:, None]
        adjusted_means = np.linalg.solve(
            np.diag(weights.sum(axis=1)) - weights + mean_constraint,
            months["deviation"].to_numpy()
            + mean_constraint @ months["promedio_simple"].to_numpy(),
        )
        return months[["zona_id", "mes", "estaciones", "promedio_simple"]].assign(
            promedio_ajustado=adjusted_means
        )

    return coefficients.groupBy("zona_id").applyInPandas(
        solve_zone,
        "zona_id long, mes date, estaciones long, promedio_simple double, promedio_ajustado double",
    )
