"""Compare stations with their neighbours and interpolate temperatures onto a grid."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import FLOAT_TOLERANCE, exceeds
from sensorlake.operators.neighbours import (
    grid_points_within,
    neighbourhood_tiles,
    valid_station_positions,
)
from sensorlake.operators.readings import station_days, station_months
from sensorlake.operators.series_tiles import SeriesTile, compare_in_tiles
from sensorlake.operators.skew import force_shuffle_join
from sensorlake.schemas import Model
from sensorlake.session import get_shuffle_partitions
from sensorlake.sources.scratch import materialize

NEIGHBOUR_RADIUS_KM = 30.0


def daily_anomalies(readings: DataFrame) -> DataFrame:
    """Return each station's mean per ``dia`` and its deviation (``anomalia``) from the station's average daily mean."""
    station_mean = F.avg("promedio").over(Window.partitionBy("estacion_id"))
    daily = station_days(readings).select("estacion_id", "dia", "promedio")
    return daily.withColumn("anomalia", F.col("promedio") - station_mean)


def join_neighbour_days(
    pairs: DataFrame, daily: DataFrame, value_col: str
) -> DataFrame:
    """Expand each station pair to one row per neighbour ``dia``, with the neighbour's ``value_col`` as ``vecina``.

    Each neighbour's series is shuffled as one array and exploded only after repartitioning by ``estacion_id``, so
    grouping the result by station needs no further shuffle.
    """
    series_agg = F.collect_list(
        F.struct("dia", F.col(value_col).alias("vecina"))
    ).alias("series")
    series = daily.groupBy(F.col("estacion_id").alias("vecina_id")).agg(series_agg)
    by_station = pairs.join(series, "vecina_id").repartition(
        get_shuffle_partitions(daily.sparkSession), "estacion_id"
    )
    return by_station.select(*pairs.columns, F.inline("series"))


def neighbour_check(
    model: Model,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 3,
    threshold: float = 3.0,
    block: int = 256,
) -> DataFrame:
    """Flag station-days as ``sospechoso`` if their anomaly is more than ``threshold`` from the neighbours' median.

    Each series is split by calendar quarter and replicated once per nearby ``block`` of stations.
    A task computes one block's medians over all its neighbours, without materializing a row per pair.
    """

    def compute_neighbour_medians(tile: SeriesTile) -> Iterator[dict]:
        for query_idx, neighbours, _ in tile.neighbourhoods(radius_km):
            sorted_values = np.sort(tile.values[neighbours].T, axis=1)
            counts = np.count_nonzero(~np.isnan(sorted_values), axis=1)
            days = np.flatnonzero(
                (counts >= max(min_neighbours, 1)) & ~np.isnan(tile.values[query_idx])
            )
            yield {
                "estacion_id": tile.stations[[query_idx] * len(days)],
                "dia": tile.days[days],
                "anomalia": tile.values[query_idx, days],
                "vecinas": counts[days],
                "anomalia_vecinas": (
                    sorted_values[days, (counts[days] - 1) // 2]
                    + sorted_values[days, counts[days] // 2]
                )
                / 2,
            }

    anomalies = daily_anomalies(model["observaciones"])
    series = _pack_series(model, anomalies, "anomalia", F.trunc("dia", "quarter"))
    schema = "estacion_id string, dia date, anomalia double, vecinas long, anomalia_vecinas double"
    return (
        compare_in_tiles(
            neighbourhood_tiles(series, radius_km, block),
            compute_neighbour_medians,
            schema,
        )
        .withColumn("diferencia", F.col("anomalia") - F.col("anomalia_vecinas"))
        .withColumn("sospechoso", exceeds(F.abs("diferencia"), threshold))
    )


def neighbour_correlation(
    model: Model,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_days: int = 10,
    block: int = 256,
) -> DataFrame:
    """Return the correlation and mean difference of daily means for each nearby station pair, over shared days.

    Each task holds the series of about ``block`` stations per side and emits one row per pair.
    """

    def correlate(tile: SeriesTile) -> Iterator[dict]:
        for query_idx, neighbours, distances in tile.neighbourhoods(radius_km):
            overlap = ~np.isnan(tile.values[query_idx] + tile.values[neighbours])
            pairs = np.flatnonzero(
                (tile.stations[neighbours] > tile.stations[query_idx])
                & (overlap.sum(axis=1) >= min_days)
            )
            yield {
                "estacion_a": tile.stations[[query_idx] * len(pairs)],
                "estacion_b": tile.stations[neighbours[pairs]],
                "distancia_km": distances[pairs],
                **_pearson(
                    tile.values[query_idx],
                    tile.values[neighbours[pairs]],
                    overlap[pairs],
                ),
            }

    series = _pack_series(
        model, station_days(model["observaciones"]), "promedio", F.lit(0)
    )
    pair_schema = "estacion_a string, estacion_b string, distancia_km double"
    schema = f"{pair_schema}, dias long, correlacion double, diferencia_media double"
    return compare_in_tiles(
        neighbourhood_tiles(series, radius_km, block, block), correlate, schema
    )


def _pack_series(
    model: Model, daily: DataFrame, value_col: str, period: Column
) -> DataFrame:
    series = daily.withColumn("period", period).groupBy("estacion_id", "period")
    series = series.agg(
        F.collect_list(F.struct("dia", F.col(value_col).alias("value"))).alias("series")
    )
    return materialize(
        series.join(
            valid_station_positions(model["estaciones"]).select("estacion_id", "point"),
            "estacion_id",
        )
    )


def _pearson(
    x: np.ndarray, y: np.ndarray, overlap: np.ndarray
) -> dict[str, np.ndarray]:
    """Correlate ``x`` with each row of ``y`` over the ``overlap`` mask. The correlation is NaN if either is constant."""
    num_days = overlap.sum(axis=1)
    means = [np.where(overlap, values, 0).sum(axis=1) / num_days for values in (x, y)]
    x_centred, y_centred = (
        np.where(overlap, values - mean[:, None], 0)
        for values, mean in zip((x, y), means)
    )
    sum_squares = np.stack([(x_centred**2).sum(axis=1), (y_centred**2).sum(axis=1)])
    has_variance = sum_squares.min(axis=0) >= FLOAT_TOLERANCE**2 * np.maximum(
        num_days - 1, 1
    )
    correlation = (x_centred * y_centred).sum(axis=1) / np.where(
        has_variance, np.sqrt(sum_squares.prod(axis=0)), np.nan
    )
    return {
        "dias": num_days,
        "correlacion": correlation,
        "diferencia_media": means[0] - means[1],
    }


def temperature_grid(
    model: Model, radius_km: float = NEIGHBOUR_RADIUS_KM, points_per_degree: int = 10
) -> DataFrame:
    """Interpolate nearby stations' monthly means onto a grid, weighting by inverse squared distance.

    Distances are clamped to at least 1 km, so that a station on a grid point does not dominate the others.
    """
    weight = 1 / F.greatest("distancia_km", F.lit(1.0)) ** 2
    return (
        force_shuffle_join(
            grid_points_within(model["estaciones"], radius_km, points_per_degree)
        )
        .withColumn("weight", weight)
        .join(station_months(model["observaciones"]), "estacion_id")
        .groupBy("fila", "columna", "mes")
        .agg(
            F.count("*").alias("estaciones"),
            (F.sum(F.col("weight") * F.col("promedio")) / F.sum("weight")).alias(
                "temperatura"
            ),
        )
    )
