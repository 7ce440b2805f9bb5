"""Impute a station's daily mean for days without readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.neighbours import nearest_stations
from sensorlake.operators.readings import station_days
from sensorlake.operators.regression import fit_residual_model
from sensorlake.operators.spatial import join_neighbour_days
from sensorlake.schemas import Model
from sensorlake.session import run_concurrently
from sensorlake.sources.scratch import materialize

_NEIGHBOURS = 6
_BACKFIT_ITERATIONS = 2
_FEATURES = ("vecinas", "antes", "despues", "entorno")


def impute_missing_days(model: Model, hold_out_every: int = 5) -> DataFrame:
    """Estimate the daily mean (``estimado``) for each day in a station's date range on which any station reported.

    The baseline is a station effect plus a network-wide day effect. A regression corrects it using
    the nearest stations' residuals and the station's own residuals on the surrounding days. Every
    ``hold_out_every``-th observed day is held out (``reservado``): its mean is excluded from the
    baseline, features and training, so the error on those days is out-of-sample. ``media_estacion``
    is the station mean, included as a naive benchmark.
    """
    daily, neighbours = run_concurrently(
        model["estaciones"].sparkSession,
        lambda: materialize(
            _with_baseline(
                _build_station_calendar(model["observaciones"], hold_out_every)
            )
        ),
        lambda: materialize(nearest_stations(model["estaciones"], _NEIGHBOURS)),
    )
    features = materialize(_with_features(daily, neighbours))
    residual_model = fit_residual_model(
        features.filter(F.col("residual").isNotNull()), _FEATURES, F.col("residual")
    )
    estimate = residual_model.predict(F.col("baseline")).alias("estimado")
    return features.select(
        "estacion_id", "dia", "observado", "reservado", estimate, "media_estacion"
    )


def _shrunk_mean(total: Column, count: Column) -> Column:
    """Return the mean shrunk towards zero by a pseudo-count of 1. Small samples are damped and empty ones give 0."""
    return F.coalesce(total, F.lit(0.0)) / (count + 1)


def _build_station_calendar(readings: DataFrame, hold_out_every: int) -> DataFrame:
    """Build a date spine over each station's date range. ``known`` is the daily mean, null if missing or held out."""
    station_window = Window.partitionBy("estacion_id").orderBy("dia")
    is_observed = F.col("day") == F.col("dia")
    return materialize(
        station_days(readings)
        .withColumns(
            {
                "reservado": F.row_number().over(station_window) % hold_out_every == 0,
                "until": F.coalesce(
                    F.date_sub(F.lead("dia").over(station_window), 1), "dia"
                ),
            }
        )
        .withColumn("day", F.explode(F.sequence("dia", "until")))
        .select(
            "estacion_id",
            F.col("day").alias("dia"),
            F.when(is_observed, F.col("promedio")).alias("observado"),
            (is_observed & F.col("reservado")).alias("reservado"),
            F.when(is_observed & ~F.col("reservado"), F.col("promedio")).alias("known"),
        )
    )


def _with_baseline(calendar: DataFrame) -> DataFrame:
    """Add a baseline by backfitting station effects (``level``) and day effects (``weather``).

    Alternating between the two avoids overestimating a station that reported only during warm weeks.
    """
    station_window = Window.partitionBy("estacion_id")
    known = F.col("known")
    daily = calendar.withColumn("level", F.avg(known).over(station_window))
    for _ in range(_BACKFIT_ITERATIONS):
        day_effects = (
            daily.filter(F.col("observado").isNotNull())
            .groupBy("dia")
            .agg(
                _shrunk_mean(F.sum(known - F.col("level")), F.count(known)).alias(
                    "weather"
                )
            )
        )
        daily = calendar.join(day_effects, "dia")
        daily = daily.withColumn(
            "level", F.avg(known - F.col("weather")).over(station_window)
        )
    baseline = F.col("level") + F.col("weather")
    return daily.withColumns(
        {
            "baseline": baseline,
            "residual": known - baseline,
            "media_estacion": F.avg(known).over(station_window),
        }
    )


def _with_features(daily: DataFrame, neighbours: DataFrame) -> DataFrame:
    residual = F.col("residual")
    neighbour_means = (
        join_neighbour_days(neighbours, daily.filter(residual.isNotNull()), "residual")
        .groupBy("estacion_id", "dia")
        .agg(_shrunk_mean(F.sum("vecina"), F.count("*")).alias("vecinas"))
    )
    station_window = Window.partitionBy("estacion_id").orderBy(F.unix_date("dia"))

    def mean_residual(*frames: tuple[int, int]) -> Column:
        windows = [station_window.rangeBetween(*frame) for frame in frames]
        total = sum(
            F.coalesce(F.sum(residual).over(window), F.lit(0.0)) for window in windows
        )
        return _shrunk_mean(
            total, sum(F.count(residual).over(window) for window in windows)
        )

    rolling = {
        "antes": mean_residual((-2, -1)),
        "despues": mean_residual((1, 2)),
        "entorno": mean_residual((-14, -1), (1, 14)),
    }
    return (
        daily.withColumns(rolling)
        .join(neighbour_means, ["estacion_id", "dia"], "left")
        .fillna(0.0, ["vecinas"])
    )
