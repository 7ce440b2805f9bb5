"""Forecast a station's daily mean one day ahead as a learned correction to the previous day's mean."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.readings import station_days
from sensorlake.operators.regression import LinearModel, fit_residual_model
from sensorlake.sources.scratch import materialize

_LOOKBACK_DAYS = (3, 7, 30)

FEATURES = (
    *(f"hacia_media_{span}_dias" for span in _LOOKBACK_DAYS),
    "dia_incompleto",
    "rango_inusual",
    "cambio_de_la_red",
    "desvio_de_la_red",
)


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Return ``observado``, ``anterior`` and the `FEATURES` for each station-day whose previous day has readings.

    Features use only earlier days. They capture mean reversion towards the station's rolling means,
    whether missing data or an unusual range makes the previous day less reliable, and network-wide
    changes, which separate weather from local noise.
    """
    window = Window.partitionBy("estacion_id").orderBy(F.unix_date("dia"))
    trailing_30d = window.rangeBetween(-30, -1)
    prev_mean = F.lag("promedio").over(window)
    daily_range = F.col("maximo") - F.col("minimo")
    reversions = {
        span: F.avg("promedio").over(window.rangeBetween(-span, -1)) - prev_mean
        for span in _LOOKBACK_DAYS
    }
    completeness = F.try_divide(
        F.lag("lecturas").over(window), F.avg("lecturas").over(trailing_30d)
    )
    range_ratio = (F.avg(daily_range).over(trailing_30d) + 1) / (
        F.lag(daily_range).over(window) + 1
    )
    station_features = materialize(
        station_days(readings)
        .select(
            "estacion_id",
            "dia",
            F.col("promedio").alias("observado"),
            F.when(F.datediff("dia", F.lag("dia").over(window)) == 1, prev_mean).alias(
                "anterior"
            ),
            *(
                reversion.alias(f"hacia_media_{span}_dias")
                for span, reversion in reversions.items()
            ),
            (F.greatest(1 - completeness, F.lit(0.0)) * reversions[7]).alias(
                "dia_incompleto"
            ),
            (F.greatest(1 - range_ratio, F.lit(0.0)) * reversions[7]).alias(
                "rango_inusual"
            ),
        )
        .filter(F.col("anterior").isNotNull())
    )
    network_features = station_features.groupBy(F.date_add("dia", 1).alias("dia")).agg(
        F.avg(F.col("observado") - F.col("anterior")).alias("cambio_de_la_red"),
        F.avg(
            F.col("observado") - F.col("anterior") - F.col("hacia_media_7_dias")
        ).alias("desvio_de_la_red"),
    )
    return station_features.join(network_features, "dia", "left").fillna(
        0.0, list(FEATURES)
    )


def train_forecaster(features: DataFrame, cutoff: date) -> LinearModel:
    """Fit the forecast model on the days before ``cutoff``."""
    return fit_residual_model(
        features.filter(F.col("dia") < cutoff),
        FEATURES,
        F.col("observado") - F.col("anterior"),
    )


def forecast(features: DataFrame, model: LinearModel, start: date) -> DataFrame:
    """Return the forecast (``pronostico``) and observed value for each station-day on or after ``start``."""
    return features.filter(F.col("dia") >= start).select(
        "estacion_id",
        "dia",
        "observado",
        "anterior",
        model.predict(F.col("anterior")).alias("pronostico"),
    )
