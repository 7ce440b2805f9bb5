"""Training jobs that persist their results, along with evaluation metrics where ground truth is available."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import climates, fault_scores, forecasting, imputation
from sensorlake.operators.regression import LinearModel, compute_error_metrics
from sensorlake.schemas import Model
from sensorlake.sources.warehouse import Warehouse

CLIMATE_CENTRES = "centros_climaticos"
FORECAST_MODEL = "modelo_pronostico"
FORECASTS = "pronosticos"
FORECAST_ERRORS = "errores_pronostico"
COMPLETED_SERIES = "serie_completa"
IMPUTATION_ERRORS = "errores_imputacion"
FAULT_MODEL = "modelo_fallos"


def save_model(model: LinearModel, name: str, warehouse: Warehouse) -> None:
    """Save a trained model, overwriting any existing model with the same name."""
    warehouse.table(name).replace(model.to_rows(warehouse.spark))


def load_model(name: str, warehouse: Warehouse) -> LinearModel:
    """Load a model saved by `save_model`."""
    return LinearModel.from_rows(warehouse.read(name))


def cluster_station_climates(
    readings: DataFrame, num_clusters: int, warehouse: Warehouse
) -> DataFrame:
    """Assign each station to a climate cluster and save the cluster centroids."""
    clustered = climates.cluster_climates(
        climates.station_climates(readings), num_clusters
    )
    by_cluster = clustered.groupBy("grupo", "centro_promedio", "centro_amplitud")
    warehouse.table(CLIMATE_CENTRES).replace(
        by_cluster.agg(F.count("*").alias("estaciones"))
    )
    return clustered


def forecast_next_day(
    readings: DataFrame, test_start: date, warehouse: Warehouse
) -> DataFrame:
    """Train on the days before ``test_start`` and forecast the remaining days with the saved model.

    Error metrics are saved for both the model and a persistence baseline (the previous day's value).
    """
    features = forecasting.build_forecast_features(readings)
    save_model(
        forecasting.train_forecaster(features, test_start), FORECAST_MODEL, warehouse
    )
    forecasts = forecasting.forecast(
        features, load_model(FORECAST_MODEL, warehouse), test_start
    )
    metrics = compute_error_metrics(forecasts, "observado", ["pronostico", "anterior"])
    return warehouse.replace_all({FORECASTS: forecasts, FORECAST_ERRORS: metrics})[
        FORECASTS
    ]


def impute_missing_days(model: Model, warehouse: Warehouse) -> DataFrame:
    """Estimate every station-day, and save the imputed series and the error metrics on the holdout days."""
    estimates = imputation.impute_missing_days(model)
    imputed_series = estimates.select(
        "estacion_id",
        "dia",
        F.coalesce("observado", "estimado").alias("promedio"),
        F.col("observado").isNull().alias("es_estimado"),
    )
    metrics = compute_error_metrics(
        estimates.filter("reservado"), "observado", ["estimado", "media_estacion"]
    )
    warehouse.replace_all(
        {COMPLETED_SERIES: imputed_series, IMPUTATION_ERRORS: metrics}
    )
    return estimates.drop("media_estacion")


def train_and_score_sensor_faults(model: Model, warehouse: Warehouse) -> DataFrame:
    """Train and save an anomaly detection model, then score every reading with it."""
    features = fault_scores.build_hourly_features(model)
    anomaly_model = fault_scores.fit_anomaly_model(features)
    save_model(anomaly_model, FAULT_MODEL, warehouse)
    return fault_scores.score_readings(model["observaciones"], features, anomaly_model)
