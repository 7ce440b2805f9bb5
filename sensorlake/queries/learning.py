"""Machine learning queries on the readings: climate clustering, forecasting, imputation and fault scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import learning
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def cluster_station_climates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = 4,
) -> DataFrame:
    """Cluster stations into climate types by temperature and diurnal range."""
    readings_df = Dataset(spark, data_dir)["observaciones"]
    return learning.cluster_station_climates(
        readings_df, num_clusters, Warehouse(spark, out_dir)
    )


def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = "2024-10-01",
) -> DataFrame:
    """Train on the days before ``test_from`` and forecast each station's next-day mean over the test period."""
    readings_df = Dataset(spark, data_dir)["observaciones"]
    return learning.forecast_next_day(
        readings_df, date.fromisoformat(test_from), Warehouse(spark, out_dir)
    )


def impute_missing_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute each station's missing daily means, holding out every fifth observed day for evaluation."""
    return learning.impute_missing_days(
        Dataset(spark, data_dir), Warehouse(spark, out_dir)
    )


def learn_sensor_faults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a fault score for each reading based on season, hour, recent history and nearby stations."""
    return learning.train_and_score_sensor_faults(
        Dataset(spark, data_dir), Warehouse(spark, out_dir)
    )
