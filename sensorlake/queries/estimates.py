"""Approximate aggregations with known error bounds, for data too large to count or sort exactly."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import sketches
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five temperature percentiles per zone and month."""
    return sketches.zone_quantiles(Dataset(spark, data_dir))


def approx_station_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct station counts per day, month and year."""
    daily_sketches_df = sketches.daily_station_sketches(
        Dataset(spark, data_dir)["observaciones"]
    )
    return sketches.station_coverage(
        Warehouse(spark, out_dir).table("estaciones_por_dia").replace(daily_sketches_df)
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw export's duplicate rate per province without shuffling its rows."""
    return sketches.duplicate_rate(Dataset(spark, data_dir)["datos_provisionales"])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values per sensor type to reveal error sentinels and coarse resolution."""
    return sketches.frequent_values(Dataset(spark, data_dir)["datos_provisionales"])
