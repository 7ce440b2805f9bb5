"""Generators of large synthetic tables for tests that check Spark execution metrics."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.scratch import spill_to_parquet


def generate_readings(
    spark: SparkSession,
    num_stations: int,
    readings_per_station: int,
    hours_apart: int = 1,
) -> DataFrame:
    """Generate readings for stations S0, S1, etc., starting on 1 March 2024, with values from 20 to 24."""
    return spill_to_parquet(
        spark.range(num_stations * readings_per_station, numPartitions=2).selectExpr(
            "id",
            f"concat('S', id % {num_stations}) AS estacion_id",
            "'01' AS sensor_id",
            "20D + pmod(hash(id), 5) AS valor",
            "'°C' AS unidad_medida",
            f"TIMESTAMP_NTZ '2024-03-01' + INTERVAL {hours_apart} HOURS * (id DIV {num_stations}) AS fecha",
        )
    )


def generate_stations(spark: SparkSession, num_stations: int) -> DataFrame:
    """Generate the stations referenced by `generate_readings`, evenly spaced along the equator."""
    columns = (
        "concat('S', id) AS id",
        "'ALFA' AS nombre",
        "1L AS municipio_id",
        "0D AS latitud",
        "id / 100 AS longitud",
    )
    return spill_to_parquet(
        spark.range(num_stations, numPartitions=1).selectExpr(*columns)
    )
