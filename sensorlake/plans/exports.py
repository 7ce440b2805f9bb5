"""Write and read CSV and JSON exports of the relational model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.migration import to_export_format
from sensorlake.schemas import EXPORTED_SCHEMAS, RELATIONAL_SCHEMAS, Model
from sensorlake.session import run_concurrently
from sensorlake.sources.csv_files import read_csv, read_model_csv, write_csv
from sensorlake.sources.exports import VersionedExport
from sensorlake.sources.json_files import read_json, write_json


def _export_model(
    spark: SparkSession,
    model: Model,
    path: str,
    write_table: Callable[[DataFrame, str], None],
) -> None:
    with VersionedExport(spark, path).new_edition() as export_dir:
        run_concurrently(
            spark,
            *(
                partial(write_table, model[name], f"{export_dir}/{name}")
                for name in RELATIONAL_SCHEMAS
            ),
        )


def export_csv(spark: SparkSession, model: Model, path: str) -> None:
    """Overwrite the export at ``path`` with one directory of semicolon-delimited CSV files per table."""
    _export_model(spark, model, path, partial(write_csv, separator=";"))


def read_csv_export(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the model tables from the current CSV export."""
    export_dir = VersionedExport(spark, path).current()
    return {
        name: read_model_csv(spark, f"{export_dir}/{name}", schema)
        for name, schema in RELATIONAL_SCHEMAS.items()
    }


def export_json(spark: SparkSession, model: Model, path: str) -> None:
    """Overwrite the export at ``path`` with one directory of JSON documents per table, renaming keys to codes."""
    _export_model(
        spark,
        model,
        path,
        lambda df, table_dir: write_json(to_export_format(df), table_dir),
    )


def read_json_export(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the collections from the current JSON export."""
    export_dir = VersionedExport(spark, path).current()
    return {
        name: read_json(spark, f"{export_dir}/{name}", schema)
        for name, schema in EXPORTED_SCHEMAS.items()
    }


def read_json_lines(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the current JSON export as unparsed lines, which is sufficient for counting documents."""
    export_dir = VersionedExport(spark, path).current()
    return {name: spark.read.text(f"{export_dir}/{name}") for name in EXPORTED_SCHEMAS}


def save_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV report at ``path`` with a query result and return the saved rows."""
    with VersionedExport(df.sparkSession, path).new_edition() as export_dir:
        write_csv(df, export_dir)
    return read_csv(df.sparkSession, export_dir, df.schema)
