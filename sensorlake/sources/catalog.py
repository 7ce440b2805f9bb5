"""Spark catalog tables with comments, for tools that look up data by name rather than by path."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.sources.files import Folder
from sensorlake.sources.tables import Table, Version

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_EXTERNAL_DATABASE = "sensorlake_archivos"


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach ``comments`` to the matching columns as metadata. Parquet files and the catalog preserve them."""
    columns = [
        (
            F.col(name).alias(name, metadata={"comment": comments[name]})
            if name in comments
            else name
        )
        for name in df.columns
    ]
    return df.select(*columns)


def store_table(
    df: DataFrame,
    name: str,
    comment: str,
    column_comments: Mapping[str, str],
    path: str | None = None,
) -> DataFrame:
    """Append ``df`` to a catalog table and return the table. A missing table is created with the schema of ``df``."""
    spark = df.sparkSession
    writer = with_comments(df, column_comments).write.format("parquet").mode("append")
    (writer.option("path", path) if path else writer).saveAsTable(name)
    spark.sql(
        "COMMENT ON TABLE IDENTIFIER(:name) IS :comment",
        {"name": name, "comment": comment},
    )
    return spark.table(name)


def get_external_table_name(spark: SparkSession, description: str) -> str:
    """Return an external table name in a dedicated database, which keeps these tables out of users' listings."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_EXTERNAL_DATABASE}")
    return f"{_EXTERNAL_DATABASE}.t_{hashlib.sha256(description.encode()).hexdigest()[:16]}"


def register_partitions(table: Table, version: Version, clustering: str = "") -> str:
    """Register a version's directories as partitions of an external table, and return that table's name.

    Versions with the same layout share the table, so reads must filter it with `build_partition_filter`.
    """
    spark = table.spark
    location = Folder(table.spark, table.path).address()
    columns_ddl = (
        StructType.fromJson(version.schema).toNullable().add("write", "string").toDDL()
    )
    layout = f"({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(_get_partition_columns(version))}) {clustering}"
    name = get_external_table_name(spark, f"{location} {layout}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {layout} LOCATION :address",
        {"address": location},
    )
    existing_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if new_specs := [
        _build_partition_spec(folder)
        for folder in version.folders
        if folder not in existing_partitions
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new_specs)}")
    return name


def build_partition_filter(version: Version) -> str:
    """Build a SQL predicate that matches exactly the version's directories, using only partition columns."""
    segments = ", ".join(
        f"'{column}=' || coalesce(string({column}), '{NULL_PARTITION}')"
        for column in _get_partition_columns(version)
    )
    return (
        f"concat_ws('/', {segments}) IN ({', '.join(map(repr, version.folders))})"
        if version.folders
        else "false"
    )


def _get_partition_columns(version: Version) -> list[str]:
    return ["write", version.partition_by] if version.partition_by else ["write"]


def _build_partition_spec(partition_path: str) -> str:
    pairs = (segment.split("=") for segment in partition_path.split("/"))
    assignments = (
        f"{column} = {'NULL' if value == NULL_PARTITION else repr(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
