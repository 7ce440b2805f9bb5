"""The output folder of a job, which holds one `Table` per name."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import run_concurrently
from sensorlake.sources.files import Folder
from sensorlake.sources.folder_catalog import FolderCatalog
from sensorlake.sources.scratch import new_scratch_path
from sensorlake.sources.tables import Table


class Warehouse:
    """Named tables under one root folder, which defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.folder}/{name}"

    def is_at(self, folder: str) -> bool:
        """Return whether ``folder`` and the warehouse root resolve to the same location."""
        return (
            Folder(self.spark, folder).address()
            == Folder(self.spark, self.folder).address()
        )

    def section(self, name: str) -> "Warehouse":
        """Return a warehouse rooted at the given subfolder."""
        return Warehouse(self.spark, self.path(name))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named table, whose commits are synced to the `catalog`. ``partition_by`` only affects writes."""
        return Table(
            self.spark,
            self.path(name),
            partition_by,
            lambda table: self.catalog().follow(name, table),
        )

    def catalog(self) -> FolderCatalog:
        """Return the catalog that exposes this warehouse's published tables to SQL."""
        return FolderCatalog(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.table(name).read()

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the stored rows of each."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Seed each table with its initial data, skipping those that already exist."""
        self.replace_all(
            {name: df for name, df in tables.items() if not self.table(name).exists()}
        )

    def snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with a query result and register it as a temporary view."""
        stored_df = self.table(name).replace(df)
        stored_df.createOrReplaceTempView(name)
        return stored_df
