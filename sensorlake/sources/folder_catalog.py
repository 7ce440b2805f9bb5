"""A catalog database whose views always point to the latest version of a directory's tables.

The directory holds all the required metadata: each table's version record, with its schema and comments, and
``catalogo.json``, which lists the tables and the definitions of the views over them. No data is copied.

Each table is exposed as a view over an external table whose partitions are the table's directories. When a version is
published, its new directories are added as partitions that no view selects yet, and one ``ALTER VIEW`` then switches to
them. Spark resolves views and partitions from the catalog on every query, so all sessions see the switch without
``REFRESH TABLE``, and a running query keeps reading the version it started with.
"""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sensorlake.sources.catalog import build_partition_filter, register_partitions
from sensorlake.sources.files import Folder
from sensorlake.sources.tables import Table

_MANIFEST_FILE = "catalogo.json"


class FolderCatalog:
    """Catalog views for one directory. They persist in a metastore; without one, each process registers them once."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = folder
        self._folder = Folder(spark, folder)
        self.database = (
            f"modelo_{hashlib.sha256(self._folder.address().encode()).hexdigest()[:12]}"
        )

    def is_published(self) -> bool:
        """Return whether the directory has a catalog manifest."""
        return self._folder.has(_MANIFEST_FILE)

    def publish(self, tables: Sequence[str], views: Mapping[str, str]) -> None:
        """Write the manifest if it is missing. Views refer to the database as ``{model}``; tables need not exist yet."""
        if not self.is_published():
            self._folder.create_record(
                _MANIFEST_FILE, {"tables": list(tables), "views": dict(views)}
            )

    def register(self) -> str:
        """Create or update the database and all its views, and return the database name."""
        spark = self._spark
        manifest = self._folder.read_record(_MANIFEST_FILE)
        location = {"path": f"{self._folder.address()}/_catalogo"}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path", location
        )
        for name in manifest["tables"]:
            if (table := Table(spark, f"{self._path}/{name}")).exists():
                self._show(name, table)
        for name, query in manifest["views"].items():
            self._define(name, query.format(model=self.database))
        return self.database

    def follow(self, name: str, table: Table) -> None:
        """Point a table's view to its latest version, if the database is registered and the manifest lists the table."""
        if (
            self._is_registered()
            and name in self._folder.read_record(_MANIFEST_FILE)["tables"]
        ):
            self._show(name, table)

    def catch_up(self) -> None:
        """Resync the views to recover from a job that stopped between publishing a table and updating its view."""
        if self._is_registered():
            self.register()

    def _is_registered(self) -> bool:
        return self.is_published() and self._spark.catalog.databaseExists(self.database)

    def _show(self, name: str, table: Table) -> None:
        version = table.version()
        columns = ", ".join(
            f"`{column}`" for column in StructType.fromJson(version.schema).names
        )
        query = f"SELECT {columns} FROM {register_partitions(table, version)} WHERE {build_partition_filter(version)}"
        self._define(name, query, version.comment or "")

    def _define(self, name: str, query: str, comment: str = "") -> None:
        spark = self._spark
        view = f"{self.database}.{name}"
        if spark.catalog.tableExists(view):
            spark.sql(f"ALTER VIEW {view} AS {query}")
            spark.sql(
                f"ALTER VIEW {view} SET TBLPROPERTIES ('comment' = {_quote_literal(comment)})"
            )
        else:
            spark.sql(
                f"CREATE VIEW {view} COMMENT {_quote_literal(comment)} AS {query}"
            )


def _quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
