"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job loses the table. Here every
write goes to a new folder, and a small version manifest then lists the active folders::

    readings/write=v1-5f3a/mes=2024-01-01/part-00000.parquet
    readings/_versions/00000001.json

Readers always see a consistent snapshot, never a partial write, and a job may read the table that
it is rewriting. A table supports one writer at a time. Nothing is ever deleted.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.sources.files import Folder


@dataclass(frozen=True)
class Version:
    """The manifest of a table snapshot. Version 0 represents a table that has never been written."""

    number: int = 0
    schema: dict[str, Any] | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    comment: str | None = None
    last_batch: int = -1
    notes: dict[str, Any] = field(default_factory=dict)

    def noting(self, **metadata: Any) -> "Version":
        """Return a copy with ``metadata`` added to its notes, for the next job. Later versions don't inherit it."""
        return replace(self, notes=self.notes | metadata)


class Table:
    """A stored table, optionally partitioned by one date, integer or plain-word column.

    A change may carry a rising ``batch`` number, which is published together with the rows. A change
    whose number the table has reached already is skipped, so a restarted job applies none twice.
    ``published`` is called with the table after every change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        on_publish: Callable[["Table"], None] = lambda table: None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._published = on_publish
        self._records = Folder(spark, f"{path}/_versions")
        self._latest = Version()

    def version(self, number: int | None = None) -> Version:
        """Return the published version with the given number, or the latest by default."""
        if number is not None:
            return (
                Version(**self._records.read_record(_manifest_name(number)))
                if number
                else Version()
            )
        cached_number = self._latest.number
        # Version numbers are contiguous, so an exponential search finds the latest without listing a long history.
        upper_bound = cached_number + 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        num_newer = bisect_left(
            range(cached_number + 1, upper_bound), True, key=self._lacks
        )
        if num_newer:
            self._latest = self.version(cached_number + num_newer)
        return self._latest

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.version().number > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch with this ID has already been committed."""
        return self.version().last_batch >= batch

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the latest version, or the given earlier or draft version."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in version.folders)
        ).select(*schema.names)

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``like`` if it doesn't exist yet."""
        return (
            self.read() if self.exists() else empty_dataframe(self.spark, like.schema)
        )

    def draft(
        self,
        df: DataFrame,
        comment: str | None = None,
        replacing: list[str] | None = None,
        batch: int | None = None,
        unlisted: Sequence[str] = (),
    ) -> Version:
        """Stage the table's next version, so that it can be read and validated before `publish`.

        ``df`` overwrites the whole table, or only the partitions listed in ``replacing``.
        The ``unlisted`` columns are written to the files but left out of the table schema; see `read_unlisted`.
        """
        base = self.version()
        retained_folders = []
        listed_df = df.drop(*unlisted)
        if replacing is not None:
            replaced_suffixes = tuple(
                f"/{self.partition_by}={value}" for value in replacing
            )
            retained_folders = [
                folder
                for folder in base.folders
                if not folder.endswith(replaced_suffixes)
            ]
        if retained_folders:
            self._check_fit(listed_df, base)
        write_folder = f"write=v{base.number + 1}-{uuid4().hex[:12]}"
        notes = self._save(df, f"{self.path}/{write_folder}")
        new_folders = [write_folder]
        if self.partition_by:
            entries = Folder(self.spark, f"{self.path}/{write_folder}").names()
            new_folders = [
                f"{write_folder}/{entry}"
                for entry in entries
                if entry.startswith(f"{self.partition_by}=")
            ]
        return Version(
            number=base.number + 1,
            schema=listed_df.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=retained_folders + new_folders,
            comment=comment or base.comment,
            last_batch=base.last_batch if batch is None else batch,
            notes=notes,
        )

    def publish(self, version: Version) -> None:
        """Commit a draft as the latest version. Fails if the table has changed since the draft was staged."""
        self._records.create_record(_manifest_name(version.number), asdict(version))
        self._latest = version
        self._published(self)

    def replace(self, df: DataFrame, comment: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self.publish(self.draft(df, comment))
        return self.read()

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to the table."""
        self.rewrite(df, [], batch)

    def rewrite(
        self, df: DataFrame, partitions: list[str], batch: int | None = None
    ) -> None:
        """Drop the given partitions and append ``df``. Existing files in other partitions are untouched."""
        if batch is None or not self.has_batch(batch):
            self.publish(self.draft(df, replacing=partitions, batch=batch))

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column to a published table if it is missing. It is null in all existing rows."""
        version = self.version()
        if (
            version.schema
            and name not in (schema := StructType.fromJson(version.schema)).names
        ):
            self.publish(
                replace(
                    version,
                    number=version.number + 1,
                    schema=schema.add(name, data_type).jsonValue(),
                )
            )

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted({folder.rpartition("=")[2] for folder in self.version().folders})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df`` as strings. There is one per folder, so the list is small."""
        values = df.select(self.partition_by).distinct()
        return [
            row[0]
            for row in values.select(F.col(self.partition_by).cast("string")).collect()
        ]

    def read_partitions(
        self, partitions: list[str], like: DataFrame | None = None
    ) -> DataFrame:
        """Read only the folders of the given partitions. With ``like``, handle a missing table as `read_or_empty` does."""
        if like is not None and not self.exists():
            return empty_dataframe(self.spark, like.schema)
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        version = self.version()
        folders = [
            folder
            for folder in version.folders
            if folder.partition("/")[2] in partition_names
        ]
        return self.read(replace(version, folders=folders))

    def read_added(self, since_version: int) -> DataFrame:
        """Read the active folders that were added after ``since_version``."""
        old_folders = set(self.version(since_version).folders)
        version = self.version()
        return self.read(
            replace(
                version,
                folders=[
                    folder for folder in version.folders if folder not in old_folders
                ],
            )
        )

    def read_unlisted(self, since_version: int, name: str, data_type: str) -> DataFrame:
        """Read all rows, with an unlisted column from the folders added after ``since_version``. It is null elsewhere."""
        old_folders = set(self.version(since_version).folders)
        version = self.version()
        earlier = replace(
            version,
            folders=[folder for folder in version.folders if folder in old_folders],
        )
        extended_schema = (
            StructType.fromJson(version.schema).add(name, data_type).jsonValue()
        )
        added = replace(
            version,
            schema=extended_schema,
            folders=[folder for folder in version.folders if folder not in old_folders],
        )
        return self.read(added).unionByName(
            self.read(earlier), allowMissingColumns=True
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each partition is written as few files. Large partitions are still split."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def compact(self) -> None:
        """Compact the small files left by appends into fewer large ones. Row order is not preserved."""
        table = Table(
            self.spark, self.path, self.version().partition_by, self._published
        )
        table.replace(table.gather(self.read()))

    def superseded_folders(self) -> list[str]:
        """List the folders that the latest version doesn't reference, for a retention job to remove between writes."""
        active_folders = {folder.partition("/")[0] for folder in self.version().folders}
        write_folders = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("write=")
        ]
        return [
            f"{self.path}/{name}"
            for name in write_folders
            if name not in active_folders
        ]

    def _lacks(self, number: int) -> bool:
        return not self._records.has(_manifest_name(number))

    def _save(self, df: DataFrame, path: str) -> dict[str, Any]:
        """Write ``df`` to a new folder and return the metadata that its readers need."""
        df.write.parquet(path, partitionBy=self.partition_by)
        return {}

    def _check_fit(self, df: DataFrame, base: Version) -> None:
        """Raise if the partitioning or the schema of ``df`` is incompatible with the files of ``base``."""
        if base.partition_by != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {base.partition_by}, not by {self.partition_by}."
            )
        columns = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(base.schema)
        }
        if columns != dict(df.dtypes):
            raise ValueError(
                f"{self.path} has the columns {columns}, not {dict(df.dtypes)}."
            )


def _manifest_name(number: int) -> str:
    return f"{number:08d}.json"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    columns = [
        F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    ]
    return spark.range(0).select(*columns).limit(0)
