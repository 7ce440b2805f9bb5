"""A directory of input tables: ``<name>.parquet`` files or directories, or tables written by a job."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import INPUT_SCHEMAS
from sensorlake.sources.csv_files import CORRUPT_RECORD_COLUMN
from sensorlake.sources.files import Fingerprint, Folder, fingerprint
from sensorlake.sources.tables import Table
from sensorlake.sources.timeseries import MONTH_COLUMN, TimeSeriesStore


class Dataset(Mapping[str, DataFrame]):
    """The tables of a data directory, keyed by name and lazily loaded with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stored_series(self) -> TimeSeriesStore | None:
        """Return the time-series store for ``mediciones``, or None if the table is not partitioned by month."""
        store = TimeSeriesStore(self._spark, f"{self._folder}/mediciones")
        return store if store.table.version().partition_by == MONTH_COLUMN else None

    def with_partitions(self, name: str) -> DataFrame:
        """Read a table including its month partition column, if it has one, to allow partition pruning."""
        table = self._stored(name)
        return (
            table.read() if table.version().partition_by == MONTH_COLUMN else self[name]
        )

    def fingerprint(self, *names: str) -> Fingerprint | None:
        """Return a fingerprint of these tables' location and current state, or None if any table is missing."""
        entries = [
            name
            for name in Folder(self._spark, self._folder).names()
            if name.removesuffix(".parquet") in names
        ]
        all_present = {entry.removesuffix(".parquet") for entry in entries} == set(
            names
        )
        return (
            fingerprint(self._spark, [f"{self._folder}/{entry}" for entry in entries])
            if all_present
            else None
        )

    def _stored(self, name: str) -> Table:
        """Return the stored table for ``name``. A migration stores its station documents as ``estaciones``."""
        stations = Table(self._spark, f"{self._folder}/estaciones")
        if (
            name == "estaciones_doc"
            and stations.exists()
            and "_id" in stations.read().columns
        ):
            return stations
        return Table(self._spark, f"{self._folder}/{name}")

    def _open(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        table = self._stored(name)
        if not table.exists():
            return self._spark.read.schema(schema).parquet(
                f"{self._folder}/{name}.parquet"
            )
        df = table.read()
        # A stored staging table also contains the quarantined corrupt records.
        valid_df = (
            df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull())
            if CORRUPT_RECORD_COLUMN in df.columns
            else df
        )
        return valid_df.select(*schema.names)

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)
