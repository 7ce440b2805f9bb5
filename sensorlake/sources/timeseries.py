"""Time series storage for readings, organised by station and time.

Data is partitioned by month, bucketed by station, and sorted by station and time. A query for one station and period
therefore reads only one bucket of that period's partitions, and skips the other stations in it using Parquet
statistics. A per-station aggregation reads each station's rows in a single task and needs no shuffle.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import (
    TimestampLike,
    in_period,
    month_of,
    timestamp_ntz_literal,
)
from sensorlake.session import (
    estimate_size_bytes,
    get_shuffle_partitions,
    get_split_bytes,
)
from sensorlake.sources.catalog import (
    NULL_PARTITION,
    get_external_table_name,
    build_partition_filter,
    register_partitions,
)
from sensorlake.sources.files import Folder
from sensorlake.sources.tables import Table

MONTH_COLUMN = "mes"

# Document IDs make up most of the bytes. This codec halves their hex digits, which Snappy doesn't compress at all.
_CODEC = "zstd"
_MIN_BUCKETS = 4
# The largest bucket that a single task may read, measured in regular input splits.
_SPLITS_PER_BUCKET = 4


class _BucketedTable(Table):
    """A table written with the given number of ``buckets``, defaulting to that of the stored files, if any."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        series: str,
        time_col: str,
        buckets: int | None = None,
    ):
        super().__init__(spark, path, partition_by=MONTH_COLUMN)
        self._order = (series, time_col)
        self._buckets = buckets

    def buckets(self) -> int | None:
        return self._buckets or self.version().notes.get("buckets")

    def _save(self, df: DataFrame, path: str) -> dict[str, Any]:
        if not (buckets := self.buckets()):
            return super()._save(df, path)
        # Spark only supports bucketed writes to a catalog table. Dropping an external table leaves its files in place.
        name = get_external_table_name(self.spark, path)
        writer = (
            df.write.partitionBy(MONTH_COLUMN)
            .bucketBy(buckets, self._order[0])
            .sortBy(*self._order)
        )
        writer.saveAsTable(
            name, "parquet", path=Folder(self.spark, path).address(), compression=_CODEC
        )
        self.spark.sql(f"DROP TABLE {name}")
        return {"buckets": buckets}


class TimeSeriesStore:
    """Stores readings of many series, identified by the string column ``series`` and ordered by ``time_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        series: str = "estacion_id",
        time_col: str = "fecha",
    ):
        self.table = _BucketedTable(spark, path, series, time_col)
        self._spark = spark
        self._series = series
        self._time = time_col

    def arrange(
        self, readings: DataFrame, buckets: int | None = None, tasks: int | None = None
    ) -> DataFrame:
        """Add the month column, then range-partition and sort the readings into storage order.

        Tasks get equally sized ranges, so a skewed station is spread over many tasks and files. A row hash is the
        last partitioning key, which also splits a burst of readings with the same timestamp. Spark chooses the number
        of ``tasks`` unless it is given.
        """
        bucket = _bucket_id(F.col(self._series), buckets or self.table.buckets() or 1)
        sort_keys = [MONTH_COLUMN, bucket, self._series, self._time]
        return (
            readings.withColumn(MONTH_COLUMN, month_of(F.col(self._time)))
            .repartitionByRange(
                *([tasks] if tasks else []), *sort_keys, F.xxhash64(*readings.columns)
            )
            .sortWithinPartitions(*sort_keys)
        )

    def replace(
        self, readings: DataFrame, buckets: int | None = None, tasks: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``readings`` and return the stored rows. Later writes reuse the bucket count."""
        buckets = buckets or choose_bucket_count(readings)
        table = _BucketedTable(
            self._spark, self.table.path, self._series, self._time, buckets
        )
        return table.replace(self.arrange(readings, buckets, tasks))

    def months(self) -> list[str]:
        """Return the stored months as strings, newest first. The partition for null timestamps comes last."""
        return sorted(
            self.table.partitions(),
            key=lambda month: (month != NULL_PARTITION, month),
            reverse=True,
        )

    def read(self) -> DataFrame:
        """Return all readings, with the first day of their month as ``mes``."""
        return self.table.read()

    def read_months(self, months: list[str], series: str | None = None) -> DataFrame:
        """Return the readings in the given `months`, optionally filtered to one series."""
        readings = self.table.read_partitions(months)
        buckets = self.table.buckets()
        if series is not None and buckets and months:
            readings = readings.filter(
                _file_bucket_id() == _bucket_id(F.lit(series), buckets)
            )
        return readings.filter(self._is(series))

    def read_period(
        self, start: TimestampLike, end: TimestampLike, series: str | None = None
    ) -> DataFrame:
        """Return the readings from ``start`` (inclusive) to ``end`` (exclusive), optionally filtered to one series."""
        return self.read_months(self.months(), series).filter(self._within(start, end))

    def per_series(
        self,
        aggregate: Callable[[DataFrame], DataFrame],
        start: TimestampLike,
        end: TimestampLike,
        series: str | None = None,
    ) -> DataFrame:
        """Apply ``aggregate`` to the result of `read_period`. None of its groups may span more than one series.

        Each task reads a whole bucket, so its groups are complete and need no shuffle. An oversized bucket, such as
        that of a skewed station, is instead read by multiple tasks and shuffled as usual.
        """
        version = self.table.version()
        unbucketed_df = self.read_period(start, end, series)
        if not (self.table.buckets() and version.folders):
            return aggregate(unbucketed_df)
        bucket_clause = (
            f"CLUSTERED BY ({self._series}) INTO {self.table.buckets()} BUCKETS"
        )
        bucketed_df = self._spark.table(
            register_partitions(self.table, version, bucket_clause)
        )
        bucketed_df = bucketed_df.filter(build_partition_filter(version)).filter(
            self._within(start, end) & self._is(series)
        )
        if not (large_buckets := self._large_buckets(start, end)):
            return aggregate(bucketed_df)
        is_large = _file_bucket_id().isin(large_buckets)
        return aggregate(bucketed_df.filter(~is_large)).union(
            aggregate(unbucketed_df.filter(is_large))
        )

    def _large_buckets(self, start: TimestampLike, end: TimestampLike) -> list[int]:
        """Return the buckets whose files for the period are too large for one task. Reads only file sizes."""
        reader = self._spark.read.format("binaryFile").option(
            "basePath", self.table.path
        )
        files = reader.load(
            [f"{self.table.path}/{folder}" for folder in self.table.version().folders]
        )
        sizes = (
            files.filter(_build_month_filter(start, end))
            .groupBy(_file_bucket_id())
            .agg(F.sum("length").alias("bytes"))
        )
        large_buckets = sizes.filter(
            F.col("bytes") > _SPLITS_PER_BUCKET * get_split_bytes(self._spark)
        )
        return [bucket for bucket, _ in large_buckets.collect()]

    def _within(self, start: TimestampLike, end: TimestampLike) -> Column:
        return _build_month_filter(start, end) & in_period(
            F.col(self._time), start, end
        )

    def _is(self, series: str | None) -> Column:
        return F.lit(True) if series is None else F.col(self._series) == series


def choose_bucket_count(readings: DataFrame) -> int:
    """Choose about one bucket per input split, capped at the shuffle partition count but at least `_MIN_BUCKETS`."""
    spark = readings.sparkSession
    return max(
        min(
            estimate_size_bytes(readings) // get_split_bytes(spark),
            get_shuffle_partitions(spark),
        ),
        _MIN_BUCKETS,
    )


def _bucket_id(series: Column, buckets: int) -> Column:
    return F.pmod(F.hash(series), F.lit(buckets))


def _file_bucket_id() -> Column:
    """Parse the bucket ID from a file name like ``part-00000-5f3a_00003.c000.parquet``. Filtering on it prunes files."""
    return F.substring_index(
        F.substring_index(F.col("_metadata.file_name"), "_", -1), ".", 1
    ).cast("int")


def _build_month_filter(start: TimestampLike, end: TimestampLike) -> Column:
    month = F.col(MONTH_COLUMN)
    return (month >= month_of(timestamp_ntz_literal(start))) & (
        month.cast("timestamp_ntz") < timestamp_ntz_literal(end)
    )
