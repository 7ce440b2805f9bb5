"""DataFrame helpers shared by the operators: Arrow UDF columns, bounded sampling and temporary work tables."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.llm.text import iter_batches
from sensorlake.llm.workers import tidy_task
from sensorlake.session import add_package_to_worker_path
from sensorlake.sources.scratch import new_scratch_path

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

Materializer = Callable[[DataFrame], DataFrame]


def add_computed_columns(
    df: DataFrame,
    column: Column | str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    portion: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``column`` in chunks of about ``portion`` bytes.

    Only that column is serialized to Python, and only once, regardless of downstream filters on the new columns.
    """
    add_package_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with tidy_task():
            for batch in batches:
                for chunk in iter_batches(batch, portion):
                    yield pa.RecordBatch.from_pydict(
                        dict(compute(chunk)), arrow_schema
                    ).to_struct_array()

    return df.select(
        *other_columns(df, *spark_schema.names), F.inline(F.array(compute_udf(column)))
    )


def doc_id_or_sentinel() -> Column:
    """Return ``doc_id`` as a long, replacing nulls with `NULL_ID_SENTINEL`."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def other_columns(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``df`` except ``names``, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column_named(name) for name in df.columns if name.lower() not in excluded]


def create_local_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it launches no tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, size: int, seed: int, *keys: str) -> DataFrame:
    """Uniformly sample at most ``size`` rows using a hash of ``keys``, ordered by that hash.

    The rows are prefiltered, so the final top-k merges only slightly more than ``size`` rows
    regardless of the number of tasks.
    """
    sample_key = seeded_fraction(seed, *keys)
    fraction = (size + 6 * math.sqrt(size) + 10) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(size)


def group_count(spark: SparkSession, total: float | None, group_size: float) -> int:
    """Return the number of groups of ``group_size`` needed to hold ``total``, with at least one per core."""
    return max(
        math.ceil((total or 0) / group_size), spark.sparkContext.defaultParallelism
    )


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that truncates a DataFrame's lineage by writing it to shared storage and reading it back.

    The tables are written to a new scratch directory, which is deleted when the context exits.
    """
    scratch_dir = new_scratch_path(spark, "work")
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
