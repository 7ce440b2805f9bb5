"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so a lost one costs only its running tasks.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import is_local, is_broadcastable
from sensorlake.sources.files import Folder
from sensorlake.sources.tables import empty_dataframe


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory. Falls back to a temporary directory in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/sensorlake-{context.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Intended for the state of iterative algorithms."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def spill_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spill_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Spill ``df`` once, partitioned by ``flag_col``, so the true and false rows are read and sized separately."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "rows")
    schema = df.drop(flag_col).schema
    df.write.parquet(path, partitionBy=flag_col)
    written = Folder(spark, path).names()
    return tuple(
        (
            spark.read.schema(schema).parquet(f"{path}/{partition}")
            if partition in written
            else empty_dataframe(spark, schema)
        )
        for partition in (f"{flag_col}=true", f"{flag_col}=false")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse: as a checkpoint if it is known to be small, otherwise as Parquet."""
    return checkpoint(df) if is_broadcastable(df) else spill_to_parquet(df)
