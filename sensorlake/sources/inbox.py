"""Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark ignores files more than a week older than the newest one, which could skip late-arriving files.
_MAX_FILE_AGE = "36500d"


def create_inbox_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file exactly once, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a directory as a stream."""
    return create_inbox_reader(spark, schema, files_per_batch).parquet(folder)


def read_path_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` and ``length`` of the files in a directory without opening them."""
    schema = StructType.fromDDL(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return (
        create_inbox_reader(spark, schema, files_per_batch)
        .format("binaryFile")
        .load(folder)
        .select("path", "length")
    )
