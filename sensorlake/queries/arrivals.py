"""File ingestion jobs, which read from an ``inbox`` directory instead of a data directory.

The ``follow_*`` jobs are streaming queries. Each ingests all unprocessed files, at most
``files_per_batch`` per micro-batch, and returns its output table. If ``every`` sets a trigger interval, such as
"1 minute", it keeps polling the inbox instead. A job restarted with the same ``out_dir`` resumes where it left off.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.outliers import OutlierConfig, monthly_fences
from sensorlake.plans import ingest
from sensorlake.queries import DEFAULT_YEAR
from sensorlake.schemas import (
    INCOMING_DOCUMENT_SCHEMA,
    RELATIONAL_SCHEMAS,
    TIME_SERIES_SCHEMA,
)
from sensorlake.sources.csv_files import CORRUPT_RECORD_COLUMN, read_raw_files
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.inbox import read_parquet_stream, read_path_stream
from sensorlake.sources.warehouse import Warehouse
from sensorlake.streaming.ingest import (
    DocumentIngestion,
    ExportIngestion,
    OutlierAlerts,
)
from sensorlake.streaming.summaries import (
    DailyAverages,
    LatestReadings,
    ReportingSessions,
    ZoneMovingMeans,
)


def load_staging(
    spark: SparkSession, inbox: str, out_dir: str, single_line: bool = False
) -> DataFrame:
    """Append new raw export CSV files to the staging table and quarantine malformed records.

    Large files are split across tasks. If no value contains a line break, set ``single_line`` to read them in one pass.
    """
    return ingest.load_staging(inbox, Warehouse(spark, out_dir), single_line)


def import_collection(
    spark: SparkSession, inbox: str, out_dir: str, collection: str = "observaciones"
) -> DataFrame:
    """Import exported documents as a typed collection. Each file contains one JSON array."""
    return ingest.import_collection(inbox, collection, Warehouse(spark, out_dir))


def follow_export(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Stream raw export CSV files into a table of deduplicated readings.

    Large files are split across tasks, as in `load_staging`.
    """

    def read_records(files: DataFrame) -> DataFrame:
        return read_raw_files(spark, dict(files.collect()), single_line)

    return ExportIngestion(Warehouse(spark, out_dir)).run(
        read_path_stream(spark, inbox, files_per_batch), every, read_records
    )


def follow_outliers(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each reading in incoming CSV files that falls outside its station's historical outlier fences."""

    def read_well_formed_records(files: DataFrame) -> DataFrame:
        return read_raw_files(spark, dict(files.collect())).filter(
            f"{CORRUPT_RECORD_COLUMN} IS NULL"
        )

    fences = monthly_fences(
        Dataset(spark, data_dir)["observaciones"], OutlierConfig(year)
    )
    alerts = OutlierAlerts(Warehouse(spark, out_dir), fences)
    return alerts.run(
        read_path_stream(spark, inbox, files_per_batch), every, read_well_formed_records
    )


def follow_documents(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate the reading documents in incoming Parquet files and append the valid ones to the time series."""
    stream = read_parquet_stream(
        spark, inbox, INCOMING_DOCUMENT_SCHEMA, files_per_batch
    )
    return DocumentIngestion(Warehouse(spark, out_dir)).run(stream, every)


def follow_daily_averages(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each station's daily mean, min, max and count from a Parquet stream of reading documents."""
    stream = read_parquet_stream(spark, inbox, TIME_SERIES_SCHEMA, files_per_batch)
    return DailyAverages(Warehouse(spark, out_dir)).run(stream, every)


def follow_latest_readings(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest reading per station and sensor from a Parquet stream of reading documents."""
    stream = read_parquet_stream(spark, inbox, TIME_SERIES_SCHEMA, files_per_batch)
    return LatestReadings(Warehouse(spark, out_dir)).run(stream, every)


def follow_reporting_sessions(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize a Parquet stream of reading documents into continuous reporting periods per station."""
    stream = read_parquet_stream(spark, inbox, TIME_SERIES_SCHEMA, files_per_batch)
    return ReportingSessions(Warehouse(spark, out_dir)).run(stream, every)


def follow_zone_means(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    data_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each zone's centred three-hour moving average from a Parquet stream of relational readings."""
    stream = read_parquet_stream(
        spark, inbox, RELATIONAL_SCHEMAS["observaciones"], files_per_batch
    )
    return ZoneMovingMeans(Warehouse(spark, out_dir), Dataset(spark, data_dir)).run(
        stream, every
    )
