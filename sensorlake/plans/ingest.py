"""Ingest source files and raw rows into warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import dimensions, screening
from sensorlake.operators.integrity import raise_on_violations
from sensorlake.schemas import EXPORTED_SCHEMAS, RAW_EXPORT_SCHEMA, Model
from sensorlake.session import run_concurrently
from sensorlake.sources.csv_files import CORRUPT_RECORD_COLUMN, read_raw_files
from sensorlake.sources.inbox import read_path_stream
from sensorlake.sources.json_files import read_json_arrays
from sensorlake.sources.warehouse import Warehouse

STAGING = "datos_provisionales"
QUARANTINE = "cuarentena"
AMBIGUOUS_NAMES = "nombres_ambiguos"


def load_staging(
    export_dir: str, warehouse: Warehouse, single_line: bool = False
) -> DataFrame:
    """Incrementally load new CSV files into the staging table and return its well-formed rows.

    The file stream's checkpoint tracks processed files, so the load is idempotent. Corrupt records are written
    to a separate partition in the same pass; see `read_corrupt_records`. Large files are split across tasks,
    which is faster with ``single_line``. Set it only if no value contains a line break.
    """
    spark = warehouse.spark
    table = warehouse.table(STAGING, partition_by="estado")

    def read_records(file_sizes: dict[str, int]) -> DataFrame:
        parse_status = F.when(
            F.col(CORRUPT_RECORD_COLUMN).isNull(), "legible"
        ).otherwise("ilegible")
        return read_raw_files(spark, file_sizes, single_line).withColumn(
            "estado", parse_status
        )

    def load_batch(files: DataFrame, batch_id: int) -> None:
        table.append(read_records(dict(files.collect())), batch_id)

    writer = (
        read_path_stream(spark, export_dir)
        .writeStream.foreachBatch(load_batch)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{table.path}/_stream").awaitTermination()
    return table.read_partitions(["legible"], like=read_records({})).select(
        *RAW_EXPORT_SCHEMA.names
    )


def read_corrupt_records(warehouse: Warehouse) -> DataFrame:
    """Return the source file and raw text of each record with a wrong field count or an unparseable number."""
    return (
        warehouse.read(STAGING)
        .filter(F.col("estado") == "ilegible")
        .select("archivo", CORRUPT_RECORD_COLUMN)
    )


def import_collection(
    input_dir: str, collection: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite one of the six collections from files that each contain a JSON array, and return it."""
    documents = read_json_arrays(
        warehouse.spark, input_dir, EXPORTED_SCHEMAS[collection]
    )
    return warehouse.table(collection).replace(documents)


def load_readings(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated readings of a raw export with ids assigned. Invalid rows are quarantined."""
    screened = screening.screen(raw)
    readings, _ = run_concurrently(
        warehouse.spark,
        lambda: screening.build_fact(screened),
        lambda: warehouse.table(QUARANTINE).replace(screening.rejected(screened)),
    )
    return readings


def backfill_place_ids(
    raw: DataFrame, model: Model, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Add place ids to the raw rows. Ambiguous names are reported, and raise an error if ``strict`` is set."""
    ambiguous_names = warehouse.table(AMBIGUOUS_NAMES).replace(
        dimensions.find_ambiguous_names(raw, model)
    )
    if strict:
        raise_on_violations(ambiguous_names, "Some names match several places")
    return dimensions.backfill_keys(raw, model)
