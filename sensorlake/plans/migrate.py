"""Migrate exported rows to the document model and validate incoming documents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import migration
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.validation import (
    ACCEPTED,
    reject_duplicate_ids,
    validate,
    validator_breaches,
)
from sensorlake.plans.ingest import QUARANTINE
from sensorlake.schemas import DIMENSIONS, TIME_SERIES_SCHEMA, Model
from sensorlake.session import run_concurrently, is_broadcastable
from sensorlake.sources.key_filters import build_key_filter
from sensorlake.sources.key_index import KeyIndex
from sensorlake.sources.scratch import materialize, spill_to_parquet
from sensorlake.sources.tables import Table
from sensorlake.sources.timeseries import TimeSeriesStore, choose_bucket_count
from sensorlake.sources.warehouse import Warehouse

CODE_MAP = "codigos"
BREACHES = "documentos_invalidos"
DOCUMENTS = "documentos"
REFUSED = "documentos_rechazados"
ID_INDEXES = "indices_de_id"


def open_time_series(warehouse: Warehouse) -> TimeSeriesStore:
    """Return the warehouse's time series store of reading documents."""
    return TimeSeriesStore(warehouse.spark, warehouse.path("mediciones"))


def open_id_index(table: Table, warehouse: Warehouse, *columns: str) -> KeyIndex:
    """Return a document table's ``_id`` index, which also covers ``entrega_id`` and the given columns."""
    path = warehouse.path(f"{ID_INDEXES}/{table.path.rpartition('/')[2]}")
    return KeyIndex(table, path, ", ".join(["_id string", "entrega_id long", *columns]))


def prune_by_arrival_numbers(table: Table, rows: DataFrame) -> DataFrame:
    """Return a superset of the stored documents whose ``entrega_id`` appears in ``rows``.

    Arrival numbers increase monotonically, so Parquet statistics let the scan skip files from other deliveries.
    """
    return table.read().filter(build_key_filter(rows, "entrega_id"))


def append_once(table: Table, rows: DataFrame, delivery: DataFrame) -> None:
    """Idempotently append rows from a delivery, skipping arrival numbers already in the table."""
    if table.exists():
        rows = rows.join(
            prune_by_arrival_numbers(table, delivery), "entrega_id", "left_anti"
        )
    table.append(rows)


def migrate_dimensions(exported: Model, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the five dimension collections without their legacy codes, plus the code-to-id mapping ``codigos``."""
    dimensions_with_ids = migration.identify_dimensions(exported)
    collections = {
        name: migration.drop_fields(
            migration.remap_references(documents, name, dimensions_with_ids)
        )
        for name, documents in dimensions_with_ids.items()
    }
    code_map = union_by_name(
        documents.select(
            F.lit(name).alias("coleccion"), F.col("codigo").cast("string"), "_id"
        )
        for name, documents in dimensions_with_ids.items()
    )
    return warehouse.replace_all({**collections, CODE_MAP: code_map})


def migrate_readings(
    exported: Model, warehouse: Warehouse, unique_codes: bool = False
) -> DataFrame:
    """Overwrite the time series with the readings that have a valid date, and quarantine the rest.

    Ids are derived from a reading's full content, unless ``unique_codes`` guarantees that
    ``codigo`` is unique, which avoids a shuffle.
    """
    raw_readings = exported["observaciones"]
    coerced = migration.coerce_dates(raw_readings)
    if not is_broadcastable(raw_readings):
        # Materialize so later passes don't reparse the export. Only quarantined rows need the raw date string.
        coerced = spill_to_parquet(
            coerced.withColumn(
                "fecha_texto", F.when(F.col("fecha").isNull(), F.col("fecha_texto"))
            )
        )

    def write_time_series() -> DataFrame:
        valid_readings = coerced.filter(F.col("fecha").isNotNull()).select(
            *raw_readings.columns
        )
        remapped = migration.remap_references(
            valid_readings, "observaciones", migration.identify_dimensions(exported)
        )
        if unique_codes:
            documents = migration.assign_document_ids(remapped, "observaciones")
        else:
            documents = migration.assign_ids_by_content(
                remapped, "observaciones", raw_readings.columns
            )
        return open_time_series(warehouse).replace(
            documents.select(*TIME_SERIES_SCHEMA.names),
            choose_bucket_count(raw_readings),
        )

    invalid_readings = coerced.filter(F.col("fecha").isNull()).drop("fecha")
    stored, _ = run_concurrently(
        warehouse.spark,
        write_time_series,
        partial(warehouse.table(QUARANTINE).replace, invalid_readings),
    )
    return stored


def migrate_to_documents(
    exported: Model, warehouse: Warehouse, unique_codes: bool = False
) -> dict[str, DataFrame]:
    """Migrate all six collections and return them as stored.

    Documents that fail validation are retained as historical data and reported in
    ``documentos_invalidos``. Ids are derived from the content, so the output is deterministic.
    """
    dimensions, readings = run_concurrently(
        warehouse.spark,
        partial(migrate_dimensions, exported, warehouse),
        partial(migrate_readings, exported, warehouse, unique_codes),
    )
    collections = {
        **{name: dimensions[name] for name in DIMENSIONS},
        "observaciones": readings,
    }
    warehouse.table(BREACHES).replace(validator_breaches(collections))
    return collections


def enforce_rules(incoming: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store valid incoming documents, quarantine the rest, and return each document's validation result.

    ``documentos`` is partitioned by collection and keeps the full document text, including extra fields.
    Arrival numbers already in the target table are skipped, so reruns are idempotent. Existing ids are
    looked up in an index, so the read cost of a small delivery is roughly independent of the table size.
    """
    validated = materialize(
        validate(incoming).select(*incoming.columns, "_id", "resultado", "campos")
    )
    documents_table = warehouse.table(DOCUMENTS, partition_by="coleccion")
    is_accepted = F.col("resultado") == ACCEPTED
    id_index = open_id_index(documents_table, warehouse, "coleccion string")
    results = reject_duplicate_ids(
        validated, id_index.find(validated.filter(is_accepted))
    )

    def write_accepted() -> None:
        append_once(
            documents_table,
            results.filter(is_accepted).drop("resultado", "campos"),
            validated,
        )
        id_index.catch_up()

    rejected = results.filter(~is_accepted).drop("_id")
    run_concurrently(
        warehouse.spark,
        write_accepted,
        partial(append_once, warehouse.table(REFUSED), rejected, validated),
    )
    return results.select("entrega_id", "coleccion", "resultado", "campos")
