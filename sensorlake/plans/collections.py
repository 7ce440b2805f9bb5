"""Insert documents into migrated collections, enforcing schema validation and id uniqueness."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.grouping import first_per_group, union_by_name
from sensorlake.operators.skew import Load
from sensorlake.operators.validation import ACCEPTED, DUPLICATE_ID, FIELDS, validate
from sensorlake.plans.migrate import (
    REFUSED,
    append_once,
    open_id_index,
    open_time_series,
)
from sensorlake.schemas import INCOMING_DOCUMENT_SCHEMA
from sensorlake.session import run_concurrently
from sensorlake.sources.scratch import materialize
from sensorlake.sources.tables import Table
from sensorlake.sources.timeseries import MONTH_COLUMN
from sensorlake.sources.warehouse import Warehouse

ACCEPTED_TEXTS = "textos_aceptados"


class Collection:
    """A table of typed documents. ``entrega_id`` is the arrival sequence number, or null for migrated documents."""

    def __init__(self, table: Table, warehouse: Warehouse, *index_columns: str):
        self.table = table
        self.ids = open_id_index(table, warehouse, *index_columns)

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Apply the table's write layout to the documents."""
        return self.table.gather(documents)

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the collection with the given documents."""
        self.table.replace(self.arrange(documents))

    def holders(self, candidates: DataFrame) -> DataFrame:
        """Return ``_id`` and ``entrega_id`` of stored documents matching a candidate id, using an index-only lookup."""
        self.table.add_column("entrega_id", "long")
        return materialize(self.ids.find(candidates))


class ReadingCollection(Collection):
    """The time series collection, sorted by station and time. Its index also stores each document's month."""

    def __init__(self, warehouse: Warehouse):
        self._series = open_time_series(warehouse)
        super().__init__(self._series.table, warehouse, f"{MONTH_COLUMN} date")

    def arrange(self, documents: DataFrame) -> DataFrame:
        return self._series.arrange(documents)

    def replace(self, documents: DataFrame) -> None:
        load = Load.of(documents, ["_id"])
        self._series.replace(documents, tasks=load.tasks if load.is_heavy else None)


def open_collection(warehouse: Warehouse, name: str) -> Collection:
    """Open one of the six collections, whether or not its table exists."""
    return (
        ReadingCollection(warehouse)
        if name == "observaciones"
        else Collection(warehouse.table(name), warehouse)
    )


def insert_documents(incoming: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Insert documents into the existing collections and return the updated collections.

    A valid document is inserted if its ``_id`` is new and it is the earliest arrival with that id. Its raw JSON is
    saved in ``textos_aceptados``; all other documents go to ``documentos_rechazados`` with a rejection reason. Each
    table write is atomic and idempotent, so a rerun completes an interrupted run and otherwise writes nothing.

    The first insert after a migration builds each collection's id index. Later inserts read little beyond their own rows.
    """
    collections = {
        name: opened
        for name in FIELDS
        if (opened := open_collection(warehouse, name)).table.exists()
    }
    validated = materialize(validate(incoming, list(collections)))

    def deduplicate(name: str) -> DataFrame:
        candidates = validated.filter(
            (F.col("coleccion") == name) & (F.col("resultado") == ACCEPTED)
        )
        candidates = candidates.select(*FIELDS[name], "entrega_id")
        combined = union_by_name(
            [
                candidates.withColumn("is_new", F.lit(True)),
                collections[name].holders(candidates),
            ]
        )
        return materialize(
            first_per_group(
                combined, ["_id"], F.asc_nulls_first("is_new"), "entrega_id"
            )
        )

    def append_audit_rows(name: str, df: DataFrame) -> None:
        append_once(warehouse.table(name), df, validated)

    def insert_new_documents(name: str) -> None:
        new_documents = (
            deduped[name].filter("is_new").select(*FIELDS[name], "entrega_id")
        )
        if not new_documents.isEmpty():
            collections[name].table.append(collections[name].arrange(new_documents))
            collections[name].ids.catch_up()

    deduped = dict(
        zip(
            collections,
            run_concurrently(
                warehouse.spark, *(partial(deduplicate, name) for name in collections)
            ),
        )
    )
    accepted_ids = union_by_name(
        documents.select("entrega_id") for documents in deduped.values()
    )
    rejection_reason = F.coalesce(
        F.nullif("resultado", F.lit(ACCEPTED)), F.lit(DUPLICATE_ID)
    ).alias("resultado")
    audit = validated.select(
        *INCOMING_DOCUMENT_SCHEMA.names, rejection_reason, "campos"
    )
    run_concurrently(
        warehouse.spark,
        partial(
            append_audit_rows,
            REFUSED,
            audit.join(accepted_ids, "entrega_id", "left_anti"),
        ),
        partial(
            append_audit_rows,
            ACCEPTED_TEXTS,
            audit.join(accepted_ids, "entrega_id", "left_semi").drop(
                "resultado", "campos"
            ),
        ),
    )
    run_concurrently(
        warehouse.spark, *(partial(insert_new_documents, name) for name in collections)
    )
    return {name: collection.table.read() for name, collection in collections.items()}
