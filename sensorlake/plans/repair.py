"""Repair drift between the stored time series and the relational readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.documents import document_id
from sensorlake.functions.times import month_of
from sensorlake.operators.drift import Drift, map_documents_to_stations
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.integrity import find_duplicate_keys
from sensorlake.operators.prefilter import possible_matches, sparse_lookup
from sensorlake.operators.skew import repartition_for_aggregation, lookup_join
from sensorlake.plans.collections import ReadingCollection
from sensorlake.schemas import Model
from sensorlake.session import run_concurrently
from sensorlake.sources.key_index import KeyIndex
from sensorlake.sources.scratch import spill_to_parquet
from sensorlake.sources.timeseries import MONTH_COLUMN
from sensorlake.sources.warehouse import Warehouse

REMOVED = "documentos_retirados"
INSERTED = "documentos_repuestos"
STATIONS_WITHOUT_DOCUMENT = "estaciones_sin_documento"
ORPHAN_READINGS = "mediciones_sin_estacion"


def repair_time_series(model: Model, warehouse: Warehouse) -> DataFrame:
    """Reconcile the warehouse's ``mediciones`` with the model and return it. New rows have an ``observacion_id``.

    Documents that match a reading are left unchanged, as are orphan documents with no station, which are reported
    in ``mediciones_sin_estacion``. Stations missing from the ``estaciones`` collection are skipped and reported in
    ``estaciones_sin_documento``. Only month partitions with deletions are rewritten.

    Removed documents are archived unchanged in ``documentos_retirados``, and the source ids of inserted ones are
    logged in ``documentos_repuestos``, both under the pre-repair ``version`` of the series. The series is committed
    last and atomically, so an interrupted run leaves it unchanged and a retry overwrites those audit entries. If
    there is no drift, no new version is created.
    """
    collection = ReadingCollection(warehouse)
    stations = model["estaciones"]
    series = collection.table
    version = collection.table.version().number
    station_map = spill_to_parquet(
        map_documents_to_stations(stations, warehouse.read("estaciones"))
    )
    stored = series.read().select("estacion_id", "_id", "fecha")
    unmatched_station_ids = spill_to_parquet(
        stored.select("estacion_id")
        .distinct()
        .join(station_map, "estacion_id", "left_anti")
    )
    reports = {
        STATIONS_WITHOUT_DOCUMENT: stations.join(
            station_map, F.col("id") == F.col("codigo"), "left_anti"
        ),
        ORPHAN_READINGS: union_by_name(
            [
                sparse_lookup(stored, unmatched_station_ids, ["estacion_id"]),
                stored.filter("estacion_id IS NULL"),
            ]
        ),
    }
    drift, *_ = run_concurrently(
        warehouse.spark,
        lambda: Drift.between(series.read(), model["observaciones"], station_map),
        lambda: warehouse.replace_all(reports),
        collection.ids.catch_up,
    )
    to_delete, to_insert = run_concurrently(
        warehouse.spark,
        lambda: spill_to_parquet(drift.surplus()),
        lambda: assign_unused_ids(drift.missing(), collection.ids),
    )
    months = series.partitions_of(
        to_delete.withColumn(MONTH_COLUMN, month_of(F.col("fecha")))
    )
    if not months and to_insert.isEmpty():
        return series.read_unlisted(version, "observacion_id", "long")

    def write_audit_log(table_name: str, df: DataFrame) -> None:
        warehouse.table(table_name, "version").rewrite(
            df.withColumn("version", F.lit(version)), [str(version)]
        )

    partition_rows = series.read_partitions(months).drop(MONTH_COLUMN)
    removed = sparse_lookup(
        partition_rows, to_delete.select("_id"), ["_id"], "left_semi"
    )
    retained = sparse_lookup(
        partition_rows, to_delete.select("_id"), ["_id"], "left_anti"
    )
    arrival_number = (
        F.col("entrega_id")
        if "entrega_id" in removed.columns
        else F.lit(None).cast("long")
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_audit_log(
            REMOVED, removed.withColumn("entrega_id", arrival_number)
        ),
        lambda: write_audit_log(INSERTED, to_insert.select("_id", "observacion_id")),
    )
    # Ids are incompressible, so drop them from new documents before the shuffle and recompute them afterwards.
    arranged = collection.arrange(union_by_name([retained, to_insert.drop("_id")]))
    repaired = arranged.withColumn(
        "_id", F.when(F.isnull("intento"), F.col("_id")).otherwise(_candidate_id())
    )
    series.publish(
        series.draft(
            repaired.drop("intento"), replacing=months, unlisted=["observacion_id"]
        )
    )
    collection.ids.catch_up()
    return series.read_unlisted(version, "observacion_id", "long")


def _candidate_id() -> Column:
    return document_id("reparacion", F.concat_ws(":", "observacion_id", "intento"))


def assign_unused_ids(documents: DataFrame, id_index: KeyIndex) -> DataFrame:
    """Add an ``_id`` derived from ``observacion_id`` that is unique across stored and new documents.

    Colliding ids are regenerated until no collisions remain. ``intento`` counts each document's retries.
    """
    documents = documents.withColumn("intento", F.lit(0))
    while True:
        documents = spill_to_parquet(documents.drop("_id")).withColumn(
            "_id", _candidate_id()
        )
        colliding_ids = spill_to_parquet(
            id_index.find(documents)
            .select("_id")
            .union(_find_id_collisions(documents))
            .distinct()
        )
        if colliding_ids.isEmpty():
            return documents
        flagged = lookup_join(
            documents, colliding_ids.withColumn("again", F.lit(1)), ["_id"], "left"
        ).fillna(0, "again")
        documents = flagged.withColumn(
            "intento", F.col("intento") + F.col("again")
        ).drop("again")


def _find_id_collisions(documents: DataFrame) -> DataFrame:
    """Return ids assigned to more than one reading. Shuffles only hashes, then only the ids with duplicate hashes."""
    hashed = documents.select("_id", "observacion_id", F.xxhash64("_id").alias("hash"))
    duplicate_hashes = spill_to_parquet(
        repartition_for_aggregation(hashed.select("hash"), ["hash"])
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    return find_duplicate_keys(
        possible_matches(hashed, duplicate_hashes, ["hash"]).distinct(), ["_id"]
    ).select("_id")
