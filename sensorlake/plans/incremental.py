"""Incrementally load a raw delivery into an existing model and its derived tables."""

from pyspark.sql import DataFrame

from sensorlake.operators import screening
from sensorlake.operators.corrections import apply_corrections
from sensorlake.operators.model_growth import missing_dimensions
from sensorlake.operators.outliers import PARENTS, OutlierConfig
from sensorlake.plans.ingest import QUARANTINE
from sensorlake.plans.merges import merge_readings, find_new_readings
from sensorlake.plans.model_tables import READINGS, DraftModel
from sensorlake.plans.snapshots import OutlierSnapshot
from sensorlake.schemas import DIMENSIONS, RAW_EXPORT_SCHEMA
from sensorlake.session import run_concurrently
from sensorlake.sources.files import Fingerprint
from sensorlake.sources.warehouse import Warehouse


def load_delivery(
    raw: DataFrame,
    warehouse: Warehouse,
    test: OutlierConfig,
    name: str,
    source: Fingerprint | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append new readings for known stations and return the outlier snapshot before and after refreshing it.

    The snapshot tracks which version of the readings it covers, so a run interrupted between the append and
    the refresh is completed by the next run, and reloading a delivery is a no-op. ``source`` is the fingerprint
    of the input that the stored model was originally built from.
    """
    warehouse.catalog().catch_up()
    parents = {table: warehouse.read(table) for table in PARENTS}
    snapshot = OutlierSnapshot(warehouse, test, source)
    outliers_before = snapshot.catch_up(parents)
    merge_readings(raw, parents, warehouse, name)
    return outliers_before, snapshot.catch_up(parents)


def load_into_model(
    raw: DataFrame, corrections: DataFrame, warehouse: Warehouse, name: str
) -> dict[str, DataFrame]:
    """Add a delivery's new places, stations, sensors and readings to the stored model, and return all six tables.

    Rows are corrected and validated as in a full load, and rejected rows are quarantined in ``cuarentena/<name>``.
    Existing readings are scanned only for the dates in the delivery. All new rows are staged and validated, then
    published with parent tables first to preserve referential integrity. Only missing rows are inserted, with
    deterministic ids, so a restart produces the same model and a rerun is a no-op.
    The outlier snapshot is also refreshed if one exists.
    """
    spark = warehouse.spark
    draft = DraftModel(warehouse, extend=True)
    warehouse.catalog().catch_up()
    readings, summary = screening.deduplicate_and_summarise(
        screening.screen(apply_corrections(raw, corrections), RAW_EXPORT_SCHEMA.names)
    )
    existing_dimensions = {table: warehouse.read(table) for table in DIMENSIONS}
    run_concurrently(
        spark,
        lambda: draft.write(
            missing_dimensions(screening.accepted(summary), existing_dimensions)
        ),
        lambda: draft.write({READINGS: find_new_readings(readings, warehouse)}),
        lambda: warehouse.table(f"{QUARANTINE}/{name}").replace(
            screening.rejected(summary)
        ),
    )
    tables = draft.publish()
    if snapshot := OutlierSnapshot.following(warehouse):
        snapshot.catch_up(tables)
    return tables
