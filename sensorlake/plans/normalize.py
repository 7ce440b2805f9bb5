"""Normalize a raw export into the stored relational model."""

from pyspark.sql import DataFrame

from sensorlake.operators import screening
from sensorlake.operators.corrections import apply_corrections
from sensorlake.operators.dimensions import build_dimensions
from sensorlake.operators.locations import observation_locations, station_locations
from sensorlake.plans.ingest import QUARANTINE
from sensorlake.plans.model_tables import READINGS, DraftModel, assign_reading_ids
from sensorlake.schemas import RAW_EXPORT_SCHEMA, RELATIONAL_SCHEMAS, Model
from sensorlake.session import run_concurrently
from sensorlake.sources.timeseries import MONTH_COLUMN
from sensorlake.sources.warehouse import Warehouse

STATION_VIEW = "station_locations"
READING_VIEW = "observation_locations"
VIEWS = {STATION_VIEW: station_locations, READING_VIEW: observation_locations}


def normalize(
    raw: DataFrame, corrections: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Build, validate and publish the six model tables, and return them as stored.

    Rejected rows go to ``cuarentena`` with their rejection reason. Ids are derived from the sorted content,
    so the output is deterministic. The raw rows are corrected, parsed and validated in a single pass.
    """
    readings, summary = screening.deduplicate_and_summarise(
        screening.screen(apply_corrections(raw, corrections), RAW_EXPORT_SCHEMA.names)
    )
    model = DraftModel(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: model.write(build_dimensions(screening.accepted(summary))),
        lambda: model.write({READINGS: assign_reading_ids(readings)}),
        lambda: warehouse.table(QUARANTINE).replace(screening.rejected(summary)),
    )
    return model.publish()


def read_model(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six published model tables."""
    return {
        name: warehouse.read(name).drop(MONTH_COLUMN) for name in RELATIONAL_SCHEMAS
    }


def create_view(model: Model, name: str) -> DataFrame:
    """Register one of the `VIEWS` over the model as a temporary view, and return it."""
    view = VIEWS[name](model)
    view.createOrReplaceTempView(name)
    return view
