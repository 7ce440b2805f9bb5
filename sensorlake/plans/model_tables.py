"""Stage the relational model's tables and publish them only if they satisfy their key constraints."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensorlake.functions.times import day_of, month_of
from sensorlake.operators.integrity import (
    UNIQUE,
    IntegrityError,
    find_key_violations,
    raise_on_violations,
    find_duplicate_reading_ids,
)
from sensorlake.operators.ordered import assign_sequential_ids
from sensorlake.operators.readings import READING_KEY
from sensorlake.schemas import (
    COLUMN_COMMENTS,
    RELATIONAL_SCHEMAS,
    TABLE_COMMENTS,
    Model,
)
from sensorlake.session import run_concurrently
from sensorlake.sources.catalog import with_comments
from sensorlake.sources.tables import Table, Version
from sensorlake.sources.timeseries import MONTH_COLUMN
from sensorlake.sources.warehouse import Warehouse

READINGS = "observaciones"
DUPLICATE_KEYS = "claves_repetidas"


def assign_reading_ids(readings: DataFrame, start_id: int = 1) -> DataFrame:
    """Assign sequential ids to deduplicated readings in storage order: by day, station and time."""
    return assign_sequential_ids(
        readings, [day_of(F.col("fecha")), *READING_KEY], start_id
    )


def last_reading_id(readings: Table) -> int:
    """Return the maximum stored id, or 0. Every model write records it in the version metadata to avoid a full scan."""
    recorded_id = readings.version().notes.get("last_id")
    return (
        recorded_id
        if recorded_id is not None
        else readings.read().agg(F.max("id")).first()[0] or 0
    )


@dataclass(frozen=True)
class _StagedTable:
    """An unpublished table version with its full contents, newly added rows and write metrics."""

    table: Table
    version: Version
    rows: DataFrame
    added: DataFrame
    observed: dict[str, Any]


class DraftModel:
    """Staged model tables, written with their comments but not visible to readers until `publish`.

    They overwrite the stored tables or, with ``extend``, are appended to them. Readings are partitioned by month.
    """

    def __init__(self, warehouse: Warehouse, extend: bool = False):
        self._warehouse, self._extend = warehouse, extend
        self._drafts: dict[str, _StagedTable] = {}

    def write(self, tables: Model) -> "DraftModel":
        """Stage the given tables concurrently, collecting null counts and id ranges during each write."""
        drafts = run_concurrently(
            self._warehouse.spark,
            *(partial(self._write, *table) for table in tables.items()),
        )
        self._drafts.update(zip(tables, drafts))
        return self

    def publish(self) -> dict[str, DataFrame]:
        """Publish and return the tables. Raise if a new row has a null, a duplicate id or an orphaned foreign key.

        Violations of other unique keys don't fail the job and are reported in ``claves_repetidas``.
        """
        for name, draft in self._drafts.items():
            if null_counts := {
                column: count
                for column, count in zip(
                    RELATIONAL_SCHEMAS[name].names, draft.observed["nulls"]
                )
                if count
            }:
                raise IntegrityError(
                    f"The table {name} has nulls in required columns: {null_counts}"
                )
        report = self._warehouse.table(DUPLICATE_KEYS)
        _, report_version = run_concurrently(
            report.spark, self.check_reading_ids, partial(self._check_keys, report)
        )
        tables = self.publish_unchecked()
        if report_version:
            report.publish(report_version)
        return tables

    def publish_unchecked(self) -> dict[str, DataFrame]:
        """Publish and return the tables without validation, parents first. An empty append creates no new version."""
        drafts = {
            name: self._drafts[name]
            for name in RELATIONAL_SCHEMAS
            if name in self._drafts
        }
        for draft in drafts.values():
            if draft.observed["rows"] or not self._extend:
                draft.table.publish(draft.version)
        return {name: draft.rows for name, draft in drafts.items()}

    def check_reading_ids(self) -> None:
        """Raise unless new reading ids are unique and greater than all stored ids. Does not scan stored readings."""
        if (draft := self._drafts.get(READINGS)) and draft.observed["rows"]:
            if self._extend and draft.observed["first_id"] <= last_reading_id(
                draft.table
            ):
                raise IntegrityError(
                    f"New readings from id {draft.observed['first_id']} on break the primary_key."
                )
            raise_on_violations(
                find_duplicate_reading_ids(draft.added), "Reading ids repeat"
            )

    def _write(self, name: str, df: DataFrame) -> _StagedTable:
        base_version = (
            self._warehouse.table(name).version()
            if self._extend
            else Version(partition_by=MONTH_COLUMN)
        )
        table = self._warehouse.table(
            name, base_version.partition_by if name == READINGS else None
        )
        columns = RELATIONAL_SCHEMAS[name].names
        observation = Observation()
        df = df.select(*columns).observe(
            observation,
            F.count("*").alias("rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.array(*(F.count_if(F.isnull(column)) for column in columns)).alias(
                "nulls"
            ),
        )
        if table.partition_by:
            df = df.withColumn(MONTH_COLUMN, month_of(F.col("fecha")))
        df = with_comments(df, COLUMN_COMMENTS)
        if table.partition_by:
            df = df.sortWithinPartitions(
                MONTH_COLUMN, day_of(F.col("fecha")), "estacion_id"
            )
        version = table.draft(
            df, TABLE_COMMENTS[name], replacing=[] if self._extend else None
        )
        metrics = observation.get
        version = version.noting(last_id=metrics["last_id"])
        added = table.read(
            replace(version, folders=version.folders[len(base_version.folders) :])
        ).drop(MONTH_COLUMN)
        return _StagedTable(
            table,
            version,
            table.read(version).drop(MONTH_COLUMN) if base_version.folders else added,
            added,
            metrics,
        )

    def _check_keys(self, report: Table) -> Version | None:
        """Validate all keys of the staged dimensions in a single Spark action that also stages the violation report."""
        if set(self._drafts) <= {READINGS}:
            return None
        dimensions = {
            name: draft.rows for name, draft in self._drafts.items() if name != READINGS
        }
        violations = find_key_violations(
            dimensions, {name: draft.added for name, draft in self._drafts.items()}
        )
        is_fatal = F.col("regla") != UNIQUE
        observation = Observation()
        report_version = report.draft(
            violations.observe(observation, F.count_if(is_fatal).alias("fatal"))
        )
        if observation.get["fatal"]:
            raise_on_violations(
                report.read(report_version).filter(is_fatal),
                "The model breaks its keys",
            )
        return report_version


def publish_model(model: Model, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Stage model tables and publish them only if they satisfy their key constraints."""
    return DraftModel(warehouse).write(model).publish()


def copy_model(model: Model, warehouse: Warehouse) -> None:
    """Overwrite stored tables with those of another model, changing only their comments.

    Only the reading ids are validated, since later loads rely on them without rescanning them.
    """

    def rebalance_for_write(name: str) -> DataFrame:
        df = model[name]
        return (
            df.withColumn(MONTH_COLUMN, month_of(F.col("fecha"))).hint(
                "rebalance", MONTH_COLUMN
            )
            if name == READINGS
            else df
        )

    draft = DraftModel(warehouse).write(
        {
            name: rebalance_for_write(name)
            for name in RELATIONAL_SCHEMAS
            if name in model
        }
    )
    draft.check_reading_ids()
    draft.publish_unchecked()


def initialize_model(model: Model, warehouse: Warehouse, *table_names: str) -> None:
    """Run `copy_model` for the named tables that have not been published yet."""
    copy_model(
        {
            name: model[name]
            for name in table_names
            if not warehouse.table(name).exists()
        },
        warehouse,
    )
