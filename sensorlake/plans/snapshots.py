"""Maintain the outlier snapshot, which is built once and refreshed incrementally as readings arrive.

A companion table stores value counts per station and month. The counts are additive and yield exact quartiles,
so a delivery's outlier fences are computed from its own rows and the stored counts. Older readings are scanned
only for reclassification: once, and only in the partitions that match the delivery's month numbers.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame

from sensorlake.operators.outliers import (
    PARENTS,
    STATION_MONTH,
    OutlierConfig,
    diff_classifications,
    month_stats_from_counts,
    filter_by_month_numbers,
    filter_known_series,
    classify_outliers,
    find_candidate_outliers,
    merge_value_counts,
    value_counts,
    with_current_names,
    with_month_number,
)
from sensorlake.operators.prefilter import possible_matches
from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import Model
from sensorlake.session import is_broadcastable
from sensorlake.sources.files import Fingerprint
from sensorlake.sources.scratch import materialize, spill_to_parquet
from sensorlake.sources.tables import Table
from sensorlake.sources.warehouse import Warehouse

OUTLIERS = "outlier_snapshot"
VALUE_COUNTS = "recuento_de_valores"


class OutlierSnapshot:
    """Manage the ``outlier_snapshot`` and ``recuento_de_valores`` tables, both partitioned by month number.

    Each table's batch number is the version of the warehouse's readings that it covers, or 0 if it was built
    from external readings. Its metadata records the outlier config (``test``) and input fingerprint (``source``).
    """

    def __init__(
        self,
        warehouse: Warehouse,
        test: OutlierConfig,
        source: Fingerprint | None = None,
    ):
        self.table = warehouse.table(OUTLIERS, partition_by="mes")
        self.counts = warehouse.table(VALUE_COUNTS, partition_by="mes")
        self._readings = warehouse.table("observaciones")
        self._parents = [warehouse.table(name) for name in PARENTS]
        self._test, self._source = test, source

    @classmethod
    def following(cls, warehouse: Warehouse) -> "OutlierSnapshot | None":
        """Return the snapshot that tracks the warehouse's readings, with its stored config, or None if there is none."""
        snapshot_version = warehouse.table(OUTLIERS).version()
        config = snapshot_version.notes.get("test")
        return (
            cls(warehouse, OutlierConfig(**config))
            if config and snapshot_version.last_batch > 0
            else None
        )

    def is_stored(self) -> bool:
        """Return whether a snapshot exists with the same config and, if one was given, the same source."""
        metadata = self.table.version().notes
        return metadata.get("test") == asdict(self._test) and self._source in (
            None,
            metadata["source"],
        )

    def read(self) -> DataFrame:
        """Return the stored outliers and register them as a temporary view."""
        outliers = filter_known_series(self.table.read())
        outliers.createOrReplaceTempView(OUTLIERS)
        return outliers

    def build(self, model: Model, readings_version: int = 0) -> DataFrame:
        """Overwrite the snapshot with the outliers of ``model`` and return them. The readings are scanned twice."""
        self._store(
            self.counts,
            value_counts(model["observaciones"], self._test.year),
            readings_version,
        )
        self._store(
            self.table, self._verdicts(model, self.counts.read()), readings_version
        )
        return self.read()

    def refresh(self, model: Model, new_readings: DataFrame) -> DataFrame:
        """Refresh the snapshot from ``model``, which includes ``new_readings``, and return the changed classifications.

        The new readings may already have been counted, so their station-months are recounted from scratch.
        """
        affected_keys, months = self._touched_by(new_readings)
        month_readings = with_month_number(
            filter_by_month_numbers(model["observaciones"], months)
        )
        affected_readings = possible_matches(
            month_readings, affected_keys, STATION_MONTH
        ).drop("mes")
        updated_counts = value_counts(affected_readings, self._test.year).join(
            affected_keys, list(STATION_MONTH), "left_semi"
        )
        unchanged_counts = lookup_join(
            self.counts.read_partitions(months, like=updated_counts),
            affected_keys,
            STATION_MONTH,
            "left_anti",
        )
        self._store(
            self.counts, updated_counts.unionByName(unchanged_counts), 0, months
        )
        return self._judge_again(
            _with_readings(model, affected_readings), affected_keys, months, 0
        )

    def catch_up(self, parents: Model) -> DataFrame:
        """Sync the snapshot with the current version of the warehouse's readings and return it.

        Appended readings and station or sensor renames are applied incrementally. Any other change triggers a rebuild.
        """
        self._source = (
            self.table.version().notes.get("source")
            if self._source is None
            else self._source
        )
        readings_version = self._readings.version().number
        readings = self._readings.read()
        if not (self._can_catch_up(self.counts) and self._can_catch_up(self.table)):
            return self.build(_with_readings(parents, readings), readings_version)

        snapshot_version = self.table.version()
        if not all(
            map(_is_append_only, self._parents, snapshot_version.notes["parents"])
        ):
            self._store(
                self.table,
                with_current_names(self.table.read(), parents),
                snapshot_version.last_batch,
            )
        if not self.counts.has_batch(readings_version):
            new_counts = spill_to_parquet(
                value_counts(
                    self._readings.read_added(self.counts.version().last_batch),
                    self._test.year,
                )
            )
            months = self.counts.partitions_of(new_counts)
            self._store(
                self.counts,
                merge_value_counts(self.counts.read_partitions(months), new_counts),
                readings_version,
                months,
            )
        if not self.table.has_batch(readings_version):
            affected_keys, months = self._touched_by(
                self._readings.read_added(snapshot_version.last_batch)
            )
            self._judge_again(
                _with_readings(parents, filter_by_month_numbers(readings, months)),
                affected_keys,
                months,
                readings_version,
            )
        return self.read()

    def _can_catch_up(self, table: Table) -> bool:
        version = table.version()
        is_compatible = version.last_batch > 0 and version.notes.get("test") == asdict(
            self._test
        )
        return is_compatible and _is_append_only(self._readings, version.last_batch)

    def _touched_by(self, new_readings: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the affected station-months and their month numbers. A reading only affects its own group's fences."""
        affected_keys = spill_to_parquet(
            with_month_number(new_readings).select(*STATION_MONTH).distinct()
        )
        return affected_keys, self.table.partitions_of(affected_keys)

    def _judge_again(
        self,
        model: Model,
        affected_keys: DataFrame,
        months: list[str],
        readings_version: int,
    ) -> DataFrame:
        counts = lookup_join(
            self.counts.read_partitions(months),
            affected_keys,
            STATION_MONTH,
            "left_semi",
        )
        reclassified = materialize(self._verdicts(model, counts))
        existing = self.table.read_partitions(months, like=reclassified)
        self._store(
            self.table,
            reclassified.unionByName(
                lookup_join(existing, affected_keys, STATION_MONTH, "left_anti")
            ),
            readings_version,
            months,
        )
        return diff_classifications(
            lookup_join(existing, affected_keys, STATION_MONTH, "left_semi"),
            reclassified,
        )

    def _verdicts(self, model: Model, counts: DataFrame) -> DataFrame:
        """Return the outliers of the station-months in ``counts``. Large inputs are prefiltered to candidate outliers."""
        readings = model["observaciones"]
        statistics = month_stats_from_counts(counts)
        if not is_broadcastable(readings):
            statistics = spill_to_parquet(statistics)
            readings = spill_to_parquet(
                find_candidate_outliers(readings, counts, statistics, self._test)
            )
        return classify_outliers(
            _with_readings(model, readings),
            self._test,
            statistics,
            model["observaciones"],
        )

    def _store(
        self,
        table: Table,
        df: DataFrame,
        readings_version: int,
        months: list[str] | None = None,
    ) -> None:
        """Overwrite the given month partitions with ``df``, or the whole table if ``months`` is None."""
        config = self._test
        parent_versions = [parent.version().number for parent in self._parents]
        if table is self.counts:
            comment = f"How often each station reported each value in each month of {config.year}"
        else:
            comment = f"Readings beyond {config.fence} interquartile ranges or {config.z_limit} deviations in {config.year}"
            df = table.gather(df)
        draft = table.draft(df, comment, months, readings_version)
        table.publish(
            draft.noting(
                test=asdict(config), source=self._source, parents=parent_versions
            )
        )


def _with_readings(parents: Model, readings: DataFrame) -> Model:
    return {name: parents[name] for name in PARENTS} | {"observaciones": readings}


def _is_append_only(table: Table, since: int) -> bool:
    return set(table.version(since).folders) <= set(table.version().folders)
