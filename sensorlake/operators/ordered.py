"""Order-dependent operations for series that are too large for a single task.

A window function processes each window partition in one task. To handle skew, hot series are first
range-partitioned by their sort order into equally sized slices. Window functions run within each
slice, and a summary with one row per slice carries state across slice boundaries.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.functions.times import interval
from sensorlake.operators.skew import Load, key_hash, non_float_keys
from sensorlake.session import get_shuffle_partitions
from sensorlake.sources.scratch import materialize, spill_to_parquet

_SLICE = "_slice"
# Slices are hash-partitioned across tasks, so use several per task to balance the load.
_SLICES_PER_TASK = 4

# monotonically_increasing_id stores the row offset within a partition in its lowest 33 bits.
_ROW_OFFSET_BITS = 33


def assign_sequential_ids(
    df: DataFrame, order_by: Sequence[Column | str] = (), first: int = 1
) -> DataFrame:
    """Prepend a consecutive ``id`` column starting at ``first``, sorted by ``order_by`` if given.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = spill_to_parquet(
        df.select(F.monotonically_increasing_id().alias("id"), "*")
    )
    partition_id = F.shiftright("id", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    start_ids = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    start_id = F.get(
        F.from_json(F.lit(json.dumps(list(start_ids))), "array<long>"), partition_id
    )
    return indexed_df.withColumn("id", start_id + F.col("id") % (1 << _ROW_OFFSET_BITS))


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, Load]:
    """Assign slice IDs that increase with ``order_by``.

    Returns all sliced rows, the rows of the hot series (None if there are none), and the `Load`.
    """
    load = Load.of(df, keys)
    hash_col = key_hash(df, keys)
    # Repartitioning ignores float keys, so a hashed slice ID spreads unsplit series that differ only in those keys.
    default_slice = (
        F.lit(0)
        if list(keys) == non_float_keys(df, keys)
        else F.pmod(hash_col, F.lit(load.tasks)).cast("int")
    )
    if not load.hot:
        return df.withColumn(_SLICE, default_slice), None, load
    is_hot = hash_col.isin(*load.hot)
    num_slices = _SLICES_PER_TASK * max(
        get_shuffle_partitions(df.sparkSession), round(sum(load.hot.values()))
    )
    range_partitioned_df = df.filter(is_hot).repartitionByRange(
        num_slices, *keys, *order_by
    )
    hot_df = materialize(
        range_partitioned_df.withColumn(_SLICE, F.spark_partition_id())
    )
    return (
        df.filter(~is_hot).withColumn(_SLICE, default_slice).unionByName(hot_df),
        hot_df,
        load,
    )


def _repartition_slices(
    sliced_df: DataFrame, keys: Sequence[str], load: Load
) -> DataFrame:
    """Repartition so that each task can sort its slices in memory.

    A constant slice ID is omitted because it is not part of the window's effective partition key.
    """
    partition_keys = non_float_keys(sliced_df, keys)
    return load.deal(
        sliced_df,
        *partition_keys,
        *([_SLICE] if load.hot or partition_keys != list(keys) else []),
    )


def _with_carry(
    sliced_df: DataFrame, carry_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: with one row per slice, its size depends on the task count rather than the data volume.
    return sliced_df.join(F.broadcast(carry_df), [*keys, _SLICE], "left")


@dataclass(frozen=True)
class SlicedSeries:
    """Series that are sliced and shuffled once for any number of chained window operations.

    Each step can use columns added by earlier steps. Keys must be non-null, and ``order`` must have no ties.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sliced: DataFrame
    hot: DataFrame | None
    undealt: Load | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SlicedSeries":
        """Detect the hot series in ``df`` and split them into slices."""
        return cls(keys, order_by, *_slice(df, keys, order_by))

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by previous steps."""
        return self.sliced.drop(_SLICE)

    def with_columns(self, **columns: Column) -> "SlicedSeries":
        """Add columns computed from row-level expressions."""
        return self._after(lambda df: df.withColumns(columns))

    def with_adjacent(self, value: Column) -> "SlicedSeries":
        """Add the lag and lead of ``value`` as ``previous`` and ``next``.

        ``value`` must be non-null. The new columns are null at the start and end of a series, respectively.
        """
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        series = self._dealt().with_columns(
            previous=F.lag(value).over(slice_window),
            next=F.lead(value).over(slice_window),
        )
        if self.hot is None:
            return series
        sort_key = F.struct(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_df = self.hot.groupBy(*self.keys, _SLICE).agg(
            F.lag(F.max_by(value, sort_key)).over(cross_slice_window).alias("_before"),
            F.lead(F.min_by(value, sort_key)).over(cross_slice_window).alias("_after"),
        )
        filled_cols = {
            "previous": F.coalesce("previous", "_before"),
            "next": F.coalesce("next", "_after"),
        }
        return series._completed(carry_df, self.keys, filled_cols)

    def with_run(self, max_gap: timedelta, apart: Sequence[str] = ()) -> "SlicedSeries":
        """Add a ``racha`` struct with the ``lecturas``, ``desde`` and ``hasta`` of each reading's run.

        The series must be ordered by time. A run is a maximal sequence of consecutive readings with the same
        ``valor``, each within ``max_gap`` of the previous one; a null value forms its own run. The non-null ``apart``
        columns are extra partition keys, so readings that differ in them neither extend nor break each other's runs.
        """
        series_keys = [*self.keys, *apart]
        timestamp = F.col("fecha")
        initial_run = F.struct(
            F.lit(1).alias("lecturas"),
            timestamp.alias("desde"),
            timestamp.alias("hasta"),
        )
        runs = (
            self._dealt()
            .with_columns(racha=initial_run)
            ._after(
                lambda df: _merge_runs(
                    df, [*series_keys, _SLICE], self.order, max_gap, "_part"
                )
            )
        )
        if runs.hot is not None:
            segment = F.struct("_part", "valor", "racha")
            boundaries_df = runs.hot.groupBy(*series_keys, _SLICE).agg(
                F.array(F.min(segment), F.max(segment)).alias("_ends")
            )
            segments_df = boundaries_df.select(
                *series_keys, _SLICE, F.inline(F.array_distinct("_ends"))
            )
            merged_df = _merge_runs(
                segments_df,
                series_keys,
                [_SLICE, "_part"],
                max_gap,
                "_run",
                across=_SLICE,
            )
            carry_df = merged_df.select(
                *series_keys, _SLICE, "_part", F.col("racha").alias("_whole")
            )
            runs = runs._completed(
                carry_df,
                [*series_keys, "_part"],
                {"racha": F.coalesce("_whole", "racha")},
            )
        return runs._after(lambda df: df.drop("_part"))

    def _dealt(self) -> "SlicedSeries":
        """Repartition the series unless already done. The shuffle is deferred until the first window operation."""
        if self.undealt is None:
            return self
        return replace(
            self._after(lambda df: _repartition_slices(df, self.keys, self.undealt)),
            undealt=None,
        )

    def _completed(
        self, carry_df: DataFrame, join_keys: Sequence[str], columns: dict[str, Column]
    ) -> "SlicedSeries":
        return self._after(
            lambda df: _with_carry(df, carry_df, join_keys)
            .withColumns(columns)
            .select(*df.columns)
        )

    def _after(self, transform: Callable[[DataFrame], DataFrame]) -> "SlicedSeries":
        """Apply ``transform`` to all rows and to the hot subset, so later slice summaries only scan the hot series."""
        return replace(
            self,
            sliced=transform(self.sliced),
            hot=None if self.hot is None else transform(self.hot),
        )


def _merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_gap: timedelta,
    run_id_col: str,
    across: str | None = None,
) -> DataFrame:
    """Assign each run segment a run ID and replace its ``racha`` with that of the full run.

    Adjacent segments with the same value in the ``across`` column are not merged.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    run_window = Window.partitionBy(*keys, run_id_col)
    within_gap = F.col("racha.desde") - F.lag("racha.hasta").over(window) <= interval(
        max_gap
    )
    continues_run = within_gap & (F.lag("valor").over(window) == F.col("valor"))
    if across:
        continues_run &= F.lag(across).over(window) != F.col(across)
    agg_funcs = {"lecturas": F.sum, "desde": F.min, "hasta": F.max}
    merged_run = F.struct(
        *(
            func(f"racha.{name}").over(run_window).alias(name)
            for name, func in agg_funcs.items()
        )
    )
    return (
        df.withColumn(run_id_col, F.when(continues_run, 0).otherwise(1))
        .withColumn(
            run_id_col,
            F.sum(run_id_col).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("racha", merged_run)
    )


def with_adjacent(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Apply `SlicedSeries.with_adjacent` to a DataFrame as a single step."""
    return SlicedSeries.of(df, keys, order_by).with_adjacent(value).rows()


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative sum, min or max from the start of a series, or from its end if ``backwards`` is set."""

    aggregate: Literal["sum", "min", "max"]
    value: Column
    backwards: bool = False

    def of(self, value: Column) -> Column:
        """Apply the aggregate function to raw values or partial results."""
        return getattr(F, self.aggregate)(value)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial results, treating null as an empty result."""
        if self.aggregate == "sum":
            return F.coalesce(left + right, left, right)
        return (
            F.least(left, right) if self.aggregate == "min" else F.greatest(left, right)
        )

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Return a window spec sorted in this aggregate's direction."""
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backwards else F.asc, order_by)
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates. Each includes the current row and any rows tied with it in ``order_by``."""
    sliced_df, hot_df, load = _slice(df, keys, order_by)
    result_df = _repartition_slices(sliced_df, keys, load).withColumns(
        {
            name: agg.of(agg.value).over(agg.window([*keys, _SLICE], order_by))
            for name, agg in aggs.items()
        }
    )
    if hot_df is not None:
        preceding_frame = (Window.unboundedPreceding, -1)
        carry_cols = [
            agg.of(agg.of(agg.value))
            .over(agg.window(keys, [_SLICE]).rowsBetween(*preceding_frame))
            .alias(f"_{name}")
            for name, agg in aggs.items()
        ]
        merged_cols = {
            name: agg.merge(F.col(name), F.col(f"_{name}"))
            for name, agg in aggs.items()
        }
        result_df = _with_carry(
            result_df, hot_df.groupBy(*keys, _SLICE).agg(*carry_cols), keys
        ).withColumns(merged_cols)
    return result_df.select(*df.columns, *aggs)


def find_reading_runs(
    readings: DataFrame,
    keys: Sequence[str],
    with_label: Callable[[DataFrame], DataFrame],
    max_gap: timedelta,
    min_readings: int,
) -> DataFrame:
    """Find maximal runs of consecutive readings with the same label, each within ``max_gap`` of the previous one.

    ``with_label`` adds the ``label`` column; a null label breaks a run and is never reported. Readings
    are ordered by ``fecha``, then ``id``. Returns the keys, ``label``, ``primera_id``, ``desde``,
    ``hasta``, ``lecturas``, ``minimo`` and ``maximo``.
    """
    sliced_df, hot_df, _ = _slice(
        readings.select(*keys, "id", "fecha", "valor"), keys, ["fecha", "id"]
    )
    spans_df = with_label(sliced_df).select(
        *keys, _SLICE, "label", "id", "fecha", "valor"
    )
    spans_df = spans_df.withColumnsRenamed(
        {"id": "primera_id", "fecha": "desde", "valor": "minimo"}
    )
    slice_window = _time_ordered_window(*keys, _SLICE)

    def is_same_run(offset_func: Callable[[str], Column]) -> Column:
        within_gap = F.abs(
            offset_func("desde").over(slice_window) - F.col("desde")
        ) <= interval(max_gap)
        return (offset_func("label").over(slice_window) == F.col("label")) & within_gap

    is_boundary = (
        F.lag("desde").over(slice_window).isNull()
        | F.lead("desde").over(slice_window).isNull()
    )
    spans_df = spans_df.withColumns(
        {
            "_continues": is_same_run(F.lag),
            "_continued": is_same_run(F.lead),
            "_at_edge": is_boundary,
        }
    )
    if min_readings > 1:
        spans_df = spans_df.filter(
            F.col("_continues") | F.col("_continued") | F.col("_at_edge")
        )
    spans_df = spans_df.withColumns(
        {"hasta": F.col("desde"), "maximo": F.col("minimo"), "lecturas": F.lit(1)}
    )
    runs_df = _merge_spans(spans_df, [*keys, _SLICE])
    if hot_df is not None:
        runs_df = _merge_across_slices(runs_df, keys, max_gap)
    is_valid_run = F.col("label").isNotNull() & (F.col("lecturas") >= min_readings)
    return runs_df.filter(is_valid_run).drop(_SLICE, "_at_edge")


def _time_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("desde", "primera_id")


def _merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each span flagged ``_continues`` into the preceding span."""
    run_start_id = F.when(F.col("_continues"), None).otherwise(F.col("primera_id"))
    cumulative_window = _time_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        spans_df.withColumn(
            "primera_id", F.last(run_start_id, ignorenulls=True).over(cumulative_window)
        )
        .groupBy(*keys, "label", "primera_id")
        .agg(
            F.min("desde").alias("desde"),
            F.max("hasta").alias("hasta"),
            F.sum("lecturas").alias("lecturas"),
            F.min("minimo").alias("minimo"),
            F.max("maximo").alias("maximo"),
            F.max("_at_edge").alias("_at_edge"),
        )
    )


def _merge_across_slices(
    runs_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge runs split by slice boundaries. Only the first and last runs of each slice share a window partition."""
    group_keys = [*keys, "_interior"]
    boundary_window = _time_ordered_window(*group_keys)
    continues_run = (
        (F.lag(_SLICE).over(boundary_window) != F.col(_SLICE))
        & (F.lag("label").over(boundary_window) == F.col("label"))
        & (F.col("desde") - F.lag("hasta").over(boundary_window) <= interval(max_gap))
    )
    keyed_df = runs_df.withColumn(
        "_interior", F.when(~F.col("_at_edge"), F.col("primera_id"))
    )
    return _merge_spans(
        keyed_df.withColumn("_continues", continues_run), group_keys
    ).drop("_interior")
