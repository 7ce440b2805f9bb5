"""Hot key detection and skew-aware joins.

One station may hold a third of all readings. Sampling only affects *how* rows are partitioned;
every row still contributes to the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
)

from sensorlake.session import is_broadcastable, get_shuffle_partitions
from sensorlake.sources.scratch import materialize

# Session config: the maximum number of rows with the same key that one task should process.
MAX_ROWS_PER_KEY_CONF = "spark.sensorlake.crowdLimit"
_DEFAULT_MAX_ROWS_PER_KEY = 500_000
# Session config: the target average number of rows per task for sorts and aggregations.
ROWS_PER_TASK_CONF = "spark.sensorlake.taskRows"
_DEFAULT_ROWS_PER_TASK = 500_000

# Expected sample count for a key at the limit, which estimates its size to about 7%.
_SAMPLE_ROWS_AT_LIMIT = 200
# Salts are hash-partitioned, so use several per task's worth of rows to even out collisions.
_SALTS_PER_TASK = 4

_KEY, _SALT, _SALTS = "_key", "_salt", "_salts"


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows with the same key that one task should process."""
    return int(spark.conf.get(MAX_ROWS_PER_KEY_CONF, str(_DEFAULT_MAX_ROWS_PER_KEY)))


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Estimate the number of partitions needed to sort or group ``num_rows`` rows in memory."""
    return max(
        math.ceil(
            num_rows
            / int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
        ),
        1,
    )


def _sample(df: DataFrame, limit: int) -> tuple[DataFrame, float]:
    """Return a sample large enough to detect groups above ``limit`` rows, and the limit scaled to that sample."""
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    return df.sample(fraction, seed=0), limit * fraction


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, cast to their types in ``df`` so that the hash is consistent across tables."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


def non_float_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys usable for pre-partitioning a join or window. Float keys would trigger another shuffle."""
    return [
        key
        for key in keys
        if not isinstance(df.schema[key].dataType, DoubleType | FloatType)
    ]


@dataclass(frozen=True)
class Load:
    """Estimated row counts: the total (``rows``) and, by `key_hash`, each key above the per-key limit (``crowded``)."""

    spark: SparkSession
    rows: float
    crowded: dict[int, float]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Load":
        """Estimate the total and per-key row counts in one scan of the key columns."""
        spark = df.sparkSession
        sample, sample_limit = _sample(df.select(*keys), get_max_rows_per_key(spark))
        counts = sample.select(key_hash(df, keys).alias(_KEY)).rollup(_KEY).count()
        large_counts = counts.filter(
            (F.col("count") > sample_limit) | F.col(_KEY).isNull()
        ).collect()
        estimates = {
            key: count * get_max_rows_per_key(spark) / sample_limit
            for key, count in large_counts
        }
        return cls(spark, estimates.pop(None, 0), estimates)

    @property
    def tasks(self) -> int:
        """The number of partitions needed for all rows, from `estimate_num_partitions`."""
        return estimate_num_partitions(self.spark, self.rows)

    @property
    def is_heavy(self) -> bool:
        """Whether Spark may choose too few partitions, since it relies on a fixed setting and compressed size."""
        return self.tasks > min(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )

    @property
    def hot(self) -> dict[int, float]:
        """A mapping from each hot key's hash to its row count as a multiple of the average partition size.

        A key is hot if it exceeds both the per-key row limit and the average partition size. There are therefore
        always fewer hot keys than partitions, and all of them are detected.
        """
        avg_rows = self.rows / max(self.tasks, get_shuffle_partitions(self.spark))
        return {
            key: size / avg_rows
            for key, size in sorted(self.crowded.items())
            if size > avg_rows
        }

    def deal(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Repartition by ``keys`` if `is_heavy`. Downstream operations on those keys then need no further shuffle."""
        return df.repartition(self.tasks, *keys) if self.is_heavy else df


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition for an aggregation that groups by at least ``keys`` and has nearly as many groups as rows.

    Spark's partial aggregation would otherwise hold a whole input split's groups in memory. Hot keys are salted.
    Pass ``sized_like`` to estimate sizes from a table with roughly the same keys that is cheaper to scan.
    """
    load = Load.of(df if sized_like is None else sized_like, keys)
    salt = (
        [F.when(key_hash(df, keys).isin(*load.hot), F.spark_partition_id())]
        if load.hot
        else []
    )
    return load.deal(df, *keys, *salt)


def hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys (see `Load.hot`), or None if there are none."""
    hot_keys = Load.of(df, keys).hot
    return key_hash(df, keys).isin(*hot_keys) if hot_keys else None


def salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's hash with a salt count proportional to its size, or None if there are no hot keys."""
    return _salts(Load.of(df, keys))


def _salts(load: Load) -> DataFrame | None:
    counts = [math.ceil(_SALTS_PER_TASK * num_tasks) for num_tasks in load.hot.values()]
    return (
        load.spark.createDataFrame(pa.table({_KEY: list(load.hot), _SALTS: counts}))
        if counts
        else None
    )


def find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups above the per-key row limit, or None. These groups must not be held in memory."""
    sample, sample_limit = _sample(
        df.select(*keys), get_max_rows_per_key(df.sparkSession)
    )
    oversized = (
        sample.groupBy(*keys)
        .count()
        .filter(F.col("count") > sample_limit)
        .drop("count")
    )
    return None if oversized.isEmpty() else materialize(oversized)


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input, which would otherwise run in one task, across all cores by a unique key.

    The shuffle only pays off before expensive per-row work. Large inputs are returned unchanged.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
        if is_broadcastable(df)
        else df
    )


def force_shuffle_join(exploded: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark underestimates exploded data because it uses the size before the explode."""
    return exploded.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` table with one row per key: inner, left, left_semi or left_anti.

    Broadcast the lookup if it is small enough; otherwise fall back to `salted_join`. Spark
    overestimates the size of joins and aggregates. For such a lookup, pass the input that bounds its row
    count as ``derived_from``; if that is also too large, the lookup is materialized and measured.
    """
    can_broadcast = is_broadcastable(lookup if derived_from is None else derived_from)
    if not can_broadcast and derived_from is not None:
        lookup = materialize(lookup)
        can_broadcast = is_broadcastable(lookup)
    return (
        df.join(F.broadcast(lookup), list(on), how)
        if can_broadcast
        else salted_join(df, lookup, on, how)
    )


def salted_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``df`` across as many partitions as it needs.

    Only the rows of ``other`` with hot keys are replicated, once per salt. A row's salt combines its numeric and
    temporal columns, which split a key within an input partition, with the partition id, which splits identical
    rows. Both are stable across task retries.
    """
    load = Load.of(df, on)

    def repartition_and_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        return (
            load.deal(left, *keys) if keys == non_float_keys(left, keys) else left
        ).join(right, keys, how)

    salts_per_key = _salts(load)
    if salts_per_key is None:
        return repartition_and_join(df, other, list(on))

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.join(
                F.broadcast(salts_per_key), key_hash(df, on) == F.col(_KEY), "left"
            )
            .fillna(1, _SALTS)
            .drop(_KEY)
        )

    hash_types = NumericType | DateType | TimestampNTZType
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, hash_types) and field.name not in on
    ]
    row_hash = F.hash(*hash_cols).cast("long") if hash_cols else 0
    salted = with_salt_count(df).withColumn(
        _SALT, F.pmod(row_hash + F.spark_partition_id(), _SALTS)
    )
    replicated = with_salt_count(other).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    )
    return repartition_and_join(
        salted.drop(_SALTS), replicated.drop(_SALTS), [*on, _SALT]
    ).drop(_SALT)
