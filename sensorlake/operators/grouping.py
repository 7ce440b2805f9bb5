"""Grouping and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew. This
    holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group by ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def mode_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's most frequent combination of ``value_cols``, choosing the smallest on a tie.

    ``weight`` names an optional column of frequency weights: the number of source rows each row represents.
    """
    counts = df.groupBy(*keys, *value_cols).agg(
        F.sum(weight or F.lit(1)).alias("_rows")
    )
    return first_per_group(counts, keys, F.desc("_rows"), *value_cols).drop("_rows")
