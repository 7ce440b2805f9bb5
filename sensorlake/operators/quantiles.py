"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.ordered import RunningAggregate, with_running_aggregates
from sensorlake.operators.skew import (
    get_max_rows_per_key,
    find_oversized_groups,
    repartition_for_aggregation,
    lookup_join,
)
from sensorlake.session import is_broadcastable


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute ``extra_aggs`` and the named exact quantiles per group, using linear interpolation.

    Spark's ``percentile`` keeps a group's distinct values in memory. For an oversized group, a sketch
    first finds narrow bounds guaranteed to contain each quantile. Clamping the values to those bounds
    preserves the quantile while reducing cardinality. Keys must be non-null.
    """
    oversized_df = find_oversized_groups(df, keys)
    input_df = df if is_broadcastable(df) else repartition_for_aggregation(df, keys)
    if oversized_df is None:
        quantile_array = F.percentile(value_col, list(probabilities.values()))
        quantiles = [
            quantile_array[index].alias(name)
            for index, name in enumerate(probabilities)
        ]
    else:
        bounds_df = _brackets(
            lookup_join(df, oversized_df, keys, "left_semi"),
            keys,
            value_col,
            probabilities,
        )
        input_df = lookup_join(
            input_df, bounds_df, keys, "left", derived_from=oversized_df
        )
        quantiles = [
            F.percentile(_clamp(F.col(value_col), index), probability).alias(name)
            for index, (name, probability) in enumerate(probabilities.items())
        ]
    return input_df.groupBy(*keys).agg(*extra_aggs, *quantiles)


def aggregate_counted_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute `aggregate_with_quantiles` over value counts, where ``weight_col`` holds each value's frequency.

    If any group is too large to fit in memory, values are ranked by cumulative count instead, and each quantile
    is interpolated between the values at the two nearest ranks.
    """
    if find_oversized_groups(df, keys) is None:
        quantile_array = F.percentile(
            value_col, list(probabilities.values()), F.col(weight_col)
        )
        quantiles = [
            quantile_array[index].alias(name)
            for index, name in enumerate(probabilities)
        ]
    else:
        with_totals_df = lookup_join(
            df,
            df.groupBy(*keys).agg(F.sum(weight_col).alias("_size")),
            keys,
            derived_from=df,
        )
        df = with_running_aggregates(
            with_totals_df,
            keys,
            [value_col],
            _up_to=RunningAggregate("sum", F.col(weight_col)),
        )
        quantiles = [
            _interpolate_at_rank(value_col, (F.col("_size") - 1) * p).alias(name)
            for name, p in probabilities.items()
        ]
    return df.groupBy(*keys).agg(*extra_aggs, *quantiles)


def _interpolate_at_rank(value_col: str, rank: Column) -> Column:
    lower, upper = (
        F.min(F.when(F.col("_up_to") > round_func(rank), F.col(value_col)))
        for round_func in (F.floor, F.ceil)
    )
    fraction = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def _brackets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute lower and upper bounds on the values each quantile can depend on, as one array per group.

    The sketch's relative rank error is at most ``1 / accuracy``. A margin of three times that error
    covers both interpolation ranks in every group that passes the minimum size filter.
    """
    accuracy = max(get_max_rows_per_key(df.sparkSession) // 10, 10)
    margin = 3 / accuracy
    bound_probabilities = [
        bound
        for p in probabilities.values()
        for bound in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    bounds_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("_size"),
        F.percentile_approx(value_col, bound_probabilities, accuracy).alias(
            "_brackets"
        ),
    )
    return bounds_df.filter(F.col("_size") >= 2 * accuracy).drop("_size")


def _clamp(value: Column, quantile_index: int) -> Column:
    lower_bound = F.col("_brackets")[2 * quantile_index]
    upper_bound = F.col("_brackets")[2 * quantile_index + 1]
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
