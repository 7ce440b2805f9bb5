"""Sigma clipping: repeat the z-score test until it removes no more outliers.

Each pass only removes values at the ends of the range, so a group's state is fully described by the
number of passes and the count, mean, standard deviation, minimum and maximum of its retained values.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.evaluation import let, evaluate_once
from sensorlake.functions.numbers import exceeds
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.outliers import (
    STATION_MONTH,
    OutlierConfig,
    with_month_number,
)
from sensorlake.operators.readings import filter_by_year
from sensorlake.operators.skew import find_oversized_groups, lookup_join
from sensorlake.sources.scratch import materialize


def clip_outliers(readings: DataFrame, config: OutlierConfig) -> DataFrame:
    """Return the number of clipped readings and summary statistics of the rest, per station and month.

    Readings are pre-aggregated into value counts, typically a few hundred per station-month. A regular group
    then runs all its passes within one task. Groups with too many distinct values stay distributed
    across the cluster and take one aggregation per pass.
    """
    values = with_month_number(filter_by_year(readings, config.year)).select(
        *STATION_MONTH, "valor"
    )
    value_counts = materialize(values.groupBy(*values.columns).count())
    oversized = find_oversized_groups(value_counts, STATION_MONTH)
    if oversized is None:
        clipped = _clip_locally(value_counts, config.z_limit)
    else:
        regular = _clip_locally(
            lookup_join(value_counts, oversized, STATION_MONTH, "left_anti"),
            config.z_limit,
        )
        large = _clip_distributed(
            lookup_join(values, oversized, STATION_MONTH, "left_semi"), config.z_limit
        )
        clipped = regular.unionByName(large)
    return clipped.select(
        *STATION_MONTH,
        F.col("state.passes").alias("rondas"),
        (F.col("lecturas") - F.col("state.count")).alias("descartadas"),
        F.col("state.count").alias("conservadas"),
        F.col("state.mean").alias("promedio"),
        F.col("state.deviation").alias("desviacion_estandar"),
        F.col("state.lowest").alias("minimo"),
        F.col("state.highest").alias("maximo"),
    )


def _build_state(*fields: Column) -> Column:
    names = ("passes", "count", "mean", "deviation", "lowest", "highest")
    return F.struct(
        *(field.alias(name) for name, field in zip(names, fields, strict=True))
    )


def _is_outlier(value: Column, state: Column, z_limit: float) -> Column:
    return F.coalesce(
        exceeds(F.abs(value - state["mean"]), z_limit * state["deviation"]),
        F.lit(False),
    )


def _is_retained(value: Column, state: Column, z_limit: float) -> Column:
    return value.between(state["lowest"], state["highest"]) & ~_is_outlier(
        value, state, z_limit
    )


def _has_outliers(state: Column, z_limit: float) -> Column:
    return _is_outlier(state["lowest"], state, z_limit) | _is_outlier(
        state["highest"], state, z_limit
    )


def _summarize_values(values: Column, passes: Column) -> Column:
    """Build a group's state from its retained values, a sorted array of ``(valor, count)`` structs."""

    def weighted_sum(term: Callable[[Column], Column | int]) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, entry: acc + entry["count"] * term(entry["valor"]),
        )

    def summarize(count: Column, mean: Column) -> Column:
        stddev = F.sqrt(
            F.try_divide(
                weighted_sum(lambda value: (value - mean) * (value - mean)), count - 1
            )
        )
        min_value, max_value = (
            F.try_element_at(values, F.lit(index))["valor"] for index in (1, -1)
        )
        return _build_state(
            passes, count.cast("long"), mean, stddev, min_value, max_value
        )

    total = weighted_sum(lambda value: value)
    return let(
        weighted_sum(lambda _: 1),
        lambda count: let(
            F.try_divide(total, count), lambda mean: summarize(count, mean)
        ),
    )


def _clip_locally(value_counts: DataFrame, z_limit: float) -> DataFrame:
    values = F.col("values")

    def run_pass(state: Column, _: Column) -> Column:
        retained = F.filter(
            values, lambda entry: _is_retained(entry["valor"], state, z_limit)
        )
        next_state = let(
            retained, lambda entries: _summarize_values(entries, state["passes"] + 1)
        )
        return F.when(_has_outliers(state, z_limit), next_state).otherwise(state)

    # Every pass before convergence removes a value, so one iteration per distinct value is always enough.
    final_state = F.aggregate(values, _summarize_values(values, F.lit(0)), run_pass)
    groups = value_counts.groupBy(*STATION_MONTH).agg(
        F.sum("count").alias("lecturas"),
        F.sort_array(F.collect_list(F.struct("valor", "count"))).alias("values"),
    )
    return groups.select(*STATION_MONTH, "lecturas", evaluate_once(state=final_state))


def _clip_distributed(df: DataFrame, z_limit: float) -> DataFrame:
    df = materialize(df)
    value, state = F.col("valor"), F.col("state")
    aggregates = (
        F.count("*"),
        F.avg(value),
        F.stddev_samp(value),
        F.min(value),
        F.max(value),
    )
    groups = df.groupBy(*STATION_MONTH).agg(
        F.count("*").alias("lecturas"),
        _build_state(F.lit(0), *aggregates).alias("state"),
    )
    converged = []
    while True:
        groups = materialize(groups)
        converged.append(groups.filter(~_has_outliers(state, z_limit)))
        pending = groups.filter(_has_outliers(state, z_limit))
        if pending.isEmpty():
            return union_by_name(converged)
        groups = (
            lookup_join(df, pending, STATION_MONTH)
            .filter(_is_retained(value, state, z_limit))
            .groupBy(*STATION_MONTH, "lecturas")
            .agg(_build_state(F.lit(len(converged)), *aggregates).alias("state"))
        )
