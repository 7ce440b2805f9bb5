"""Weight sources and allocate a total budget among them. Sources stay in a DataFrame, so their number is unbounded."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.frames import create_local_table
from sensorlake.operators.ordered import assign_sequential_ids

Source = str | None
# Weights keyed by source name, or a function that adds ``weight`` to a DataFrame of ``source`` and ``source_size``.
Weights = Mapping[Source, float] | Callable[[DataFrame], DataFrame]


def cyclic_weights(*weights: float) -> Weights:
    """Return a function that assigns these weights round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = assign_sequential_ids(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            first=0,
        )
        weight_index = (F.col("id") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit(list(map(float, weights)))[weight_index].alias("weight")
        )

    return assign_weights


def with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column, which is null for any ``source`` without a weight."""
    if callable(weights):
        return weights(sources)
    weights_df = create_local_table(
        sources.sparkSession, "named string, weight double", list(weights.items())
    )
    return sources.join(
        weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
    ).drop("named")


def with_targets(sources: DataFrame, total: float, cap: Column) -> DataFrame:
    """Add ``target``, a share of ``total`` proportional to ``weight``. Null and negative weights count as 0.

    Uses water-filling: any excess over a source's ``cap`` is redistributed to the others until no cap is exceeded.
    Each iteration runs one aggregation to update ``rate``, the number of words allocated per unit of weight.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * rate)
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_total, uncapped_weight = sources.agg(*aggs).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * rate, cap.cast("double"))
            )
        rate = (total - capped_total) / uncapped_weight
        prev_n_capped = n_capped
