"""Gradient-boosted trees for binary classification, trained with aggregations and scored as a column expression."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.frames import work_tables

_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Tree:
    """A decision tree. A split at node ``n`` routes to ``2n`` if ``feature <= threshold``, otherwise to ``2n + 1``."""

    splits: dict[int, tuple[int, int]]
    leaves: dict[int, float]

    def sql(self, column: str, leaf_values: Mapping[int, float], node: int = 1) -> str:
        """Build a SQL expression that maps the feature array in ``column`` to its leaf's entry in ``leaf_values``."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        left, right = (
            self.sql(column, leaf_values, child) for child in (2 * node, 2 * node + 1)
        )
        return f"IF({column}[{feature}] <= {threshold}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose log-odds are the ``prior`` plus one leaf value from each tree."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self, column: str) -> Column:
        """Predict the positive-class probability from the feature array in ``column``."""
        log_odds = F.expr(
            " + ".join(
                [
                    f"{self.prior!r}D",
                    *(tree.sql(column, tree.leaves) for tree in self.trees),
                ]
            )
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_boosted_trees(
    df: DataFrame, trees: int = 10, depth: int = 3, learning_rate: float = 0.5
) -> BoostedTrees:
    """Fit a classifier for the boolean ``label`` on integer ``features``, each with at most a few hundred values.

    Uses all rows with a non-null label, pre-aggregated by feature array. Each tree level then takes one
    aggregation, and only a histogram per node and feature is collected to the driver.
    """
    labelled_df = df.filter(F.col("label").isNotNull())
    with work_tables(df.sparkSession) as materialize:
        counts_df = labelled_df.groupBy("features").agg(
            F.count_if("label").alias("yes"), F.count("*").alias("total")
        )
        counts_df = materialize(counts_df.hint("rebalance"))
        positives, total = (
            value or 0 for value in counts_df.agg(F.sum("yes"), F.sum("total")).first()
        )
        model = BoostedTrees(math.log((positives + 1) / (total - positives + 1)))
        for _ in range(trees if 0 < positives < total else 0):
            tree = _grow_tree(counts_df, model, depth, learning_rate)
            if not tree.splits:
                break
            model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _grow_tree(
    counts_df: DataFrame, model: BoostedTrees, depth: int, learning_rate: float
) -> Tree:
    predicted = F.col("predicted")
    total = F.col("total")
    residuals_df = counts_df.withColumn(
        "predicted", model.probability("features")
    ).withColumns(
        {
            "residual": F.col("yes") - total * predicted,
            "weight": total * predicted * (1 - predicted),
        }
    )
    tree = Tree({}, {1: 0.0})
    for level in range(depth):
        node = (
            F.expr(tree.sql("features", {leaf: leaf for leaf in tree.leaves}))
            .cast("int")
            .alias("node")
        )
        histogram_df = (
            residuals_df.select(node, "residual", "weight", "features")
            .filter(F.col("node") >= 1 << level)
            .select(
                "node",
                "residual",
                "weight",
                F.posexplode("features").alias("feature", "value"),
            )
            .groupBy("node", "feature", "value")
            .sum("residual", "weight")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for leaf, feature, *bin_stats in sorted(histogram_df.collect()):
            histograms[leaf][feature].append(bin_stats)
        for leaf, feature_histograms in histograms.items():
            if best_split := _best_split(feature_histograms):
                tree.splits[leaf], steps = best_split
                del tree.leaves[leaf]
                tree.leaves.update(
                    {
                        2 * leaf + side: round(learning_rate * steps[side], 6)
                        for side in (0, 1)
                    }
                )
    return tree


def _best_split(
    histograms: Mapping[int, Sequence],
) -> tuple[tuple[int, int], list[float]] | None:
    """Return the highest-gain split and its children's Newton steps. Near ties go to the first feature and value."""
    best_split, best_gain = None, _MIN_GAIN
    for feature, bins in histograms.items():
        r_total = sum(bin_stats[1] for bin_stats in bins)
        h_total = sum(bin_stats[2] for bin_stats in bins)
        r_left = h_left = 0.0
        for (value, bin_residual, bin_hessian), (next_value, *_) in pairwise(bins):
            r_left = r_left + bin_residual
            h_left = h_left + bin_hessian
            children = (r_left, h_left + _L2_PENALTY), (
                r_total - r_left,
                h_total - h_left + _L2_PENALTY,
            )
            gain = sum(
                residual**2 / hessian for residual, hessian in children
            ) - r_total**2 / (h_total + _L2_PENALTY)
            if gain > best_gain * (1 + 1e-6):
                best_split = (feature, (value + next_value) // 2), [
                    residual / hessian for residual, hessian in children
                ]
                best_gain = gain
    return best_split
