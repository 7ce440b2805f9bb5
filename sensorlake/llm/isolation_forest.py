"""Isolation forests (Liu, Ting and Zhou, 2008): detect anomalies by how few random splits it takes to isolate them."""

import math
from dataclasses import dataclass

import numpy as np

from sensorlake.llm.arrays import slices


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array; node ``n`` has children ``2n`` and ``2n + 1``.

    A branch that ends early is padded with infinite thresholds, so its rows always continue to the left child.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score from 0 to 1, where 0.5 corresponds to the expected path length."""
        num_trees, num_leaves = self.path_lengths.shape
        tree_offsets = np.arange(num_trees) * num_leaves
        scores = np.zeros(len(features))
        for batch in slices(len(features), 1024):
            nodes = np.ones((batch.stop - batch.start, num_trees), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                values = np.take_along_axis(
                    features[batch], self.columns.take(tree_offsets + nodes), axis=1
                )
                nodes = 2 * nodes + (
                    values > self.thresholds.take(tree_offsets + nodes)
                )
            scores[batch] = 0.5 ** (
                self.path_lengths.take(tree_offsets + nodes - num_leaves).mean(axis=1)
                / self.usual_length
            )
        return scores


def fit_isolation_forest(
    features: np.ndarray, num_trees: int, rows_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on an independent subsample of rows. With fewer than two rows, all scores are 0.5."""
    sample_size = min(rows_per_tree, len(features))
    num_leaves = 1 << max(sample_size - 1, 1).bit_length()
    columns = np.zeros((num_trees, num_leaves), np.int64)
    thresholds = np.full((num_trees, num_leaves), np.inf)
    path_lengths = np.ones((num_trees, num_leaves))
    rng = np.random.default_rng(seed)
    for tree in range(num_trees if sample_size > 1 else 0):
        stack = [(1, features[rng.choice(len(features), sample_size, replace=False)])]
        while stack:
            node, rows = stack.pop()
            low = rows.min(axis=0, initial=np.inf)
            high = rows.max(axis=0, initial=-np.inf)
            splittable_columns = np.flatnonzero(high > low)
            if node >= num_leaves or not len(splittable_columns):
                leaf = (
                    node << (num_leaves.bit_length() - node.bit_length())
                ) - num_leaves
                path_lengths[tree, leaf] = (
                    node.bit_length() - 1 + expected_path_length(len(rows))
                )
                continue
            column = columns[tree, node] = splittable_columns[
                rng.integers(len(splittable_columns))
            ]
            thresholds[tree, node] = rng.uniform(low[column], high[column])
            right_mask = rows[:, column] > thresholds[tree, node]
            stack += [(2 * node, rows[~right_mask]), (2 * node + 1, rows[right_mask])]
    return IsolationForest(
        columns, thresholds, path_lengths, max(expected_path_length(sample_size), 1.0)
    )


def expected_path_length(num_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1.0, 0.0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows
