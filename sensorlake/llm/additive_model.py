"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup table entries, with one table per binned feature and one per selected
feature pair. Cyclic boosting adds a shallow tree to each table in turn, so each term of the
fitted model can be inspected, plotted and edited separately.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0
# Number of bins per feature that are merged into one cell of an interaction table.
_PAIR_COARSENING = 4

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and log-odds lookup ``tables`` per feature and selected pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of each row, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[_term_bin_indices(term, bins)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 64,
    pairs: int = 6,
    num_rounds: int = 60,
    learning_rate: float = 0.1,
    tree_depth: int = 2,
) -> AdditiveModel:
    """Boost the main effects, rank all feature pairs by residual gain, then boost the top ``pairs`` interactions.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_quantile_bin_edges(values, max_bins) for values in features.T], intercept, {}
    )
    binned = model.bins(features)
    log_odds = np.full(len(labels), intercept)
    last_bins = [len(edges) for edges in model.edges]

    def fit_tree(term: Term) -> tuple[np.ndarray, float]:
        shape = tuple(last_bin + 1 for last_bin in _term_bin_indices(term, last_bins))
        cell_indices = np.ravel_multi_index(_term_bin_indices(term, binned), shape)
        predicted = _sigmoid(log_odds)
        residual, hessian = (
            np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        return (
            _fit_feature_tree(residual, hessian, tree_depth)
            if len(term) == 1
            else _fit_pair_tree(residual, hessian)
        )

    def boost(terms: list[Term]) -> None:
        for term in terms * num_rounds:
            step = learning_rate * fit_tree(term)[0]
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[_term_bin_indices(term, binned)]

    feature_indices = range(features.shape[1])
    boost([(index,) for index in feature_indices])
    boost(
        sorted(combinations(feature_indices, 2), key=lambda pair: -fit_tree(pair)[1])[
            :pairs
        ]
    )
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _term_bin_indices(term: Term, bins: list) -> tuple:
    return (
        (bins[term[0]],)
        if len(term) == 1
        else tuple(bins[feature] // _PAIR_COARSENING for feature in term)
    )


def _quantile_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next larger distinct value."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _leaf_score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual**2 / (hessian + _L2_PENALTY)


def _fit_feature_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, float]:
    """Fit a tree to one feature's histograms. Return the Newton step for each bin and the total gain."""
    r_total, h_total = residual.sum(), hessian.sum()
    r_left = residual.cumsum()[:-1]
    h_left = hessian.cumsum()[:-1]
    gains = (
        _leaf_score(r_left, h_left)
        + _leaf_score(r_total - r_left, h_total - h_left)
        - _leaf_score(r_total, h_total)
    )
    if not depth or gains.max(initial=0) <= 0:
        return np.full(len(residual), r_total / (h_total + _L2_PENALTY)), 0.0
    children = slice(gains.argmax() + 1), slice(gains.argmax() + 1, None)
    steps, child_gains = zip(
        *(
            _fit_feature_tree(residual[child], hessian[child], depth - 1)
            for child in children
        )
    )
    return np.concatenate(steps), gains.max() + sum(child_gains)


def _fit_pair_tree(
    residual: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a tree with one split per feature in a pair. Splits are chosen jointly, as each may have no gain alone."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        prefix = histogram.cumsum(axis=0).cumsum(axis=1)
        row_sums, col_sums = prefix[:, -1:], prefix[-1:]
        return np.stack(
            [
                prefix,
                row_sums - prefix,
                col_sums - prefix,
                prefix[-1, -1] - row_sums - col_sums + prefix,
            ]
        )

    residual_sums = sum_quadrants(residual)
    hessian_sums = sum_quadrants(hessian)
    scores = _leaf_score(residual_sums, hessian_sums).sum(axis=0)
    (best_row, best_col), (rows, columns) = np.unravel_index(
        scores.argmax(), scores.shape
    ), np.indices(scores.shape)
    steps = residual_sums[:, best_row, best_col] / (
        hessian_sums[:, best_row, best_col] + _L2_PENALTY
    )
    return (
        steps[2 * (rows > best_row) + (columns > best_col)],
        scores.max() - scores[-1, -1],
    )
