"""Quality rules: two fixed limits, plus an isolation forest that flags documents with anomalous statistics.

Fitting and applying the rules both take the output of `text_statistics`, so the corpus is read only once
no matter how often the rules are refitted.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.frames import add_computed_columns, bounded_sample
from sensorlake.llm.isolation_forest import IsolationForest, fit_isolation_forest
from sensorlake.llm.text_statistics import ratio

# Length-independent ratios, so that long documents are not penalized. Duplicate lines are left to the fixed limit:
# a single repeated line in a short text is an outlier, but does not indicate low quality.
RULE_STATISTICS = (
    "word_length",
    "symbols_per_word",
    "short_share",
    "stutter_share",
    "marked_share",
    "capital_share",
    "punctuation_share",
)

# Thresholds are quantized to multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 1024


@dataclass(frozen=True)
class BaseLimits:
    """A document's minimum word count, and the maximum percentage of its words in repeated windows."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return a boolean column that is true if a row's statistics violate either limit."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityRules:
    """A document is kept if it is within the ``limits`` and its anomaly score is at most ``threshold``."""

    limits: BaseLimits
    forest: IsolationForest
    threshold: float


def fit_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    limits: BaseLimits = BaseLimits(),
    n_trees: int = 200,
    rows_per_tree: int = 128,
    seed: int = 0,
) -> QualityRules:
    """Fit the isolation forest on documents within the limits, and tune its threshold on ``labels.quality`` (0 or 1).

    Training uses at most ``n_trees * rows_per_tree`` rows sampled from the whole corpus. A small sample per
    tree prevents masking, where a cluster of similar low-quality documents looks normal.

    The threshold minimizes misclassifications over *all* labelled rows. If rejecting rows does not help, as when
    there are no labels, it is 1 and only the limits apply. Null labels and ids are ignored.
    """
    passing = statistics.filter(~limits.failed())
    sample = bounded_sample(
        passing.select("doc_id", _features()),
        n_trees * rows_per_tree,
        seed,
        "doc_id",
        "features",
    )
    features = np.array([row.features for row in sample.collect()]).reshape(
        -1, len(RULE_STATISTICS)
    )
    untuned_rules = QualityRules(
        limits, fit_isolation_forest(features, n_trees, rows_per_tree, seed), 1.0
    )

    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    labelled = apply_quality_rules(
        passing.drop("quality").join(valid_labels, "doc_id"), untuned_rules
    )
    histogram = labelled.groupBy(F.ceil(F.col("anomaly") * _THRESHOLD_STEPS)).agg(
        F.sum(2 * F.col("quality") - 1)
    )
    return replace(untuned_rules, threshold=_best_threshold(dict(histogram.collect())))


def apply_quality_rules(statistics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``anomaly`` (0 to 1), ``base_failed`` and ``kept`` to each row. Does not shuffle.

    Null and empty texts fail because they have no words. Rows with identical statistics get the same result.
    Statistics cover the full text regardless of length, and an empty input yields an empty result.
    """

    def score_batch(features: pa.ListArray) -> dict[str, np.ndarray]:
        return {
            "anomaly": rules.forest.scores(
                features.flatten().to_numpy().reshape(-1, len(RULE_STATISTICS))
            )
        }

    scored = add_computed_columns(
        statistics, _features(), score_batch, "anomaly double"
    )
    failed = rules.limits.failed()
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("anomaly") <= rules.threshold)}
    )


def _features() -> Column:
    return F.array(*map(ratio, RULE_STATISTICS)).alias("features")


def _best_threshold(good_minus_bad: dict[int, int]) -> float:
    """Return the threshold that maximizes the cumulative count of good rows minus bad rows.

    Ties resolve to 1.0 if it is optimal, and otherwise to the median optimal step.
    """
    cumulative_gain = np.cumsum(
        [good_minus_bad.get(step, 0) for step in range(_THRESHOLD_STEPS + 1)]
    )
    best_steps = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return (
        1.0
        if best_steps[-1] == _THRESHOLD_STEPS
        else float(best_steps[len(best_steps) // 2] / _THRESHOLD_STEPS)
    )
