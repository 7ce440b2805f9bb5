"""Score document quality with an additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.additive_model import AdditiveModel, fit_additive_model
from sensorlake.llm.frames import add_computed_columns, bounded_sample, seeded_fraction
from sensorlake.llm.parcels import to_list_array
from sensorlake.llm.text_statistics import BATCH_BYTES, RATIOS, count_all

FEATURES = ("n_words", *RATIOS)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, seed: int = 0
) -> AdditiveModel:
    """Fit a classifier for ``labels.quality`` (0 or 1) on the full texts of at most ``max_rows`` labelled documents.

    The model's tables follow the order of `FEATURES`. Labels that are null, have any other value or match no
    ``doc_id`` are ignored; duplicate rows are each counted. With no labels, every score is 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = bounded_sample(valid_labels, max_rows, seed, "doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    featurized = add_computed_columns(
        labelled, "text", _feature_lists, "features array<double>", BATCH_BYTES
    )
    rows = (
        featurized.orderBy(seeded_fraction(seed, "doc_id"), "features")
        .select("quality", "features")
        .take(max_rows)
    )
    features = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    return fit_additive_model(features, np.array([row.quality for row in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, using only ``text``. Does not shuffle.

    Texts are never truncated. A null text is scored as an empty one, identical texts get the same score, and an
    empty input yields an empty result.
    """
    return add_computed_columns(
        docs,
        "text",
        lambda texts: {"score": model.probabilities(_extract_features(texts))},
        "score double",
        BATCH_BYTES,
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = count_all(texts)
    ratios = (
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    )
    return np.column_stack([counts["n_words"], *ratios])


def _feature_lists(texts: pa.Array) -> dict[str, pa.Array]:
    return {
        "features": to_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), _extract_features(texts).ravel()
        )
    }
