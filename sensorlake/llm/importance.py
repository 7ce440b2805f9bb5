"""Selection of documents that resemble a target corpus, using importance resampling (Xie et al., 2023).

Both corpora are modeled as bags of hashed word n-grams. A document's weight is its log-likelihood ratio between the
target and source corpora. Adding Gumbel noise and taking the top scores samples documents without replacement, in
proportion to the likelihood ratio. Logarithms are stored as fixed-point thousandths, so sums are exact in any order.

    hashed = spill_to_parquet(hash_features(docs, hashing))
    log_ratios = fit_log_ratios(hashed, hash_features(target, hashing), hashing)
    draw(add_importance_weights(hashed, log_ratios), percent=10).where("rank IS NOT NULL")
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import lengths_to_offsets, segment_sums
from sensorlake.llm.crc_dictionary import WordPayloads
from sensorlake.llm.frames import (
    add_computed_columns,
    doc_id_or_sentinel,
    other_columns,
)
from sensorlake.llm.parcels import to_list_array, to_struct_array
from sensorlake.llm.text import Texts
from sensorlake.operators.ordered import assign_sequential_ids
from sensorlake.sources.scratch import spill_to_parquet

# Bucket counts are collected to the driver and their log ratios are broadcast, so cap the arrays at 32 MB.
MAX_BUCKETS = 1 << 22

_FIXED_POINT_SCALE = 1000
_SKETCH_ACCURACY = 1_000
_DICTIONARY_BYTES = 2 << 20
_FEATURES_SCHEMA = (
    "n_words long, n_features long, features array<struct<bucket: int, count: int>>"
)


@dataclass(frozen=True)
class FeatureHashing:
    """Features are n-grams of ``shortest`` to ``longest`` words, hashed by their CRC-32 modulo ``buckets``."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Runs need 1 <= shortest <= longest words, and there can be 1 to {MAX_BUCKETS} buckets."
            )


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    hashing: FeatureHashing = FeatureHashing(),
    percent: float = 10,
    min_words: int = 20,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Weight each document against ``target``, then use `draw` to sample ``percent`` of those with at least ``min_words``.

    Every row is returned with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null unless
    the row is sampled. Each text is scanned once, without truncation, and is stored only if ``keep_text`` is set.
    Null or empty texts have weight 0. Duplicate rows are each counted and can each be sampled. An empty target is
    treated as uniform over the buckets, and an empty corpus returns no rows.
    """
    hashed = hash_features(
        docs.select("doc_id", "text", _pack_row(docs, keep_text)), hashing
    )
    hashed = spill_to_parquet(hashed.drop("text"))
    weighted = add_importance_weights(
        hashed,
        fit_log_ratios(hashed, hash_features(target.select("text"), hashing), hashing),
    )
    ranked = draw(weighted, percent, min_words, seed)
    return ranked.select("row.*", "n_words", "n_features", "weight", "score", "rank")


def hash_features(docs: DataFrame, hashing: FeatureHashing) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``features``, a sparse (``bucket``, ``count``) histogram of the ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    """
    return add_computed_columns(
        docs,
        "text",
        lambda texts: _build_histograms(texts, hashing),
        _FEATURES_SCHEMA,
        _DICTIONARY_BYTES,
    )


def bucket_counts(hashed: DataFrame, hashing: FeatureHashing) -> np.ndarray:
    """Count the features in each bucket across all rows. Each task pre-aggregates to one count per bucket."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(hashing.buckets, np.int64)
        for batch in batches:
            np.add.at(counts, *_buckets_and_counts(batch["features"]))
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    totals = (
        hashed.select("features")
        .mapInArrow(aggregate_partition, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
    )
    counts, (buckets, sums) = (
        np.zeros(hashing.buckets, np.int64),
        totals.toArrow().columns,
    )
    counts[buckets.to_numpy()] = sums.to_numpy()
    return counts


def fit_log_ratios(
    corpus: DataFrame, target: DataFrame, hashing: FeatureHashing
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_counts, target_counts = (
        bucket_counts(hashed, hashing) + 1.0 for hashed in (corpus, target)
    )
    return np.floor(
        _FIXED_POINT_SCALE
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    ).astype(np.int64)


def add_importance_weights(hashed: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Replace ``features`` with ``weight``, the sum of their log ratios. Requires no shuffle."""
    broadcast_ratios = hashed.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(features: pa.ListArray) -> dict[str, np.ndarray]:
        buckets, counts = _buckets_and_counts(features)
        return {
            "weight": segment_sums(
                broadcast_ratios.value[buckets] * counts,
                lengths_to_offsets(features.value_lengths().to_numpy()),
            )
        }

    return add_computed_columns(
        hashed, "features", compute_weights, "weight long"
    ).drop("features")


def draw(
    weighted: DataFrame, percent: float, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add ``score`` (``weight`` plus Gumbel noise derived from the seed and ``doc_id``) and the ``rank`` of sampled rows.

    Among rows with ``n_words >= min_words``, the top ``percent`` (rounded down) are ranked from 1. Ties are broken
    by ascending id, with nulls last. A quantile sketch, queried with a margin larger than its error, gives a
    lower bound on the sampled scores, so only rows at or above that threshold are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage must be from 0 to 100.")
    row = F.struct(*other_columns(weighted, "score", "rank")).alias("row")
    score = (F.col("weight") + _gumbel_noise(seed)).alias("score")
    scored = spill_to_parquet(
        weighted.select(row, score, doc_id_or_sentinel().alias("doc_id"))
    )

    is_eligible = F.col("row.n_words") >= min_words
    quantile = max(1 - percent / 100 - 2 / _SKETCH_ACCURACY, 0.0)
    n_eligible, threshold = (
        scored.filter(is_eligible)
        .agg(F.count("*"), F.percentile_approx("score", quantile, _SKETCH_ACCURACY))
        .first()
    )
    is_candidate = (is_eligible & (F.col("score") >= F.lit(threshold))).eqNullSafe(True)
    candidates = assign_sequential_ids(
        scored.filter(is_candidate).withColumn("shortfall", -F.col("score")),
        ["shortfall", "doc_id"],
    )
    ranked = candidates.select(
        "row",
        "score",
        F.when(F.col("id") <= Fraction(str(percent)) * n_eligible // 100, F.col("id")),
    )
    unranked = scored.filter(~is_candidate).select("row", "score", F.lit(None))
    return (
        ranked.union(unranked)
        .toDF("row", "score", "rank")
        .select("row.*", "score", "rank")
    )


def _pack_row(docs: DataFrame, keep_text: bool) -> Column:
    excluded = [
        "n_words",
        "n_features",
        "weight",
        "score",
        "rank",
        *([] if keep_text else ["text"]),
    ]
    return F.struct(*other_columns(docs, *excluded)).alias("row")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _build_histograms(
    texts: pa.Array, hashing: FeatureHashing
) -> dict[str, np.ndarray | pa.Array]:
    words = WordPayloads.scan(Texts.of(texts))
    n_buckets = hashing.buckets
    flat_idx = [
        text_ids * n_buckets + crcs % n_buckets
        for text_ids, crcs in words.runs(hashing.shortest, hashing.longest)
    ]
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    offsets = np.searchsorted(flat_idx, np.arange(len(texts) + 1) * n_buckets)
    return {
        "n_words": np.diff(words.offsets),
        "n_features": segment_sums(counts, offsets),
        "features": to_list_array(
            offsets,
            to_struct_array(
                bucket=(flat_idx % n_buckets).astype(np.int32),
                count=counts.astype(np.int32),
            ),
        ),
    }


def _buckets_and_counts(features: pa.ListArray) -> list[np.ndarray]:
    return [
        field.to_numpy().astype(np.int64)
        for field in pc.list_flatten(features).flatten()
    ]
