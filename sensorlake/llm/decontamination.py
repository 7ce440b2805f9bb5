"""Benchmark contamination detection using a prefix-filtered set similarity join (Chaudhuri et al., 2006).

Each benchmark item is split into sliding *windows* of words, each represented as a set of positional shingles. A
document span of the same length contains a window if it matches enough of that set. If at most m mismatches are
allowed, the span must match one of any m + 1 shingles. The join therefore needs only a window's *prefix*, its m + 1
rarest shingles:

1. A first pass over the corpus counts the benchmark's shingles to rank them by frequency.
2. A second pass extracts prefix shingle occurrences with their context. Documents with none skip the remaining steps.
3. The occurrences are joined to the prefixes. A length filter checks that the document is long enough for the window,
   and a position filter checks that the window fits on both sides of the shingle.
4. The remaining candidates are verified against the actual words, so hashes only determine what is compared.

The benchmark can be any size. Only a `HashFilter` of it is sent to tasks, and the joins check sizes and salt hot keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.evaluation import evaluate_once
from sensorlake.functions.numbers import integer_divide
from sensorlake.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    mix64,
    window_hashes,
)
from sensorlake.llm.frames import add_computed_columns, other_columns, work_tables
from sensorlake.llm.hash_filter import HashFilter
from sensorlake.llm.parcels import to_list_array, to_struct_array
from sensorlake.llm.text import Pieces, Texts, factorize, iter_batches
from sensorlake.operators.grouping import top_per_group
from sensorlake.operators.skew import lookup_join
from sensorlake.sources.scratch import spill_to_parquet

_WINDOWS_SCHEMA = (
    "windows array<struct<wording: binary, size: long, shingles: array<long>>>"
)
_PROBES_SCHEMA = "n_words long, probes array<struct<shingle: long, position: long, context_start: long, context: binary>>"
_HITS_SCHEMA = "n_hit long, hit_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ContainmentCriteria:
    """A span contains a window of ``window_words`` if at least ``share`` of its shingles match by position.

    A share of 1 requires an exact word sequence match, while a lower share allows substitutions. A non-empty item
    shorter than ``window_words`` forms a single window, so a large value compares whole items. Likewise, a window
    shorter than ``shingle_words`` forms a single shingle.
    """

    window_words: int = 10
    shingle_words: int = 3
    share: float = 1.0

    def __post_init__(self) -> None:
        if not (
            self.window_words >= 1 and self.shingle_words >= 1 and 0 < self.share <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and the share must be above 0 and at most 1."
            )

    def may_lack(self, n_shingles: Column) -> Column:
        """Return the maximum number of mismatches allowed for a window with ``n_shingles`` shingles."""
        mismatch_ratio = 1 - Fraction(self.share).limit_denominator(1_000_000)
        return integer_divide(
            n_shingles.cast("long") * mismatch_ratio.numerator,
            mismatch_ratio.denominator,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContainmentCriteria = ContainmentCriteria(),
) -> DataFrame:
    """Flag the spans of each ``text`` that contain a window of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every row is returned
    with its text replaced by ``n_words``, ``n_hit``, ``hit_spans`` (maximal runs of flagged words, as ``start`` and
    ``end`` word offsets) and the sorted ``item_ids`` of the matching items.

    Texts are never truncated on either side, and null or empty texts have no words. Rows are evaluated independently,
    including duplicates. Item ids are deduplicated, and an item with a null id flags words but is not listed.
    An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    row = F.struct(
        *other_columns(docs, "text", "n_words", "n_hit", "hit_spans", "item_ids")
    ).alias("row")
    with work_tables(docs.sparkSession) as materialize:
        windowed = add_computed_columns(
            benchmark,
            "text",
            lambda texts: _extract_windows(texts, criteria),
            _WINDOWS_SCHEMA,
        )
        item_windows = materialize(
            windowed.select("item_id", F.inline("windows")).distinct()
        )
        windows = materialize(item_windows.drop("item_id").distinct())
        shingle_lengths = F.collect_set(F.least("size", F.lit(criteria.shingle_words)))
        shingle_lengths, longest = windows.agg(
            F.array_sort(shingle_lengths), F.coalesce(F.max("size"), F.lit(1))
        ).first()

        window_shingles = windows.select(
            "wording", "size", F.posexplode("shingles").alias("place", "shingle")
        )
        counts = materialize(
            _count_shingle_occurrences(
                docs, HashFilter.of(window_shingles, "shingle"), shingle_lengths
            )
        )
        prefixes = materialize(
            select_rarest_shingles(window_shingles, counts, criteria, longest)
        )
        doc_probes = _extract_probes(
            docs.select(row, "text"),
            HashFilter.of(prefixes, "shingle"),
            shingle_lengths,
            longest,
        )
        doc_probes = spill_to_parquet(
            doc_probes.withColumns(
                {
                    "number": F.monotonically_increasing_id(),
                    "suspect": F.size("probes") > 0,
                }
            )
        )

        matches = materialize(
            _verify_candidates(_find_candidate_spans(doc_probes, prefixes), criteria)
        )
        matched_windows = matches.select("number", "wording").distinct()
        matched_items = lookup_join(
            matched_windows, item_windows.select("wording", "item_id"), ["wording"]
        )
        item_ids_by_doc = matched_items.groupBy("number").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids")
        )
        hits = spill_to_parquet(
            _merge_hit_spans(matches).join(item_ids_by_doc, "number")
        )

    doc_rows = doc_probes.drop("probes")
    annotated = (
        doc_rows.filter("suspect")
        .join(hits, "number", "left")
        .unionByName(doc_rows.filter("NOT suspect"), True)
    )
    defaults = {"n_hit": F.lit(0), "hit_spans": F.array(), "item_ids": F.array()}
    return annotated.select(
        "row.*",
        "n_words",
        *(F.coalesce(name, default).alias(name) for name, default in defaults.items()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContainmentCriteria = ContainmentCriteria(),
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which `find_contamination` flags no words."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("document")), benchmark, criteria
    )
    return annotated.filter(F.col("n_hit") == 0).select("document.*")


def select_rarest_shingles(
    window_shingles: DataFrame,
    counts: DataFrame,
    criteria: ContainmentCriteria,
    longest: int,
) -> DataFrame:
    """Select each window's prefix by corpus ``occurrences``. Shingles absent from the corpus cannot match and are dropped."""
    rarest_first = [F.asc_nulls_first("occurrences"), "shingle", "place"]
    ranked = top_per_group(
        lookup_join(window_shingles, counts, ["shingle"], "left"),
        ["wording"],
        rarest_first,
        longest,
        "rank",
    )
    in_prefix = F.col("rank") <= criteria.may_lack(_shingle_count(criteria)) + 1
    return ranked.filter(in_prefix & F.col("occurrences").isNotNull()).select(
        *window_shingles.columns
    )


def _shingle_count(criteria: ContainmentCriteria) -> Column:
    return F.greatest(F.col("size") - criteria.shingle_words + 1, F.lit(1))


def _count_shingle_occurrences(
    docs: DataFrame, bloom_filter: HashFilter, shingle_lengths: Sequence[int]
) -> DataFrame:
    """Count the corpus-wide ``occurrences`` of each ``shingle`` that passes the Bloom filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_batches(batch["text"], 1 << 20)
        ):
            _, shingles = _find_shingle_occurrences(
                Texts.of(texts).plain_words(), broadcast_filter.value, shingle_lengths
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)),
                ["shingle", "occurrences"],
            )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, occurrences long"
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _extract_probes(
    docs: DataFrame,
    bloom_filter: HashFilter,
    shingle_lengths: Sequence[int],
    longest: int,
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``probes``: shingles that pass the filter, with enough context for any window."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def build_probes(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = Texts.of(texts).plain_words()
        positions, shingles = _find_shingle_occurrences(
            words, broadcast_filter.value, shingle_lengths
        )
        probe_offsets = np.searchsorted(positions, words.offsets)
        text_starts = words.offsets[offsets_to_segment_ids(probe_offsets)]
        text_ends = words.offsets[offsets_to_segment_ids(probe_offsets) + 1]
        starts = np.maximum(positions - longest + 1, text_starts)
        ends = np.minimum(positions + longest, text_ends)
        context = _join_word_spans(words, starts, ends - starts)
        probes = to_struct_array(
            shingle=shingles,
            position=positions - text_starts,
            context_start=starts - text_starts,
            context=context,
        )
        return {"n_words": words.counts, "probes": to_list_array(probe_offsets, probes)}

    return add_computed_columns(docs, "text", build_probes, _PROBES_SCHEMA).drop("text")


def _find_candidate_spans(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find the spans (``start``, ``end``) that match a window's prefix shingle by position and fit within their text."""
    probes = doc_probes.filter("suspect").select(
        "number", "n_words", F.inline("probes")
    )
    start = F.col("position") - F.col("place")
    length_filter = F.col("n_words") >= F.col("size")
    position_filter = start.between(0, F.col("n_words") - F.col("size"))
    candidates = lookup_join(probes, prefixes, ["shingle"]).filter(
        length_filter & position_filter
    )
    return candidates.withColumns({"start": start, "end": start + F.col("size")})


def _verify_candidates(
    candidates: DataFrame, criteria: ContainmentCriteria
) -> DataFrame:
    """Keep the candidates whose actual words meet the containment criteria for their window."""
    context, window = (
        F.split(F.col(name).cast("string"), " ") for name in ("context", "wording")
    )
    span = F.slice(
        context,
        (F.col("start") - F.col("context_start") + 1).cast("int"),
        F.col("size").cast("int"),
    )
    tokenized = candidates.select("*", evaluate_once(span=span, window=window))
    positions = F.sequence(F.lit(1), _shingle_count(criteria).cast("int"))
    length = criteria.shingle_words
    mismatches = F.filter(
        positions,
        lambda position: F.slice("span", position, length)
        != F.slice("window", position, length),
    )
    is_match = (F.col("span") == F.col("window")) | (
        F.size(mismatches) <= criteria.may_lack(_shingle_count(criteria))
    )
    return tokenized.filter(is_match).select("number", "wording", "start", "end")


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matched spans, collecting at most one span per start position."""

    def merge_batch(spans: pa.ListArray) -> dict[str, np.ndarray | pa.Array]:
        doc_shift = pc.list_parent_indices(spans).to_numpy() << 32
        starts, ends = merge_spans(
            *(bounds.to_numpy() + doc_shift for bounds in spans.flatten().flatten())
        )
        offsets = np.searchsorted(starts, np.arange(len(spans) + 1) << 32)
        merged_spans = to_struct_array(start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF)
        return {
            "n_hit": segment_sums(ends - starts, offsets),
            "hit_spans": to_list_array(offsets, merged_spans),
        }

    longest_spans = matches.groupBy("number", "start").agg(F.max("end").alias("end"))
    spans_by_doc = longest_spans.groupBy("number").agg(
        F.collect_list(F.struct("start", "end")).alias("hit_spans")
    )
    return add_computed_columns(spans_by_doc, "hit_spans", merge_batch, _HITS_SCHEMA)


def _extract_windows(
    texts: pa.Array, criteria: ContainmentCriteria
) -> dict[str, pa.Array]:
    words = Texts.of(texts).plain_words()
    windows_per_text = np.maximum(
        words.counts - criteria.window_words + 1, words.counts > 0
    )
    sizes = np.repeat(np.minimum(words.counts, criteria.window_words), windows_per_text)
    starts = concat_ranges(words.offsets[:-1], windows_per_text)
    lengths = np.minimum(sizes, criteria.shingle_words)
    shingles_per_window = sizes - lengths + 1
    positions = concat_ranges(starts, shingles_per_window)
    lengths = np.repeat(lengths, shingles_per_window)
    hashes = words.hashes()
    shingles = np.zeros(len(positions), np.uint64)
    for length in np.unique(lengths).tolist():
        shingles[lengths == length] = _hash_shingles(hashes, length)[
            positions[lengths == length]
        ]
    shingles = to_list_array(
        lengths_to_offsets(shingles_per_window), shingles.view(np.int64)
    )
    windows = to_struct_array(
        wording=_join_word_spans(words, starts, sizes), size=sizes, shingles=shingles
    )
    return {"windows": to_list_array(lengths_to_offsets(windows_per_text), windows)}


def _hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    return mix64(window_hashes(word_hashes, length))


def _find_shingle_occurrences(
    words: Pieces, bloom_filter: HashFilter, shingle_lengths: Sequence[int]
) -> np.ndarray:
    """Return the start positions and hashes of shingles of the given lengths that pass the filter, sorted by position."""
    hashes = words.hashes()
    occurrences_by_length = [np.zeros((2, 0), np.int64)]
    for length in shingle_lengths:
        shingles = _hash_shingles(hashes, length)
        positions = bloom_filter.passing(shingles)
        positions = positions[
            positions + length
            <= words.offsets[np.searchsorted(words.offsets, positions, "right")]
        ]
        occurrences_by_length.append(
            np.stack([positions, shingles[positions].view(np.int64)])
        )
    occurrences = np.hstack(occurrences_by_length)
    return occurrences.take(np.argsort(occurrences[0], kind="stable"), axis=1)


def _join_word_spans(words: Pieces, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join the words of each span with single spaces."""
    codes, unique_idx = factorize(concat_ranges(starts, counts))
    byte_starts = words.starts[unique_idx]
    lengths = words.ends[unique_idx] - words.starts[unique_idx]
    tokens = Texts(
        words.data[concat_ranges(byte_starts, lengths)], lengths_to_offsets(lengths)
    ).to_arrow()
    return pc.binary_join(
        to_list_array(lengths_to_offsets(counts), tokens.take(codes)), b" "
    )
