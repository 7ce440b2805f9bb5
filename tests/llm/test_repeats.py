"""Test byte-level and word-level substring deduplication against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import substring_dedup, suffix_dedup
from sensorlake.llm.parcels import to_struct_array
from sensorlake.llm.shared_windows import BlockedCorpus
from sensorlake.llm.spill import SpillSpace
from sensorlake.llm.substring_dedup import merge_paths, remove_repeated_words
from sensorlake.llm.suffix_dedup import remove_repeated_bytes
from sensorlake.llm.text import Texts
from sensorlake.llm.windows import DocumentFragments, TextUnits
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    find_marked_runs,
    generate_text,
    reference_repeated_units,
)

CONFLICTING_COLUMNS = ("block", "row", "shard", "start", "a.b", "N_REMOVED")
PASSAGE = generate_text(1, 70, "ök")
LONG = generate_text(2, 9_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(seed, seed)} {PASSAGE}\n{generate_text(-seed, 25)}"
        for seed in range(10, 30)
    ),
    *(
        replace_random_words(generate_text(3, 200, "жи"), seed % 3, seed)
        for seed in range(12)
    ),
    LONG,
    replace_random_words(LONG, 5, 0).replace(" ", "  ", 300),
    *EDGE_CASE_TEXTS,
]
# IDs are in reverse row order, followed by duplicate rows, duplicate IDs and null IDs.
ROWS = [
    *((20 - i, text) for i, text in enumerate(TEXTS)),
    *[(100, generate_text(4, 80))] * 2,
    (100, generate_text(4, 90)),
    (2**62, generate_text(4, 100)),
    *[(None, generate_text(4, 170))] * 2,
    (None, None),
]
# Tiny blocks and slices exercise the same code paths as a huge corpus skewed by frequent passages.
SMALL_SIZE_LIMITS = {"block_bytes": 9_000, "shard_bytes": 12_000, "slice_documents": 4}


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (21, {**SMALL_SIZE_LIMITS, "memory_bytes": 50_000})],
)
def test_byte_dedup_matches_brute_force(spark, length, options):
    deduped = remove_repeated_bytes(
        documents(spark, ROWS, *CONFLICTING_COLUMNS), length, **options
    )
    expected = [
        (
            doc_id,
            *["mine"] * 5,
            (
                None
                if text is None
                else bytes(b for b, removed in zip(units, mask) if not removed)
            ),
        )
        + (len(units), sum(mask), find_marked_runs(mask))
        for (doc_id, text), (units, mask) in zip(
            ROWS, reference_repeated_units(ROWS, length, by_words=False)
        )
    ]
    assert_rows(deduped, expected)


@pytest.mark.parametrize(("length", "options"), [(50, {}), (7, SMALL_SIZE_LIMITS)])
def test_word_dedup_matches_brute_force(spark, length, options):
    deduped = remove_repeated_words(
        documents(spark, ROWS, *CONFLICTING_COLUMNS), length, **options
    )
    expected = [
        (
            doc_id,
            *["mine"] * 5,
            (
                None
                if text is None
                else [w.decode() for w, removed in zip(units, mask) if not removed]
            ),
        )
        + (len(units), sum(mask), find_marked_runs(mask))
        for (doc_id, text), (units, mask) in zip(
            ROWS, reference_repeated_units(ROWS, length, by_words=True)
        )
    ]
    assert_rows(
        deduped.withColumn(
            "text", F.regexp_extract_all("text", F.lit(r"[^\x09-\x0D ]+"), 0)
        ),
        expected,
    )


def test_whole_characters_option_preserves_partially_matched_characters(spark):
    docs = documents(spark, [(1, "Ã12345678é"), (2, "Ń12345678è")])
    assert (
        remove_repeated_bytes(docs, 8).filter("doc_id = 2").first().kept_bytes
        == b"\xc5\xa8"
    )
    assert (
        remove_repeated_bytes(docs, 8, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept_bytes
        == "Ńè".encode()
    )


def test_word_dedup_preserves_whitespace_and_scans_input_once(spark):
    deduped = remove_repeated_words(
        documents(spark, [(1, "b c d"), (2, " a\n\nb  c\td e\nf")]), 3
    )
    assert sorted(row.text for row in deduped.collect()) == [" a\n\ne\nf", "b c d"]
    final_plan = (
        deduped._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("Scan ExistingRDD") == 1


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_empty_or_null_input(spark, remove, rows):
    assert_rows(
        remove(documents(spark, rows)).select("doc_id", "n_removed"),
        [(doc_id, 0) for doc_id, _ in rows],
    )


def test_duplicate_texts_are_distributed_across_shards(spark):
    def count_fragments(batches):
        for fragments in batches:
            forward_mask = np.zeros(fragments.units.offsets[-1], bool)
            yield fragments, to_struct_array(
                count=np.array([len(fragments.start)])
            ), forward_mask

    corpus = BlockedCorpus(
        documents(spark, enumerate(["x" * 60] * 400)), 50, False, 4_000, 4_000, 8
    )
    counts = [
        row["count"] for row in corpus.search(count_fragments, "count: long").collect()
    ]
    assert sum(counts) == 400 and max(counts) < 100


def generate_periodic_texts(count, size):
    """Yield (doc_id, text) rows that repeat a word or phrase, some with interruptions or a unique pattern."""
    patterns = [
        "ka ",
        "la le\nlu ",
        generate_text(5, 9) + " ",
        generate_text(6, 30, "жи") + " ",
    ]
    for i in range(count):
        pattern = patterns[i % 4] if i % 7 else f"{i} "
        text = (pattern * (size // len(pattern)))[i % 5 :]
        yield i * 37 % count, replace_random_words(text, i % 3, i) + generate_text(
            i, i % 11
        )


@pytest.mark.parametrize(
    ("remove", "by_words"),
    [(remove_repeated_bytes, False), (remove_repeated_words, True)],
)
def test_periodic_text_dedup_matches_brute_force(spark, remove, by_words):
    rows = list(generate_periodic_texts(200, 6_000))
    deduped = remove(documents(spark, rows), block_bytes=200_000, shard_bytes=256_000)
    expected = [
        find_marked_runs(mask)
        for _, mask in reference_repeated_units(rows, 50, by_words)
    ]
    assert_rows(
        deduped.select("doc_id", "removed_spans"),
        zip((doc_id for doc_id, _ in rows), expected),
    )


def shard_sizes(corpus):
    """Return the number of text bytes each non-empty shard receives from the blocks."""

    def sum_fragment_bytes(batches):
        all_batches = list(batches)
        size = to_struct_array(
            size=np.array(
                [sum(len(fragments.units.texts.data) for fragments in all_batches)]
            )
        )
        yield all_batches[0], size, np.zeros(all_batches[0].units.offsets[-1], bool)

    return [
        row.size
        for row in corpus.search(sum_fragment_bytes, "size: long").collect()
        if row.size
    ]


@pytest.mark.parametrize("by_words", [False, True])
def test_periodic_texts_stay_within_shard_size_limit(spark, by_words):
    corpus = BlockedCorpus(
        documents(spark, enumerate(["ka " * 20_000] * 200)),
        50,
        by_words,
        1 << 20,
        1 << 18,
        1_024,
    )
    assert 0 < max(shard_sizes(corpus)) < 1 << 18


def generate_padded_listings(count, num_entries, by_words):
    """Yield documents of numbers separated by fixed padding. Windows differ but mostly share the padding's signature."""
    padding = generate_text(7, 44) if by_words else generate_text(7, 44)[:42]
    for doc_id in range(count):
        numbers = np.random.default_rng(doc_id).integers(
            10 * num_entries, size=num_entries
        )
        yield doc_id, "".join(f"{number} {padding} " for number in numbers)


@pytest.mark.parametrize("by_words", [False, True])
def test_long_texts_sharing_a_signature_are_sliced_by_byte_size(spark, by_words):
    docs = documents(spark, generate_padded_listings(3, 40_000, by_words))
    sizes = shard_sizes(BlockedCorpus(docs, 50, by_words, 1 << 20, 1 << 20, 1_024))
    assert len(sizes) >= 6 and max(sizes) < 1.5 * np.mean(sizes)


@pytest.mark.parametrize(
    ("remove", "by_words"),
    [(remove_repeated_bytes, False), (remove_repeated_words, True)],
)
def test_dedup_across_slice_boundaries_matches_brute_force(spark, remove, by_words):
    rows = list(generate_padded_listings(3, 1_200, by_words))
    deduped = remove(documents(spark, rows), shard_bytes=20_000)
    expected = [
        find_marked_runs(mask)
        for _, mask in reference_repeated_units(rows, 50, by_words)
    ]
    assert_rows(deduped.select("doc_id", "removed_spans"), enumerate(expected))


def test_memory_budget_is_enforced_without_spill_directory(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_mounted_shared_folder", lambda session: None)
    rows = [
        (doc_id, replace_random_words(generate_text(doc_id // 2, 400), 2, doc_id))
        for doc_id in range(120)
    ]
    deduped = remove_repeated_bytes(
        documents(spark, rows), memory_bytes=400_000
    ).select("doc_id", "n_removed")
    assert_rows(
        deduped,
        enumerate(
            sum(mask) for _, mask in reference_repeated_units(rows, 50, by_words=False)
        ),
    )
    with pytest.raises(Exception, match="name a spill folder"):
        remove_repeated_bytes(documents(spark, rows[:2]), memory_bytes=1_000).collect()


def test_merges_only_non_branching_paths(spark):
    schema = "head long, tail long, edges long, colour long, source_block long, source_start long, repeats string"
    segments = [
        (1, 2, 3, 7, 0, 10, "a"),
        (2, 3, 1, 7, 0, 13, "x"),
        (3, 4, 2, 7, 0, 14, "y"),
        (4, 5, 1, 8, 0, 16, "b"),
    ]
    merged = merge_paths(
        spark.createDataFrame([*segments, (5, 6, 1, 7, 0, 17, "c")], schema)
    )
    assert_rows(
        merged.select("source_start", "edges", "repeats"),
        [(10, 6, "a"), (16, 1, "b"), (17, 1, "c")],
    )


def test_span_with_mismatched_source_digest_is_not_removed():
    units = TextUnits(Texts.of(pa.array(["a b c", "a  b c ab c d"])), True, 3)
    (digest,) = substring_dedup._digest_spans(
        units, np.array([0]), np.array([3])
    ).to_pylist()
    starts, ends = substring_dedup._verify_spans(
        units, pa.table({"start": [3, 6], "end": [6, 9], "digest": [digest] * 2})
    )
    assert (starts.tolist(), ends.tolist()) == ([3], [6])


def generate_common_phrase_texts(count):
    """Return synthetic documents sharing a phrase shorter than a window; every tenth also repeats the previous suffix."""
    phrase = "as everyone in the valley has long known"
    rng = np.random.default_rng(0)
    noise = [rng.bytes(20).hex() for _ in range(2 * count)]
    return [
        (doc_id, noise[count + doc_id] + phrase + noise[doc_id - (doc_id % 10 == 9)])
        for doc_id in range(count)
    ]


def test_common_phrase_that_fits_in_one_shard_is_not_sliced(spark):
    def get_max_level(batches):
        for fragments in batches:
            forward_mask = np.zeros(fragments.units.offsets[-1], bool)
            yield fragments, to_struct_array(
                level=fragments.level.max(initial=0, keepdims=True)
            ), forward_mask

    rows = generate_common_phrase_texts(300)
    corpus = BlockedCorpus(documents(spark, rows), 50, False, 1 << 20, 1 << 20, 32)
    assert {
        row.level for row in corpus.search(get_max_level, "level: long").collect()
    } == {0}
    deduped = remove_repeated_bytes(documents(spark, rows), slice_documents=32).select(
        "doc_id", "removed_spans"
    )
    assert_rows(
        deduped,
        enumerate(
            find_marked_runs(mask)
            for _, mask in reference_repeated_units(rows, 50, by_words=False)
        ),
    )


def test_only_passages_with_duplicate_windows_are_suffix_sorted(monkeypatch):
    rows = generate_common_phrase_texts(300)
    original_sort = suffix_dedup.sorted_suffixes
    sorted_sizes = []

    def sort_spy(text, *args):
        sorted_sizes.append(len(text))
        return original_sort(text, *args)

    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", sort_spy)
    texts = Texts.of(pa.array([text for _, text in rows]))
    ids = np.arange(300)
    zeros = np.zeros(300, np.int64)
    fragments = DocumentFragments(ids, ids, zeros, zeros, TextUnits(texts, False, 50))
    results = suffix_dedup._search_shard(
        50, SpillSpace(None, 1 << 20), iter([fragments])
    )
    actual_spans = [
        tuple(span.values()) for _, spans, _ in results for span in spans.to_pylist()
    ]
    expected_masks = enumerate(
        mask for _, mask in reference_repeated_units(rows, 50, by_words=False)
    )
    assert actual_spans == [
        (doc_id, run["start"], run["end"])
        for doc_id, mask in expected_masks
        for run in find_marked_runs(mask)
    ]
    assert 0 < sum(sorted_sizes) < len(texts.data) / 5
