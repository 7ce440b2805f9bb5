"""Tests for benchmark decontamination against a brute-force reference. All text is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import hash_filter
from sensorlake.llm.decontamination import (
    ContainmentCriteria,
    drop_contaminated,
    find_contamination,
    select_rarest_shingles,
)
from sensorlake.llm.hash_filter import HashFilter
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_contamination,
    documents,
    replace_random_words,
    find_marked_runs,
    generate_text,
)

QUESTION = generate_text(1, 30)
RIDDLE = generate_text(2, 14, "жи")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{generate_text(3, 5)} {QUESTION[:90]}"),
    (2, RIDDLE),
    (3, "Zwei Wörter"),
    (4, "x"),
    (5, "ab " * 12),
    (6, "la le " * 5),
    (None, "uno dos tres cuatro cinco"),
    (7, None),
    (8, " ?! "),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION.upper().replace(" ", " -_"),
    f"{generate_text(4, 20)} {RIDDLE} {generate_text(5, 20)} {RIDDLE}",
    " ".join(RIDDLE.split()[:9]),
    " ".join(RIDDLE.split()[9:]),
    RIDDLE.upper(),
    "zwei, wörter zwei WÖRTER zwei",
    "wörter xx",
    "le la " * 5,
    "0 uno dos tres cuatro cinco x",
    *(
        replace_random_words(QUESTION, num_edits, num_edits)
        for num_edits in range(1, 6)
    ),
]


def benchmark(spark, items):
    return documents(spark, items, "size", "windows").withColumnRenamed(
        "doc_id", "item_id"
    )


def assert_equals_brute_force(
    spark, rows, items, window_size=10, shingle_size=3, threshold="1"
):
    docs_df = documents(spark, rows, "N_hit", "number", "row", "a.b")
    expected = []
    for doc_id, text in rows:
        mask, item_ids = reference_contamination(
            text, items, window_size, shingle_size, threshold
        )
        expected.append(
            (
                doc_id,
                *["mine"] * 3,
                len(mask),
                sum(mask),
                find_marked_runs(mask),
                item_ids,
            )
        )
    assert_rows(
        find_contamination(
            docs_df,
            benchmark(spark, items),
            ContainmentCriteria(window_size, shingle_size, float(threshold)),
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("window", "shingle", "share"), [(10, 3, "1"), (8, 1, "0.75"), (1_000, 2, "0.7")]
)
def test_contamination_matches_brute_force(spark, window, shingle, share):
    rows = [*enumerate(TEXTS), (9, RIDDLE), (9, RIDDLE), (None, QUESTION)]
    assert_equals_brute_force(spark, rows, BENCHMARK_ITEMS, window, shingle, share)


def test_handles_skew_when_benchmark_exceeds_filter_and_broadcast_limits(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(hash_filter, "_MAX_SLOT_BITS", 1)
    rows = list(enumerate([*TEXTS, *["ab " * 15] * 100, *[RIDDLE] * 100]))
    assert_equals_brute_force(
        spark,
        rows,
        [
            *BENCHMARK_ITEMS,
            *((100 + index, f"{RIDDLE} {index}") for index in range(20)),
        ],
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ([], BENCHMARK_ITEMS),
        (TEXTS, []),
        ([generate_text(9, 50, "ök")], BENCHMARK_ITEMS),
    ],
)
def test_handles_empty_inputs_and_uncontaminated_corpus(spark, texts, items):
    assert_equals_brute_force(spark, list(enumerate(texts)), items)


def test_drops_long_document_sharing_suffix_with_long_item(spark):
    rows = [
        (1, f"{generate_text(1, 300_000)} {RIDDLE}"),
        (2, generate_text(2, 300_000)),
        (3, None),
        (3, None),
    ]
    benchmark_df = benchmark(spark, [(1, f"{generate_text(3, 20_000, 'ök')} {RIDDLE}")])
    assert_rows(
        drop_contaminated(documents(spark, rows, "n_hit"), benchmark_df),
        [(*row, "mine") for row in rows[1:]],
    )


@pytest.mark.parametrize(("share", "prefix"), [(1.0, []), (0.8, [3]), (0.5, [3, 1])])
def test_selects_only_rarest_shingles_as_join_keys(spark, share, prefix):
    shingles_df = spark.range(5).selectExpr(
        "'window' AS wording", "7 AS size", "id AS place", "id AS shingle"
    )
    counts_df = spark.createDataFrame(
        [(0, 900), (1, 20), (3, 1), (4, 50)], "shingle long, occurrences long"
    )
    rarest_df = select_rarest_shingles(
        shingles_df, counts_df, ContainmentCriteria(7, 3, share), longest=7
    )
    assert_rows(rarest_df.select("shingle"), [(shingle,) for shingle in prefix])


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed_df = spark.range(200_000).select("id", F.xxhash64("id").alias("hash"))
    hashes = hashed_df.toArrow()["hash"].to_numpy().view(np.uint64)
    matched_indices = HashFilter.of(hashed_df.filter("id < 5000"), "hash").passing(
        hashes
    )
    assert (
        matched_indices[:5_000].tolist() == list(range(5_000))
        and len(matched_indices) < 5_020
    )
