"""Test SetSketch, and check near-duplicate groups against an all-pairs comparison."""

import numpy as np
import pytest

from sensorlake.llm.arrays import lengths_to_offsets, mix64
from sensorlake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from sensorlake.llm.near_links import SimilarityCriteria
from sensorlake.llm.setsketch import JointEstimate, merge, sketch_sets
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_near_duplicate_groups,
    generate_text,
    shingle_set,
)


def build_sketches(*sets, registers=256):
    return sketch_sets(
        mix64(np.concatenate(sets)),
        lengths_to_offsets([len(members) for members in sets]),
        registers,
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = build_sketches(
        np.arange(700), np.arange(690, 695 + 8), np.arange(703), np.arange(0)
    )
    assert (merge(left, right) == union).all() and (merge(left, empty) == left).all()


@pytest.mark.parametrize(
    ("shared", "only_left", "only_right"), [(850, 75, 75), (17, 3, 0), (100, 250, 50)]
)
def test_joint_estimate_of_jaccard_similarity_is_unbiased(
    shared, only_left, only_right
):
    union_size = shared + only_left + only_right
    offsets = 10_000 * np.arange(200)
    left = build_sketches(
        *(offset + np.arange(only_left + shared) for offset in offsets)
    )
    right = build_sketches(
        *(offset + np.arange(only_left, union_size) for offset in offsets)
    )
    sizes = np.full(200, shared + only_left), np.full(200, shared + only_right)
    estimate = JointEstimate(
        (left > right).sum(axis=1), (left < right).sum(axis=1), 256, *sizes
    )
    jaccard_mle = estimate.most_likely()
    assert jaccard_mle.mean() == pytest.approx(shared / union_size, abs=0.01)
    assert jaccard_mle.std() <= 1.02 * (left == right).mean(axis=1).std()
    assert (
        estimate.log_likelihood(jaccard_mle)
        >= estimate.log_likelihood(jaccard_mle - 0.01)
    ).all()
    assert estimate.may_reach(0.85, 1e-6).mean() == (shared / union_size >= 0.85)


def counted(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    # A group where many members are not similar enough to the centre, and some are linked only to each other.
    *(
        replace_random_words(generate_text(1, 150), seed % 7, seed)
        for seed in range(90)
    ),
    *(
        replace_random_words(replace_random_words(generate_text(1, 150), 6, 6), 1, seed)
        for seed in range(100, 104)
    ),
    # A transitive chain with disjoint endpoints, a pair at exactly 85% similarity, and a pair just below that.
    *(counted(4 * step, 4 * step + 60) for step in range(20)),
    *(counted(1_000, stop) for stop in (1_019, 1_022)),
    *(counted(2_000, stop) for stop in (2_086, 2_102)),
    *["Two Words", "two\twords", "two", "É a b", "é a b"],
    *[generate_text(2, 40)] * 30,
    *(
        replace_random_words(generate_text(3, 30_000), n_edits, 0)
        for n_edits in (0, 200)
    ),
]
ROWS = [
    *(((i * 37) % 211 - 9, text) for i, text in enumerate(TEXTS)),
    *[
        (500, generate_text(4, 60)),
        (500, generate_text(4, 60)),
        (500, generate_text(2, 40)),
        (None, generate_text(4, 61)),
        (None, generate_text(5, 60)),
    ],
]


def test_groups_match_all_pairs_reference(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    groups = near_duplicate_groups(
        documents(spark, ROWS, "node", "kept"),
        SimilarityCriteria(3, 0.85),
        tile_nodes=8,
    )
    expected = zip(ROWS, reference_near_duplicate_groups(ROWS, 3, "0.85"))
    assert_rows(
        groups,
        [
            (doc_id, len(shingle_set(text, 3)), canonical_id, doc_id == canonical_id)
            for (doc_id, text), canonical_id in expected
        ],
    )


def test_keeps_exactly_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        documents(spark, ROWS, "id", "row", "text_hash")
    )
    expected = {
        (doc_id, text)
        for (doc_id, text), canonical_id in zip(
            ROWS, reference_near_duplicate_groups(ROWS, 5, "0.8")
        )
        if doc_id == canonical_id
    }
    assert_rows(deduplicated, [(*row, "mine", "mine", "mine") for row in expected])


def test_texts_without_near_duplicates_are_not_shuffled(spark, configure, measure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [
        np.random.default_rng(seed).bytes(15_000).hex(" ", 15) for seed in range(200)
    ]
    docs = documents(
        spark, enumerate([*texts, texts[0], replace_random_words(texts[1], 2, 0)])
    )
    with measure() as metrics:
        assert_rows(drop_near_duplicates(docs), enumerate(texts))
    assert metrics.bytes_shuffled < sum(map(len, texts)) / 5


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityCriteria(threshold=0.1)
