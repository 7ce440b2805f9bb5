"""Test importance resampling against a reference implementation with explicit n-grams. All text is synthetic."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.crc_dictionary import WordPayloads
from sensorlake.llm.importance import (
    MAX_BUCKETS,
    FeatureHashing,
    draw,
    importance_resample,
)
from sensorlake.llm.text import Texts
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_text,
    reference_importance_resampling,
)

REPORT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def assert_ngram_crcs(texts):
    tokenized = [reference_tokenize(text) for text in texts]
    payloads = WordPayloads.scan(Texts.of(pa.array(texts, pa.string())))
    for n, (doc_indices, crcs) in enumerate(payloads.runs(1, 4), 1):
        ngrams = (
            (doc_idx, words[i : i + n])
            for doc_idx, words in enumerate(tokenized)
            for i in range(len(words) - n + 1)
        )
        assert list(zip(doc_indices, crcs)) == [
            (doc_idx, zlib.crc32(b" ".join(ngram))) for doc_idx, ngram in ngrams
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.text("aAb é\x85\xa0#.\n", max_size=60), max_size=6
    )
)
def test_combined_payloads_match_crc_of_joined_words(texts):
    assert_ngram_crcs(texts)


def test_ngram_crcs_are_correct_for_any_word_length():
    assert_ngram_crcs(
        [
            " ".join("é" * size for size in (127, 128, 129, 1_000_000, 1)),
            "z" * 257,
            "Z" * 257 + ",z",
        ]
    )


@pytest.mark.parametrize(
    ("shortest", "longest", "buckets", "percent"), [(1, 1, 10_000, 10), (2, 3, 97, 100)]
)
def test_weights_scores_and_ranks_match_brute_force(
    spark, any_scale, shortest, longest, buckets, percent
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 15 + seed, ("ka", "ök")[seed % 2]) for seed in range(60)),
    ]
    rows = [
        *enumerate(texts, -3),
        *[(40, generate_text(1, 30, "ök"))] * 3,
        (None, generate_text(2, 25, "ök")),
        (None, None),
    ]
    target = [
        generate_text(99, 500, "ök").upper(),
        None,
        "",
        generate_text(98, 40),
        generate_text(98, 40),
    ]
    docs = documents(spark, rows, "rank", "Score", "features", "row", "id", "a.b")
    hashing = FeatureHashing(shortest, longest, buckets)
    resampled = importance_resample(
        docs, documents(spark, enumerate(target)), hashing, percent, seed=5
    )

    assert_rows(
        resampled.select(*REPORT_COLUMNS),
        reference_importance_resampling(
            rows, target, range(shortest, longest + 1), buckets, percent, 5
        ),
    )
    passthrough = resampled.select("doc_id", "text", "features", "row", "id", "`a.b`")
    assert_rows(passthrough, [(*row, *["mine"] * 4) for row in rows])


def test_samples_documents_in_target_language(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, "жи" if doc_id % 5 == 0 else "ka"))
        for doc_id in range(200)
    ]
    resampled = importance_resample(
        documents(spark, rows),
        documents(spark, [(0, generate_text(999, 20_000, "жи"))]),
    )
    assert [
        doc_id % 5
        for (doc_id,) in collect_rows(
            resampled.filter("rank IS NOT NULL").select("doc_id")
        )
    ] == [0] * 20


def test_score_ties_are_broken_by_lowest_doc_id(spark, at_scale):
    unweighted = spark.range(5_000).selectExpr(
        "id AS doc_id", "1L AS n_words", "0L AS weight"
    )
    tied = draw(unweighted, 0).selectExpr("doc_id", "n_words", "-score AS weight")
    sampled = (
        draw(tied, 2.3).filter("rank IS NOT NULL").select("doc_id", "score", "rank")
    )
    assert_rows(sampled, [(doc_id, 0, doc_id + 1) for doc_id in range(115)])


@pytest.mark.parametrize(
    ("texts", "target"), [([], ["ka"]), ([generate_text(1, 30)] * 10, []), (["x"], [])]
)
def test_handles_empty_inputs_and_empty_sample(spark, texts, target):
    resampled = importance_resample(
        documents(spark, enumerate(texts)), documents(spark, enumerate(target))
    )
    assert_rows(
        resampled.select(*REPORT_COLUMNS),
        reference_importance_resampling(
            list(enumerate(texts)), target, range(1, 3), 10_000, 10, 0
        ),
    )


@pytest.mark.parametrize(
    "wrong",
    [{"shortest": 0}, {"shortest": 3}, {"buckets": 0}, {"buckets": MAX_BUCKETS + 1}],
)
def test_rejects_invalid_feature_hashing_params(wrong):
    with pytest.raises(ValueError):
        FeatureHashing(**wrong)
