"""Test text statistics against reference counts, and both quality filters on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from sensorlake.llm.additive_model import fit_additive_model
from sensorlake.llm.isolation_forest import fit_isolation_forest
from sensorlake.llm.quality_classifier import fit_quality_classifier, score_quality
from sensorlake.llm.quality_rules import apply_quality_rules, fit_quality_rules
from sensorlake.llm.text_statistics import text_statistics, word_counts
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of

# Transformations that corrupt text to create low-quality examples.
TEXT_CORRUPTERS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
)
LABELLED_DOCUMENTS = [
    (
        (seed, generate_text(seed, 80 + seed % 90), 1)
        if seed % 11
        else (seed, TEXT_CORRUPTERS[seed % 2](generate_text(seed, 90)), 0)
    )
    for seed in range(600)
]
EDGE_CASE_LABELS = [(None, 1), (1, None), (2, 7), (9_999, 0), (3, 1)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def first_half(spark):
    return labels(
        spark,
        [(doc_id, quality) for doc_id, _, quality in LABELLED_DOCUMENTS[:300]]
        + EDGE_CASE_LABELS,
    )


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    word_chars = len(b"".join(words).decode())
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
    )


def test_statistics_match_reference_counts(spark):
    long_words = [
        "abcdefgh12345678ABCDEFGH",
        "abcdefghABCDEFGH12345678",
        "abcdefgh",
        "abcdefgh\x00",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "c a b",
        "c",
        "<#é>|$%&*",
        "\n".join(long_words * 2),
        generate_text(1, 90_000, "жи"),
    ]
    statistics = text_statistics(documents(spark, enumerate(texts), "n_words"))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_distinct_words",
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows(statistics.select("doc_id", *columns), expected)
    doc_sizes = word_counts(documents(spark, enumerate(texts), "size"))
    assert_rows(doc_sizes.select("doc_id", "size"), [row[:2] for row in expected])


def test_additive_model_needs_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(0).normal(size=(4_000, 4))
    targets = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return ((model.probabilities(features[3_000:]) > 0.5) == targets[3_000:]).mean()

    pairwise_model = fit_additive_model(features[:3_000], targets[:3_000], pairs=1)
    assert (1, 3) in pairwise_model.tables and accuracy(pairwise_model) > 0.93
    assert (
        accuracy(fit_additive_model(features[:3_000], targets[:3_000], pairs=0)) < 0.6
    )


def test_classifier_is_accurate_on_held_out_documents(spark, first_half):
    docs = documents(
        spark,
        [row[:2] for row in LABELLED_DOCUMENTS]
        + [(None, text) for text in EDGE_CASE_TEXTS],
        "quality",
        "score",
    )
    scored = score_quality(
        docs, fit_quality_classifier(docs, first_half, max_rows=250)
    ).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean(
            [
                (scores[text] >= 0.7) == quality
                for _, text, quality in LABELLED_DOCUMENTS[300:]
            ]
        )
        > 0.99
    )
    assert scores[None] == scores[""]


def test_unmatched_labels_do_not_change_model(spark, first_half):
    docs = documents(spark, [row[:2] for row in LABELLED_DOCUMENTS])
    unmatched = spark.range(10_000, 1_000_000).selectExpr("id", "int(id % 2)")
    baseline_model, model_with_unmatched = (
        fit_quality_classifier(docs, df, 250)
        for df in (first_half, first_half.union(unmatched))
    )
    assert baseline_model.tables.keys() == model_with_unmatched.tables.keys()
    assert_rows(
        score_quality(docs, model_with_unmatched),
        collect_rows(score_quality(docs, baseline_model)),
    )


def test_long_text_is_scored_without_truncation(spark, first_half):
    model = fit_quality_classifier(
        documents(spark, [row[:2] for row in LABELLED_DOCUMENTS]), first_half
    )
    prefix = generate_text(1, 150_000)
    suffix = generate_text(2, 450_000)
    scored = score_quality(
        documents(
            spark, [(0, prefix + TEXT_CORRUPTERS[0](suffix)), (1, prefix + suffix)]
        ),
        model,
    )
    corrupted_score, clean_score = (
        score for _, score in sorted(collect_rows(scored.select("doc_id", "score")))
    )
    assert corrupted_score < clean_score


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_classifier(documents(spark, []), labels(spark, []))
    assert_rows(
        score_quality(documents(spark, [(1, "a"), (2, None)]), model).select("score"),
        [(0.5,)] * 2,
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_isolation_forest_scores_outlier_above_inliers():
    points = np.vstack([np.random.default_rng(0).normal(size=(250, 3)), [[8, 8, 0]]])
    scores = fit_isolation_forest(points, 100, 256, seed=0).scores(points)
    assert scores.argmax() == 250 and scores[250] > 0.7 > 0.5 > np.median(scores)
    for n_samples in (0, 1, 9):
        assert fit_isolation_forest(np.ones((n_samples, 3)), 5, 256, seed=0).scores(
            points
        ) == pytest.approx(0.5)


def test_calibrated_forest_drops_low_quality_held_out_documents(spark, first_half):
    statistics = text_statistics(
        documents(
            spark,
            [row[:2] for row in LABELLED_DOCUMENTS],
            "quality",
            "kept",
            "features",
        )
    ).cache()
    rule_results = apply_quality_rules(
        statistics, fit_quality_rules(statistics, first_half)
    )
    kept_by_doc_id = dict(rule_results.select("doc_id", "kept").collect())
    assert (
        np.mean(
            [
                kept_by_doc_id[doc_id] == quality
                for doc_id, _, quality in LABELLED_DOCUMENTS[300:]
            ]
        )
        > 0.98
    )


def test_only_fixed_thresholds_apply_without_labels(spark):
    def build_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    rows = list(
        enumerate(
            [
                None,
                "",
                build_text(49, 0),
                build_text(50, 0),
                build_text(50, 0),
                build_text(25, 25),
                build_text(25, 26),
            ]
        )
    )
    statistics = text_statistics(documents(spark, rows))
    rule_results = apply_quality_rules(
        statistics, fit_quality_rules(statistics, labels(spark, []))
    )
    assert_rows(
        rule_results.select("doc_id", "base_failed", "kept"),
        [(n, not 3 <= n <= 5, 3 <= n <= 5) for n in range(7)],
    )
    empty_statistics = text_statistics(documents(spark, []))
    assert (
        apply_quality_rules(
            empty_statistics, fit_quality_rules(empty_statistics, labels(spark, []))
        ).collect()
        == []
    )
