"""Test the conditional random field (CRF) against brute force, and language identification on held-out text."""

import random
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import language_id
from sensorlake.llm.crf import Crf
from sensorlake.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from sensorlake.llm.text import Texts
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

LABELLED_TEXTS = [
    *(
        (generate_text(seed, 60, language), language)
        for seed in range(40)
        for language in SYLLABLES
    ),
    *[
        (None, "ka"),
        ("", "xx"),
        ("12 !", "xx"),
        (generate_text(1, 60), None),
        (generate_text(1, 60), "ka"),
    ],
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark.createDataFrame(LABELLED_TEXTS, "text string, lang string")
    )


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    chain_offsets = np.array([0, 3, 4, 9])
    crf = Crf(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    potentials = rng.random((9, 3))
    marginals = np.zeros((9, 3))
    transitions = np.zeros((3, 3))
    for word_indices in (np.arange(*bounds) for bounds in pairwise(chain_offsets)):
        paths = np.array(list(product(range(3), repeat=len(word_indices))))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = potentials[word_indices, paths].prod(axis=1) * np.exp(
            transition_scores
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[word_indices, path] += probability
            np.add.at(transitions, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        crf.forward_backward(potentials, chain_offsets), (marginals, transitions)
    ):
        assert actual == pytest.approx(expected)


def test_training_favours_self_transitions_and_is_independent_of_partitioning(
    spark, model
):
    assert model.languages == tuple(sorted(SYLLABLES))
    assert (model.crf.transitions.argmax(axis=1) == range(3)).all()
    refitted_model = fit_language_model(
        spark.createDataFrame(
            LABELLED_TEXTS[::-1], "text string, lang string"
        ).repartition(2)
    )
    assert (refitted_model.crf.weights == model.crf.weights).all()


def test_identifies_language_of_held_out_texts(spark, model):
    languages = [*SYLLABLES] * 20
    rows = [
        (doc_id, generate_text(1_000 + doc_id, 5 + doc_id, language).upper())
        for doc_id, language in enumerate(languages)
    ]
    predictions = identify_languages(
        documents(spark, rows, "lang", "SCORE"), model
    ).filter("score BETWEEN 0.7 AND 1")
    assert_rows(predictions.select("doc_id", "lang_pred"), enumerate(languages))


def test_detects_language_switch_in_long_text(spark, model):
    first = generate_text(1, 30_000, "ök") + " ung"
    second = generate_text(2, 90_000, "жи")
    (prediction,) = identify_languages(
        documents(spark, [(1, f"{first} 42 {second}")]), model
    ).collect()
    assert (prediction.lang_pred, prediction.score) == (
        "жи",
        pytest.approx(0.75, abs=0.02),
    )
    boundary = len(first.encode())
    assert (prediction.lang_spans[-2].end, *prediction.lang_spans[-1]) == (
        boundary,
        "жи",
        boundary + 4,
        len(prediction.text.encode()),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    for prediction in identify_languages(documents(spark, rows), model).collect():
        if any(map(str.isalpha, prediction.text or "")):
            assert prediction.lang_pred in SYLLABLES and 0.33 < prediction.score <= 1
        else:
            assert (prediction.lang_pred, prediction.score, prediction.lang_spans) == (
                UNDETERMINED,
                0,
                [],
            )


def test_drops_texts_without_dominant_language(spark, model):
    monolingual_rows = [(1, generate_text(1, 30)), (1, generate_text(1, 30))]
    multilingual_text = " ".join(
        generate_text(7, 40, language) for language in SYLLABLES
    )
    filtered = filter_by_language_score(
        documents(
            spark,
            [*monolingual_rows, (2, multilingual_text), (3, None), (4, "1 2")],
            "score",
            "row",
        ),
        model,
    )
    assert_rows(filtered, [(*row, "mine", "mine") for row in monolingual_rows])


def test_learns_common_languages_despite_many_noisy_labels(spark):
    mislabelled_rows = [
        (generate_text(seed, 5), f"typo-{seed}") for seed in range(1_000)
    ]
    fitted_model = fit_language_model(
        spark.createDataFrame(
            LABELLED_TEXTS + mislabelled_rows, "text string, lang string"
        )
    )
    assert len(fitted_model.languages) == 1_003
    held_out_rows = [
        (doc_id, generate_text(5_000 + doc_id, 30, language))
        for doc_id, language in enumerate(SYLLABLES)
    ]
    predictions = identify_languages(documents(spark, held_out_rows), fitted_model)
    assert_rows(predictions.select("doc_id", "lang_pred"), enumerate(SYLLABLES))


def test_learns_600_languages_with_bounded_model_size(spark):
    def generate_sentence(language, seed):
        vocabulary_rng = random.Random(language)
        vocabulary = [
            "".join(vocabulary_rng.choices(string.ascii_lowercase, k=6))
            for _ in range(4)
        ]
        return " ".join(random.Random(seed).sample(vocabulary * 2, 8))

    labelled = spark.createDataFrame(
        [(generate_sentence(n, 0), str(n)) for n in range(600)],
        "text string, lang string",
    )
    fitted_model = fit_language_model(labelled)
    assert fitted_model.crf.weights.nbytes <= 32 << 20
    predictions = identify_languages(
        documents(spark, [(n, generate_sentence(n, 1)) for n in range(600)]),
        fitted_model,
    )
    assert_rows(
        predictions.select("doc_id", "lang_pred"), [(n, str(n)) for n in range(600)]
    )


def test_duplicate_training_rows_do_not_change_model(spark):
    other_languages = spark.createDataFrame(
        [row for row in LABELLED_TEXTS if row[1] != "ök"], "text string, lang string"
    )
    distinct = spark.createDataFrame(
        [(generate_text(seed, 60, "ök"), "ök") for seed in range(5)],
        other_languages.schema,
    )
    duplicated = distinct.selectExpr("*", "explode(sequence(1, 10000))").drop("col")
    baseline_model, model_with_duplicates = (
        fit_language_model(other_languages.union(df)) for df in (distinct, duplicated)
    )
    assert (
        model_with_duplicates.languages == tuple(sorted(SYLLABLES))
        and (model_with_duplicates.crf.weights == baseline_model.crf.weights).all()
    )


def test_chunked_inference_matches_single_chain_marginals():
    # Use weak emissions and strong self-transitions so that a word's label depends on words several chunks away.
    crf = Crf(
        np.random.default_rng(0).normal(size=(256, 3)) / 500,
        9 * np.eye(3) + np.eye(3, k=1),
    )
    words = language_id._LetterWords.of(
        Texts.of(
            pa.array(
                [
                    generate_text(1, 5_000),
                    "",
                    generate_text(2, 513),
                    generate_text(3, 512),
                ]
            )
        )
    )
    potentials = language_id._compute_potentials(
        words, np.arange(len(words.numbers)), crf
    )
    marginals, _ = crf.forward_backward(potentials, words.offsets)
    predicted_labels, marginal_sums = language_id._label_words(words, crf)
    assert (predicted_labels == marginals.argmax(axis=1)).all()
    assert marginal_sums == pytest.approx(
        np.array(
            [marginals[start:end].sum(axis=0) for start, end in pairwise(words.offsets)]
        ),
        1e-8,
    )


def test_text_spanning_multiple_lattices_is_fully_labelled(spark, model):
    first = f"{generate_text(1, 1_000, 'ök')} " * 300
    second = f"{generate_text(2, 1_000, 'жи')} " * 900
    prediction = (
        identify_languages(documents(spark, [(1, first + second)]), model)
        .drop("text")
        .first()
    )
    assert (prediction.lang_pred, prediction.score) == (
        "жи",
        pytest.approx(0.75, abs=0.02),
    )
    assert (prediction.lang_spans[-1].lang, prediction.lang_spans[-1].end) == (
        "жи",
        len((first + second).rstrip().encode()),
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert (
        identify_languages(documents(spark, [(1, "kaki")]), empty_model)
        .first()
        .lang_pred
        == UNDETERMINED
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert_rows(
        filter_by_language_score(
            documents(spark, [(1, "kaki"), (2, "12"), (3, None)]), empty_model
        ),
        [(1, "kaki")],
    )
