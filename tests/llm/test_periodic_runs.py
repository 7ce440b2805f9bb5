"""Test periodic run detection against a brute-force comparison of all words at all lags. All text is synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.arrays import lengths_to_offsets
from sensorlake.llm.periodic_runs import (
    RunCriteria,
    collapse_periodic_runs,
    scan_lags,
    stable_segments,
)
from sensorlake.llm.queries import report_periodic_runs
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_periodic_runs,
    documents,
    generate_text,
    reference_run_report,
    words_of,
)

NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 3), max_size=5),
    lambda inner: st.builds(
        lambda parts, repeats: (sum(parts, []) * repeats)[:250],
        st.lists(inner),
        st.integers(1, 5),
    ),
    max_leaves=8,
)


def encode_words(texts):
    word_ids = np.unique(
        [word for text in texts for word in text], return_inverse=True
    )[1]
    return word_ids, lengths_to_offsets(np.array([len(text) for text in texts], int))


def assert_all_runs_found(texts, criteria):
    word_ids, offsets = encode_words(texts)
    runs = scan_lags(word_ids, stable_segments(word_ids, offsets, criteria), criteria)
    assert runs.T.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in reference_periodic_runs(
            text, criteria.min_words, criteria.min_repeats
        )
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(NESTED_REPEATS, max_size=3), st.integers(1, 30), st.integers(3, 5))
def test_nested_and_overlapping_runs_match_brute_force(texts, min_words, min_repeats):
    assert_all_runs_found(texts, RunCriteria(min_words, min_repeats))


def test_handles_adversarial_inputs_for_splitting_and_hashing():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 900:
        fibonacci, previous = fibonacci + previous, fibonacci
    # The two halves of this sequence have the same polynomial hash modulo 2 ** 64.
    thue_morse = [i.bit_count() % 2 for i in range(2_048)]
    colliding = thue_morse + thue_morse[:1_024] * 3 + thue_morse[1_024:]
    # Each splitting pass can only trim a few words from the ends of this sequence.
    slow_to_split = [word for i in range(400) for word in (i, i + 1, i + 2)]
    assert_all_runs_found(
        [
            fibonacci,
            colliding,
            slow_to_split[:600] + [200, 201] * 15 + slow_to_split[600:],
        ],
        RunCriteria(),
    )


def test_splitting_isolates_periodic_run_in_ordinary_text():
    word_ids, offsets = encode_words(
        [
            words_of(
                f"{generate_text(1, 3_000)} {'uno dos tres ' * 10} {generate_text(2, 3_000)}"
            )
        ]
    )
    assert stable_segments(word_ids, offsets, RunCriteria()).T.tolist() == [
        [3_000, 3_030]
    ]


def test_report_matches_brute_force_on_edge_cases(spark):
    repetitive_texts = [
        "a " * 23,
        "a " * 24,
        "a b c d e f g h i " * 2 + "a b c d e f g h",
        "é\tÉ\n" * 12 + "x " + "o u " * 12,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        ("ja " * 30 + "nein\n") * 4,
        generate_text(1, 40) + " " + (generate_text(2, 50) + "\n") * 3,
    ]
    rows = [
        *enumerate(texts),
        (1, repetitive_texts[1]),
        (1, repetitive_texts[1]),
        (None, repetitive_texts[3]),
    ]
    assert_rows(
        report_periodic_runs(documents(spark, rows)),
        [reference_run_report(doc_id, words_of(text)) for doc_id, text in rows],
    )


def test_collapse_preserves_whitespace_and_other_columns(spark):
    rows = [(1, " Kopf\n\nla  le la le\tla le la\nFuß "), (2, None), (3, "")]
    collapsed = collapse_periodic_runs(
        documents(spark, rows, "Runs", "start", "a.b"), RunCriteria(min_words=6)
    )
    expected_runs = [{"start": 1, "length": 7, "period": 2}]
    added_values = [
        (9, expected_runs, 5, " Kopf\n\nla  le\nFuß "),
        (0, [], 0, None),
        (0, [], 0, ""),
    ]
    assert_rows(
        collapsed,
        [(*row, "mine", "mine", *values) for row, values in zip(rows, added_values)],
    )
    assert "Exchange" not in collapsed._jdf.queryExecution().executedPlan().toString()
    assert report_periodic_runs(documents(spark, [])).isEmpty()


def test_handles_very_long_texts_and_periods(spark):
    rows = [
        (1, "a " * 1_000_000),
        (2, "vorn " + (generate_text(1, 100_003) + " ") * 3 + "hinten"),
    ]
    report = report_periodic_runs(documents(spark, rows)).select(
        "doc_id", "n_runs", "start", "length", "period"
    )
    assert_rows(report, [(1, 1, 0, 1_000_000, 1), (2, 1, 1, 300_009, 100_003)])


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError):
        RunCriteria(min_repeats=2)
