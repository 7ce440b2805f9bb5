"""Per-document text counts and the ratios derived from them for quality scoring."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import GOLDEN_GAMMA, segment_sums, window_hashes
from sensorlake.llm.frames import add_computed_columns
from sensorlake.llm.text import Pieces, Texts, factorize

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_lines": "lines, split at line feeds, that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in three-word windows that occur more than once, the first included",
    "n_distinct_words": "different words",
    "n_short_words": "words of at most three bytes",
    "n_stutters": "words that equal the word before",
    "n_marked_words": "words that end in ASCII punctuation other than a full stop or comma",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_punctuation": "ASCII punctuation marks and symbols",
}

# Maps each ratio name to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "short_share": ("n_short_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "marked_share": ("n_marked_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

# Bytes of text per batch, small enough for the hash tables to fit in the CPU cache.
BATCH_BYTES = 1 << 18
_REPEAT_WINDOW = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns for each full ``text``, without a shuffle. All are 0 for null or empty text."""
    return add_computed_columns(
        docs,
        "text",
        count_all,
        ", ".join(f"{name} long" for name in COUNTS),
        BATCH_BYTES,
    )


def word_counts(docs: DataFrame, name: str = "size") -> DataFrame:
    """Add only the word count of each full ``text``, which is 0 for null text."""
    return add_computed_columns(
        docs,
        "text",
        lambda texts: {name: Texts.of(texts).words().counts},
        f"{name} long",
    )


def ratio(name: str) -> Column:
    """Compute one of the `RATIOS` from the `text_statistics` columns. The result is 0 if the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def count_all(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `COUNTS` for a batch of texts."""
    texts = Texts.of(column)
    is_space = texts.is_space()
    is_upper = texts.between("A", "Z")
    is_digit = texts.between("0", "9")
    is_punct = texts.between("!", "~") & ~(
        is_upper | is_digit | texts.between("a", "z")
    )
    punct_positions = np.flatnonzero(is_punct)
    symbol_positions = punct_positions[
        np.isin(texts.data[punct_positions], list(b"#*$%&|<>"))
    ]
    words = texts.split(is_space)
    ends_with_punct = is_punct[words.ends - 1] & ~np.isin(
        texts.data[words.ends - 1], list(b".,")
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(~is_space & texts.starts_character(), texts.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_punctuation": np.diff(np.searchsorted(punct_positions, texts.offsets)),
        "n_capitals": segment_sums(is_upper, texts.offsets),
        "n_digits": segment_sums(is_digit, texts.offsets),
        "n_short_words": segment_sums(words.ends - words.starts <= 3, words.offsets),
        "n_marked_words": segment_sums(ends_with_punct, words.offsets),
        **_count_repeated_words(words),
        **_count_lines(texts, words),
    }


def _count_occurrences(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's frequency within its text, and the number of distinct items per text."""
    codes, distinct = factorize(hashes * GOLDEN_GAMMA + text_ids.view(np.uint64))
    text_id_by_code = np.zeros(len(distinct), np.int64)
    text_id_by_code[codes] = text_ids
    return np.bincount(codes)[codes], np.bincount(text_id_by_code, minlength=n_texts)


def _count_repeated_words(words: Pieces) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    text_ids = words.owners
    n_texts = len(words.counts)
    starts = words.window_starts(_REPEAT_WINDOW)
    occurrences, _ = _count_occurrences(
        window_hashes(hashes, _REPEAT_WINDOW)[starts], text_ids[starts], n_texts
    )
    in_repeated_window = np.zeros(len(words), bool)
    in_repeated_window[starts[occurrences > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    equals_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    return {
        "n_repeat_words": segment_sums(in_repeated_window, words.offsets),
        "n_distinct_words": _count_occurrences(hashes, text_ids, n_texts)[1],
        "n_stutters": np.bincount(text_ids[1:][equals_previous], minlength=n_texts),
    }


def _count_lines(texts: Texts, words: Pieces) -> dict[str, np.ndarray]:
    lines = texts.split(texts.data == ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_lines = segment_sums(has_word, lines.offsets)
    _, n_distinct = _count_occurrences(
        lines.hashes()[has_word], lines.owners[has_word], len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
