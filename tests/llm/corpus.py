"""Small test corpora and brute-force reference implementations of the operators. All text is synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "ru", "mi", "no", "sa", "ta"],
    "ök": ["ök", "sch", "ung", "ver", "tz", "äl", "ber", "ta"],
    "жи": ["жи", "ло", "ст", "ва", "но", "ри", "ка", "ем"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34 !?",
    "no\u00a0break\u2003here \x1c\x00 \U0001f600\U0001f600",
    "a\r\na\r\n\n \n \na",
    "ab " * 400,
    "z" * 3_000,
]


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate random text in a synthetic language, with occasional periods and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", "\n"], [30, 2, 1])[0] for word in words
    ).rstrip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split(" ")
    for index in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with ``extra_cols`` set to "mine" to test name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs_df.select("*", *(F.lit("mine").alias(name) for name in extra_cols))


def words_of(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def reference_repeated_units(
    rows: Sequence[tuple], window_size: int, by_words: bool
) -> list[tuple[Sequence, list[bool]]]:
    """Return each row's bytes or words, with a mask of those in a window that also occurs under a smaller ID."""
    units = [
        tuple(words_of(text)) if by_words else (text or "").encode() for _, text in rows
    ]
    first_seen = {}
    masks = [[False] * len(row) for row in units]
    for index in sorted(range(len(rows)), key=lambda index: id_order(rows[index][0])):
        sort_key = id_order(rows[index][0])
        for start in range(len(units[index]) - window_size + 1):
            if (
                first_seen.setdefault(
                    units[index][start : start + window_size], sort_key
                )
                < sort_key
            ):
                masks[index][start : start + window_size] = [True] * window_size
    return list(zip(units, masks))


def find_marked_runs(mask: Sequence[bool]) -> list[dict[str, int]]:
    """Return the maximal runs of True values as half-open intervals."""
    runs = (
        list(run)
        for is_marked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    """Return the distinct word shingles of a text, ignoring ASCII case."""
    words = [word.lower() for word in words_of(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_near_duplicate_groups(
    rows: Sequence[tuple], shingle_size: int, threshold: str
) -> list[int | None]:
    """Return the smallest ID in each row's near-duplicate cluster, using all-pairs Jaccard similarity."""
    shingles, labels = [shingle_set(text, shingle_size) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and len(shingles[a] & shingles[b])
            >= Fraction(threshold) * len(shingles[a] | shingles[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        min(
            (row[0] for row, other_label in zip(rows, labels) if other_label == label),
            key=id_order,
        )
        for label in labels
    ]


def reference_tokenize(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters, returning UTF-8 tokens."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_importance_resampling(
    rows: Sequence[tuple],
    target_texts: Sequence[str | None],
    ngram_sizes: range,
    num_buckets: int,
    percent: int,
    seed: int,
) -> list[tuple]:
    """Return each row's ID, n-gram count, weight, score and rank. Only the top ``percent`` with 20+ words are ranked."""

    def hash_ngrams(text: str | None) -> list[int]:
        words = reference_tokenize(text)
        ngrams = (
            words[start : start + size]
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        scored.append((doc_id, len(hash_ngrams(text)), weight, weight + gumbel_noise))
    eligible = [
        index
        for index, (_, text) in enumerate(rows)
        if len(reference_tokenize(text)) >= 20
    ]
    eligible.sort(key=lambda index: (-scored[index][3], id_order(scored[index][0])))
    ranks = {
        index: rank
        for rank, index in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [(*row, ranks.get(index)) for index, row in enumerate(scored)]


def reference_periodic_runs(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return the start, length and period of every periodic run by comparing all words at all lags."""
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:]))
        for match in re.finditer(
            b"\1{%d,}" % (max(min_words, min_repeats * period) - period), match_mask
        ):
            min_periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_periodic_runs(
    words: Sequence, runs: Iterable[tuple[int, int, int]]
) -> list:
    """Remove the words after the first period of each run."""
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def reference_run_report(doc_id: int | None, words: Sequence[bytes]) -> tuple:
    """Build the expected periodic run report row for a document."""
    runs = reference_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = b"".join(b"%d,%d,%d\n" % run for run in runs)
    collapsed_text = b" ".join(collapse_periodic_runs(words, runs))
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )


def reference_contamination(
    text: str | None,
    items: Sequence[tuple],
    window_size: int,
    shingle_size: int,
    threshold: str,
) -> tuple[list, list]:
    """Return a mask of contaminated words and the matching item IDs, comparing every item window with every span."""
    words = reference_tokenize(text)
    matched_ids = set()
    mask = [False] * len(words)
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        span_len, ngram_len = min(window_size, len(item_words)), min(
            window_size, len(item_words), shingle_size
        )

        def get_positional_shingles(tokens: list[bytes]) -> list[frozenset]:
            spans = (
                tokens[start : start + span_len]
                for start in range(len(tokens) - span_len + 1)
            )
            return [
                frozenset(
                    (pos, *span[pos : pos + ngram_len])
                    for pos in range(span_len - ngram_len + 1)
                )
                for span in spans
            ]

        min_overlap, item_windows = math.ceil(
            Fraction(threshold) * (span_len - ngram_len + 1)
        ), set(get_positional_shingles(item_words))
        for start, span in enumerate(
            get_positional_shingles(words) if item_words else ()
        ):
            if any(
                len(span & item_window) >= min_overlap for item_window in item_windows
            ):
                mask[start : start + span_len] = [True] * span_len
                matched_ids.add(item_id)
    return mask, sorted(matched_ids - {None})
