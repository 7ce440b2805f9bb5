"""Detect and collapse periodic runs: spans in which the same word sequence repeats consecutively.

A *run* is a maximal span whose words equal those one *period* later, reported with its smallest period. A run that
repeats its period three times contains each of its words at least three times, so a word that occurs less often in
its segment of the text cannot be in a run and splits that segment. Segments are split repeatedly until they are
stable, which prunes almost all ordinary prose. Each remaining segment is compared with itself at every lag.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    segment_sums,
    concat_ranges,
    run_offsets,
    mix64,
    weighted_slices,
)
from sensorlake.llm.frames import add_computed_columns
from sensorlake.llm.parcels import to_list_array, to_struct_array
from sensorlake.llm.text import Texts, factorize

# Only pathological text still splits after this many passes. Its segments are then scanned as is, with the same result.
_SPLITTING_PASSES = 64
_COMPARISON_BATCH_SIZE = 1 << 20
_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed string"


@dataclass(frozen=True)
class RunCriteria:
    """A run qualifies if it spans at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("A run must be at least three periods long.")

    def shortest(self, period: np.ndarray | int) -> np.ndarray:
        """Return the minimum length, in words, of a run with this period."""
        return np.maximum(self.min_words, self.min_repeats * period)


def collapse_periodic_runs(
    docs: DataFrame, criteria: RunCriteria = RunCriteria()
) -> DataFrame:
    """Find all periodic word runs in each full ``text``, without a shuffle. Adds ``n_words`` and:

    - ``runs``: each run's ``start`` (0-based word index), ``length`` and ``period``, sorted by start and then period.
      Runs may overlap, and may be nested in a run with a longer period.
    - ``collapsed``: the text with every word after the first period of any run removed, along with the whitespace
      preceding it. ``n_dropped`` is the number of removed words.

    Words are compared without normalization. A null text stays null and, like an empty one, has no words or runs.
    A text of n words takes about O(n log n) time at any length. Rows are processed independently, and an empty input
    yields an empty result.
    """
    return add_computed_columns(
        docs, "text", lambda texts: _collapse_batch(texts, criteria), _RUNS_SCHEMA
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most periods (compared exactly), or null if there is none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def stable_segments(
    word_ids: np.ndarray, offsets: np.ndarray, criteria: RunCriteria
) -> np.ndarray:
    """Return the starts and ends of the segments that rare words cannot split further. Every run lies within one.

    ``word_ids`` are factorized words, and ``offsets`` are the text boundaries. Each pass splits all unstable segments.
    """
    segments = np.stack([offsets[:-1], offsets[1:]])
    stable = []
    for _ in range(_SPLITTING_PASSES):
        segments = segments[:, segments[1] - segments[0] >= criteria.shortest(1)]
        if not segments.size:
            break
        lengths = segments[1] - segments[0]
        positions = concat_ranges(segments[0], lengths)
        segment_ids = np.repeat(np.arange(len(lengths)), lengths)
        segment_word_ids, _ = factorize(
            segment_ids * len(word_ids) + word_ids[positions]
        )
        is_frequent = (
            np.bincount(segment_word_ids)[segment_word_ids] >= criteria.min_repeats
        )
        is_split = np.bincount(segment_ids[~is_frequent], minlength=len(lengths)) > 0
        stable.append(segments[:, ~is_split])
        remaining = np.flatnonzero(is_frequent & is_split[segment_ids])
        segments = _consecutive_ranges(positions[remaining], segment_ids[remaining])[:2]
    return np.hstack([*stable, segments])


def scan_lags(
    word_ids: np.ndarray, segments: np.ndarray, criteria: RunCriteria
) -> np.ndarray:
    """Return the starts, ends and periods of all runs within the segments, sorted by start and then period.

    At each lag, a segment is split into blocks short enough that any run must cover one. Words are compared directly
    only around blocks whose hash recurs one lag later. Lags are processed in groups of doubling size, so every lag is
    scanned after its divisors. Blocks inside a known run are skipped because they would only find that run again.
    """
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(word_ids), GOLDEN_GAMMA)))
    sums = np.cumsum(np.append(np.uint64(0), mix64(word_ids) * powers[:-1]))
    max_lags = (segments[1] - segments[0]) // criteria.min_repeats
    runs = np.zeros((3, 0), np.int64)
    for min_lag in 1 << np.arange(int(max_lags.max(initial=0)).bit_length()):
        lag_counts = np.clip(max_lags - min_lag + 1, 0, min_lag)
        (starts, ends), lags = np.repeat(segments, lag_counts, axis=1), concat_ranges(
            min_lag, lag_counts
        )
        widths = (criteria.shortest(lags) - lags + 1) // 2
        block_counts = (ends - starts - lags) // widths
        scan_ids = np.repeat(np.arange(len(lags)), block_counts)
        lag, width = lags[scan_ids], widths[scan_ids]
        pos = starts[scan_ids] + width * concat_ranges(0, block_counts)
        hash_matches = (sums[pos + width] - sums[pos]) * powers[lag] == sums[
            pos + lag + width
        ] - sums[pos + lag]
        known_run_ends = np.append(0, np.maximum.accumulate(runs[1]))[
            np.searchsorted(runs[0], pos, "right")
        ]
        candidates = np.flatnonzero(hash_matches & (known_run_ends < pos + lag + width))

        start_blocks, end_blocks, scan_ids = _consecutive_ranges(
            candidates, scan_ids[candidates]
        )
        lower = np.maximum(pos[start_blocks] - widths[scan_ids], starts[scan_ids])
        upper = np.minimum(
            pos[end_blocks - 1] + 2 * widths[scan_ids], ends[scan_ids] - lags[scan_ids]
        )
        batches = weighted_slices(upper - lower, _COMPARISON_BATCH_SIZE)
        new_runs = [
            _find_runs_at_lags(
                word_ids, lower[b], upper[b], lags[scan_ids[b]], criteria
            )
            for b in batches
        ]
        runs = np.hstack([runs, *new_runs])
        runs = runs[:, np.lexsort((runs[2], runs[0]))]
    return runs


def _find_runs_at_lags(
    word_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    lags: np.ndarray,
    criteria: RunCriteria,
) -> np.ndarray:
    """Find runs by comparing the words of each span with the words one lag later."""
    positions = concat_ranges(starts, ends - starts)
    span_ids = np.repeat(np.arange(len(lags)), ends - starts)
    matches = np.flatnonzero(
        word_ids[positions] == word_ids[positions + lags[span_ids]]
    )
    lower, upper, span_ids = _consecutive_ranges(positions[matches], span_ids[matches])
    periods = lags[span_ids]
    return np.stack([lower, upper + periods, periods])[
        :, upper + periods - lower >= criteria.shortest(periods)
    ]


def _consecutive_ranges(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the start, exclusive end and group of each range of consecutive values within a group."""
    bounds = run_offsets(values - np.arange(len(values)), groups)
    return np.stack(
        [values[bounds[:-1]], values[bounds[1:] - 1] + 1, groups[bounds[:-1]]]
    )


def _collapse_batch(
    column: pa.Array, criteria: RunCriteria
) -> dict[str, np.ndarray | pa.Array]:
    texts = Texts.of(column)
    words = texts.words()
    word_ids, _ = factorize(words.as_texts().to_arrow())
    starts, ends, periods = scan_lags(
        word_ids, stable_segments(word_ids, words.offsets, criteria), criteria
    )
    list_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(list_offsets))

    drop_starts, drop_ends = merge_spans(starts + periods, ends)
    collapsed = texts.without(
        words.ends[drop_starts - 1], words.ends[drop_ends - 1]
    ).to_arrow(pa.string())
    return {
        "n_words": words.counts,
        "runs": to_list_array(
            list_offsets,
            to_struct_array(
                start=starts - text_starts, length=ends - starts, period=periods
            ),
        ),
        "n_dropped": segment_sums(
            drop_ends - drop_starts, np.searchsorted(drop_starts, words.offsets)
        ),
        "collapsed": pc.if_else(column.is_valid(), collapsed, None),
    }
