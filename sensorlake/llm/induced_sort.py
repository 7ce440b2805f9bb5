"""Suffix and LCP array construction by external-memory induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it sorts after the suffix at the next position, and *S-type* otherwise. An S-type
suffix right after an L-type one is a leftmost S-type (*LMS*) suffix, or valley. Given sorted LMS suffixes, an
ascending pass sorts all L-type suffixes and a descending pass all S-type ones: each suffix popped from a priority
queue induces the suffixes just before it, along with their longest common prefix (LCP) with their neighbour.
LMS suffixes are sorted by naming each LMS substring with its rank and recursively sorting the suffixes of
that reduced text, which is at most half as long.

Queues and arrays are allocated in a `SpillSpace` and processed in batches, so memory usage is independent of
the text length. Symbols are looked up in the memory-mapped text rather than stored in the queue.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sensorlake.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    run_start_mask,
    slices,
    stable_argsort,
    weighted_slices,
)
from sensorlake.llm.spill import PriorityQueue, SpillSpace, SpillableArrayBuilder

# A queue value packs a position into its high bits and the LCP into this many low bits.
_PREFIX_BITS = 16
_UNKNOWN = (1 << _PREFIX_BITS) - 1
_UP, _DOWN = 1, -1
# Bytes per suffix required by the in-memory sort.
_SORTING_BYTES = 64

# Suffix positions, and the LCP in bytes of each suffix with the previous one in the sequence.
Batch = tuple[np.ndarray, np.ndarray]


def sorted_suffixes(
    padded: np.ndarray, depth: int, space: SpillSpace
) -> Iterator[Batch]:
    """Yield the suffix array and LCP array of a text in batches, in descending suffix order.

    ``padded`` holds the text followed by ``depth`` arbitrary padding bytes. Suffixes are sorted by at
    least their first ``depth`` bytes, and LCP values are capped at ``depth``.
    """
    if not 0 < depth < _UNKNOWN:
        raise ValueError(f"The depth must be from 1 to {_UNKNOWN - 1}.")
    size = len(padded) - depth
    if not size:
        return
    symbols = space.zeros(size + 1, np.int16)
    for chunk in slices(size, space.batch):
        symbols[chunk] = padded[chunk].astype(np.int16) + 1
    for positions, lcp in _Sorter(padded, depth, space).descending(
        _Level.of(symbols, None, space), depth
    ):
        yield positions[positions < size], lcp[positions < size]


@dataclass(frozen=True)
class _Level:
    """The text at one recursion level, terminated by a unique sentinel 0. ``valleys`` holds its LMS positions.

    ``origins`` holds each symbol's byte offset, or is None at the top level. ``run_before`` is 0 within
    a run of equal symbols. At the start of a run it is the length of the previous run: positive if that
    run's suffixes are L-type, negative if they are S-type.
    """

    symbols: np.ndarray
    origins: np.ndarray | None
    run_before: np.ndarray
    valleys: np.ndarray
    longest_run: int

    @classmethod
    def of(
        cls, symbols: np.ndarray, origins: np.ndarray | None, space: SpillSpace
    ) -> "_Level":
        index_dtype = _index_type(len(symbols))
        run_before = space.zeros(len(symbols), index_dtype)
        lms_positions = SpillableArrayBuilder(space, index_dtype)
        last_run_start, longest_run = 0, 1
        for chunk in slices(len(symbols) - 1, space.batch):
            boundaries = (
                np.flatnonzero(
                    symbols[chunk] != symbols[chunk.start + 1 : chunk.stop + 1]
                )
                + chunk.start
                + 1
            )
            run_starts = np.append(last_run_start, boundaries)
            lengths = np.diff(run_starts)
            is_s_type = symbols[boundaries - 1] < symbols[boundaries]
            run_before[boundaries] = np.where(is_s_type, -lengths, lengths)
            lms_positions.append(
                run_starts[:-1][is_s_type & (run_before[run_starts[:-1]] > 0)]
            )
            last_run_start = run_starts[-1]
            longest_run = int(lengths.max(initial=longest_run))
        lms_positions.append([last_run_start])
        return cls(symbols, origins, run_before, lms_positions.finish(), longest_run)

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.origins is None else self.origins[positions]

    def keys(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Return each symbol's base queue key. Later keys in its range encode repeat counts; the last is for seeds."""
        return self.symbols.take(positions) * np.int64(
            direction * (self.longest_run + 1)
        )


class _Sorter:
    def __init__(self, padded: np.ndarray, depth: int, space: SpillSpace):
        self._prefixes = sliding_window_view(padded, depth)
        self._size = len(padded) - depth
        self._depth = depth
        self._space = space

    def descending(self, level: _Level, sort_depth: int) -> Iterator[Batch]:
        """Yield all suffixes except the sentinel, in descending order of at least their first ``sort_depth`` symbols."""
        return self._induce(
            level,
            self._reversed(self._sort_valleys(level, -(-sort_depth // 2))),
            measure=True,
        )

    def _sort_valleys(self, level: _Level, sort_depth: int) -> Iterator[Batch]:
        """Yield LMS suffixes in descending order. A reduced symbol spans two or more symbols, so half the depth suffices."""
        reduced_text = self._name_valleys(level)
        if len(reduced_text) <= max(self._space.memory_bytes // _SORTING_BYTES, 1):
            yield level.valleys[
                _sort_in_memory(reduced_text, sort_depth)[::-1]
            ], np.full(len(reduced_text), _UNKNOWN)
            return
        origins = self._space.zeros(len(reduced_text), _index_type(self._size))
        for chunk in slices(len(reduced_text), self._space.batch):
            origins[chunk] = level.offsets(level.valleys[chunk])
        for lms_ids, lcp in self.descending(
            _Level.of(reduced_text, origins, self._space), sort_depth
        ):
            yield level.valleys[lms_ids], lcp
        yield level.valleys[-1:], np.full(1, _UNKNOWN)

    def _name_valleys(self, level: _Level) -> np.ndarray:
        """Rank the LMS substrings to build the reduced text. Inducing from LMS positions in any order sorts them."""
        lms_positions, space = level.valleys, self._space
        lms_id_by_position = space.zeros(len(level.symbols), lms_positions.dtype)
        ranks = space.zeros(len(lms_positions), lms_positions.dtype)
        chunks = list(slices(len(lms_positions), space.batch))
        for chunk in chunks:
            lms_id_by_position[lms_positions[chunk]] = (
                np.arange(chunk.start, chunk.stop) + 1
            )
        builder = SpillableArrayBuilder(space, lms_positions.dtype)
        for positions, _ in self._induce(
            level, ((lms_positions[chunk], _UNKNOWN) for chunk in chunks), measure=False
        ):
            lms_ids = lms_id_by_position[positions]
            builder.append(lms_ids[lms_ids > 0] - 1)
        sorted_ids, last_rank = builder.finish()[::-1], 0
        for chunk in slices(len(sorted_ids), space.batch):
            lms_ids = sorted_ids[max(chunk.start - 1, 0) : chunk.stop]
            is_new = np.append(chunk.start == 0, self._differ(level, lms_ids))
            ranks[lms_ids] = last_rank + np.cumsum(is_new)
            last_rank += is_new.sum()
        return ranks

    def _differ(self, level: _Level, lms_ids: np.ndarray) -> np.ndarray:
        """Return whether each given LMS substring after the first differs from the previous one."""
        starts = level.valleys[lms_ids]
        lengths = level.valleys[lms_ids + 1] - starts + 1
        differs = lengths[1:] != lengths[:-1]
        same_length = np.flatnonzero(~differs)
        for pairs in (
            same_length[chunk]
            for chunk in weighted_slices(lengths[same_length], self._space.batch)
        ):
            left = concat_ranges(starts[pairs], lengths[pairs])
            right = left + np.repeat(starts[pairs + 1] - starts[pairs], lengths[pairs])
            differs[pairs] = segment_sums(
                level.symbols[left] != level.symbols[right],
                lengths_to_offsets(lengths[pairs]),
                bool,
            )
        return differs

    def _induce(
        self, level: _Level, lms_batches: Iterable[Batch], measure: bool
    ) -> Iterator[Batch]:
        """Induce all suffixes except the sentinel, in descending order, from ascending LMS suffixes."""

        def induce_l_type() -> Iterator[Batch]:
            for positions, lcp, keys in self._sweep(level, lms_batches, _UP, measure):
                induced = np.flatnonzero(
                    keys % (level.longest_run + 1) != level.longest_run
                )
                yield positions.take(induced), lcp.take(induced)

        descending_pass = self._sweep(
            level, self._reversed(induce_l_type()), _DOWN, measure
        )
        return ((positions, lcp) for positions, lcp, _ in descending_pass)

    def _reversed(self, batches: Iterable[Batch]) -> Iterator[Batch]:
        positions = SpillableArrayBuilder(self._space, _index_type(self._size))
        lcp = SpillableArrayBuilder(self._space, np.uint16)
        for batch in batches:
            positions.append(batch[0])
            lcp.append(batch[1])
        lcp.append([_UNKNOWN])
        positions = positions.finish()[::-1]
        lcp = lcp.finish()[::-1]
        for chunk in slices(len(positions), self._space.batch):
            yield positions[chunk], lcp[chunk]

    def _sweep(
        self, level: _Level, seeds: Iterable[Batch], direction: int, measure: bool
    ) -> Iterator[tuple]:
        """Merge sorted seeds with the suffixes they induce, yielding batches with their queue keys."""
        queue = PriorityQueue(self._space)
        batch_size = self._space.batch
        for positions, lcp in seeds:
            keys = level.keys(positions, direction) + level.longest_run
            order = stable_argsort(keys)
            queue.push(
                keys[order], (positions.astype(np.int64) << _PREFIX_BITS | lcp)[order]
            )

        prev_offset, pop_size = self._size, batch_size
        while queue:
            keys, values = queue.pop(pop_size)
            positions = values >> _PREFIX_BITS
            run_lengths = level.run_before.take(positions) * direction
            sources = np.flatnonzero(run_lengths > 0)
            target_keys = level.keys(positions.take(sources) - 1, direction)
            run_lengths = run_lengths.take(sources)

            # Stop where an induced suffix would sort first, or once too many would be induced, and requeue the rest.
            cutoff = (
                keys.searchsorted(target_keys.min(), "right")
                if len(sources)
                else len(keys)
            )
            if run_lengths.sum() > 4 * batch_size:
                cutoff = min(
                    cutoff,
                    sources[run_lengths.cumsum().searchsorted(4 * batch_size)] + 1,
                )
            queue.restore(keys[cutoff:], values[cutoff:])
            pop_size = min(batch_size, 5 * pop_size * cutoff // (4 * len(keys)) + 256)
            num_sources = sources.searchsorted(cutoff)
            keys = keys[:cutoff]
            positions = positions[:cutoff]
            lcp = values[:cutoff] & _UNKNOWN

            run_ids, repeats = _expand_runs(run_lengths[:num_sources])
            new_keys = target_keys.take(run_ids) + repeats
            order = stable_argsort(new_keys)
            new_keys = new_keys.take(order)
            sources = sources.take(run_ids.take(order))
            new_positions = positions.take(sources) - 1 - repeats.take(order)
            new_lcp = _UNKNOWN
            if measure:
                offsets = level.offsets(positions)
                self._fill_seams(lcp, run_start_mask(keys), offsets, prev_offset)
                prepended_bytes = offsets[sources] - level.offsets(new_positions)
                prev_offset = offsets[-1]
                new_lcp = self._inherit(
                    lcp, sources, prepended_bytes, run_start_mask(new_keys)
                )
            queue.push(new_keys, new_positions << _PREFIX_BITS | new_lcp)
            yield positions, lcp, keys

    def _fill_seams(
        self,
        lcp: np.ndarray,
        is_boundary: np.ndarray,
        offsets: np.ndarray,
        prev_offset: int,
    ) -> None:
        """Fill in ``lcp`` by direct byte comparison for adjacent suffixes that were not enqueued together."""
        boundaries = np.flatnonzero(is_boundary | (lcp == _UNKNOWN))
        current = offsets[boundaries]
        previous = offsets[boundaries - 1]
        previous[0] = prev_offset
        mismatches = np.ones((len(boundaries), self._depth + 1), bool)
        np.not_equal(
            self._prefixes[current], self._prefixes[previous], out=mismatches[:, :-1]
        )
        lcp[boundaries] = np.minimum(
            mismatches.argmax(axis=1), self._size - np.maximum(current, previous)
        )

    def _inherit(
        self,
        lcp: np.ndarray,
        sources: np.ndarray,
        prepended_bytes: np.ndarray,
        is_boundary: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP of adjacent induced suffixes with equal keys: the prepended bytes plus their sources' LCP."""
        induced_lcp = np.full(len(sources), _UNKNOWN)
        interior = np.flatnonzero(~is_boundary)
        source_lcp = _range_minima(
            lcp.astype(np.uint16), sources[interior - 1] + 1, sources[interior] + 1
        )
        induced_lcp[interior] = np.minimum(
            source_lcp + prepended_bytes[interior], self._depth
        )
        return induced_lcp


def _index_type(size: int) -> type:
    return np.int32 if size < np.iinfo(np.int32).max else np.int64


def _expand_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position in the given runs, return its run index and the number of positions after it in that run."""
    long_runs = np.flatnonzero(run_lengths > 1)
    repeats = run_lengths[long_runs] - 1
    run_ids = np.arange(len(run_lengths))
    return np.append(run_ids, long_runs.repeat(repeats)), np.append(
        np.zeros_like(run_ids), concat_ranges(1, repeats)
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    powers = np.frexp(ends - starts)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * np.int64(len(values))
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    )


def _sort_in_memory(symbols: np.ndarray, sort_depth: int) -> np.ndarray:
    """Sort a short text's suffixes by ``sort_depth`` symbols using prefix doubling. This is the recursion's base case."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    order = stable_argsort(ranks)
    while prefix_length < sort_depth:
        rank_pairs = ranks * (ranks.max() + 1)
        rank_pairs[:-prefix_length] += ranks[prefix_length:]
        order = stable_argsort(rank_pairs)
        prefix_length = 2 * prefix_length
        ranks[order] = np.cumsum(run_start_mask(rank_pairs[order])) - 1
    return order
