"""Numpy idioms for ragged arrays, runs and hashes, used inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one to 64-bit values that look random."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of some integer columns."""
    hashes = mix64(first)
    for column in others:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of every ``length`` consecutive values, in a logarithmic number of passes."""
    if length == 1:
        return hashes
    if length % 2:
        return (
            window_hashes(hashes, length - 1)[:-1] * GOLDEN_GAMMA + hashes[length - 1 :]
        )
    halves = window_hashes(hashes, length // 2)
    return (
        halves[: -(length // 2)]
        * np.uint64(pow(int(GOLDEN_GAMMA), length // 2, 1 << 64))
        + halves[length // 2 :]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the number of its piece."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each piece of a ragged array; 0 for an empty piece."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in some column. The first row does."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of 64-bit integers: by radix if they lie close, else by a plain sort of key and index."""
    if len(keys) < 256:
        return np.argsort(keys, kind="stable")
    lowest = keys.min()
    index_bits = len(keys).bit_length()
    key_bits = (int(keys.max()) - int(lowest)).bit_length()
    if key_bits <= 16:
        return np.argsort((keys - lowest).astype(np.uint16), kind="stable")
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = (keys - lowest).astype(np.int64, copy=False) << index_bits | np.arange(
        len(keys)
    )
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of some sorted spans that do not overlap."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def slices(size: int, step: int) -> Iterator[slice]:
    """Cover ``size`` positions with slices of at most ``step``."""
    return (slice(low, min(low + step, size)) for low in range(0, size, step))


def weighted_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cover some items with slices that weigh at most ``budget`` plus their last item."""
    return (
        slice(low, high)
        for low, high in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // budget).tolist()
        )
    )
