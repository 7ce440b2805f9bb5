"""Task-local arrays and a priority queue that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files, never shared between tasks. They are deleted when the last array
that references them is released or the task exits.
"""

import os
import tempfile
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np

# Number of runs in one tier that are merged into a single run of the next tier.
_FAN_IN = 8


@dataclass(frozen=True)
class SpillSpace:
    """Spill policy: allocations over ``memory_bytes`` spill to ``folder``, or raise MemoryError if it is None."""

    folder: str | None
    memory_bytes: int

    @property
    def batch(self) -> int:
        """Number of items per batch, small enough to fit in the CPU cache."""
        return min(max(self.memory_bytes // 256, 4), 1 << 14)

    def fits(self, n_bytes: int) -> bool:
        """Return whether ``n_bytes`` is within the memory budget."""
        return n_bytes <= self.memory_bytes

    def new_file(self) -> BinaryIO:
        """Create an anonymous temporary file in the spill folder."""
        if self.folder is None:
            raise MemoryError(
                f"A task needs over {self.memory_bytes} bytes. Allow more, or name a spill folder."
            )
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if self.fits(size * np.dtype(dtype).itemsize):
            return np.zeros(size, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillableArrayBuilder:
    """Builds an array of unknown length, spilling to disk if needed."""

    def __init__(self, space: SpillSpace, dtype: np.typing.DTypeLike):
        self._space, self._dtype = space, np.dtype(dtype)
        self._held, self._file = bytearray(), None
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._held += np.asarray(values, self._dtype).tobytes()
        self.size += len(values)
        if self._file or not self._space.fits(len(self._held)):
            self._file = self._file or self._space.new_file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all appended values as one array."""
        if not self._file:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class _SortedRun(NamedTuple):
    """Entries sorted by key. A run whose ``tier`` is None is excluded from further compaction."""

    keys: np.ndarray
    values: np.ndarray
    tier: int | None


class PriorityQueue:
    """An external-memory priority queue of integers, ordered by key and FIFO among equal keys.

    Entries are pushed and popped in sorted batches. The queue is a list of sorted runs, oldest first. Recent runs
    are merged in memory and spilled as a single run once they exceed the budget. Spilled runs are only
    consumed from the front.
    """

    def __init__(self, space: SpillSpace):
        self._space = space
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of entries, which must already be sorted by key."""
        if not len(keys):
            return
        runs = self._runs
        runs.append(_SortedRun(keys, values, 0))
        while len(runs) >= _FAN_IN and runs[-_FAN_IN].tier == runs[-1].tier:
            runs[-_FAN_IN:] = [_SortedRun(*_merge(runs[-_FAN_IN:]), runs[-1].tier + 1)]
        in_memory_runs = [run for run in runs if run.tier is not None]
        if not self._space.fits(
            sum(run.keys.nbytes + run.values.nbytes for run in in_memory_runs)
        ):
            builder = SpillableArrayBuilder(self._space, np.int64)
            for column in _merge(in_memory_runs):
                builder.append(column)
            runs[-len(in_memory_runs) :] = [
                _SortedRun(*builder.finish().reshape(2, -1), None)
            ]

    def pop(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove and return the smallest entries: at least ``count`` if available, and at most ``count`` per run."""
        cutoffs = [
            (run.keys[count], i)
            for i, run in enumerate(self._runs)
            if len(run.keys) > count
        ]
        cutoff_key, cutoff_run = min(
            cutoffs, default=(np.iinfo(np.int64).max, len(self._runs))
        )
        popped, remaining = [], []
        for i, run in enumerate(self._runs):
            size = (
                count
                if i == cutoff_run
                else run.keys.searchsorted(
                    cutoff_key, "right" if i < cutoff_run else "left"
                )
            )
            if size:
                popped.append(_SortedRun(run.keys[:size], run.values[:size], None))
            if size < len(run.keys):
                remaining.append(
                    _SortedRun(run.keys[size:], run.values[size:], run.tier)
                    if size
                    else run
                )
        self._runs = remaining
        return _merge(popped)

    def restore(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Requeue the trailing entries of the most recent `pop` at the front."""
        if len(keys):
            self._runs.insert(0, _SortedRun(keys, values, None))


def _merge(runs: list[_SortedRun]) -> tuple[np.ndarray, np.ndarray]:
    if len(runs) == 1:
        return runs[0].keys, runs[0].values
    keys = np.concatenate([run.keys for run in runs])
    order = np.argsort(keys, kind="stable")
    return keys.take(order), np.concatenate([run.values for run in runs]).take(order)
