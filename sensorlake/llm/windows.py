"""Sliding byte or word windows over texts, and the document fragments shuffled between tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import mix64
from sensorlake.llm.text import Pieces, Texts

_BYTE_HASHES = mix64(np.arange(256))


@dataclass(frozen=True)
class TextUnits:
    """Texts as a flat sequence of units (bytes or words). A window is ``length`` consecutive units of one text."""

    texts: Texts
    by_words: bool
    length: int

    @cached_property
    def words(self) -> Pieces:
        """The texts tokenized into words."""
        return self.texts.words()

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return self.words.hashes()

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in units, followed by the total unit count."""
        return self.words.offsets if self.by_words else self.texts.offsets

    @property
    def window_counts(self) -> np.ndarray:
        """The number of windows in each text."""
        return np.maximum(np.diff(self.offsets) - self.length + 1, 0)

    def hashes(self, unit_slice: slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each unit in ``unit_slice``."""
        return (
            self._word_hashes[unit_slice]
            if self.by_words
            else _BYTE_HASHES.take(self.texts.data[unit_slice])
        )

    def text_of(self, unit_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given unit."""
        return np.searchsorted(self.offsets, unit_indices, "right") - 1

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit spans to byte spans."""
        return (
            (self.words.starts[starts], self.words.ends[ends - 1])
            if self.by_words
            else (starts, ends)
        )


@dataclass(frozen=True)
class DocumentFragments:
    """Document fragments. Each begins at unit ``start`` of its ``block``, in one of ``2 ** level`` salted partitions."""

    doc_id: np.ndarray
    block: np.ndarray
    start: np.ndarray
    level: np.ndarray
    units: TextUnits


# Searches one shard. Yields fragments, their matches, and a mask of windows not seen under a smaller id in the shard.
Search = Callable[
    [Iterator[DocumentFragments]],
    Iterator[tuple[DocumentFragments, pa.StructArray, np.ndarray]],
]
