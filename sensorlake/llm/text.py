"""Text batches stored as a single byte array, for vectorized splitting and hashing of words and lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import (
    GOLDEN_GAMMA,
    hash_rows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
    span_mask,
    weighted_slices,
)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Wrap an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert the texts to an Arrow binary or string array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .cast(pa.binary())
            .view(arrow_type)
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return self.between("\t", "\r") | (self.data == ord(" "))

    def is_delimiter(self) -> np.ndarray:
        """Return a mask of the non-alphanumeric ASCII bytes."""
        return ~(
            self.between("a", "z") | self.between("A", "Z") | self.between("0", "9")
        ) & (self.data < 0x80)

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.offsets)

    def split(self, is_separator: np.ndarray) -> "Pieces":
        """Split into maximal runs of non-separator bytes. Runs never cross text boundaries."""
        is_content = ~is_separator
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] | is_separator[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_content & is_boundary[:-1])
        return Pieces(
            self.data,
            starts,
            np.flatnonzero(is_content & is_boundary[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> "Pieces":
        """Split each text into words on ASCII whitespace."""
        return self.split(self.is_space())

    def plain_words(self) -> "Pieces":
        """Lowercase ASCII letters and split into words on non-alphanumeric ASCII characters."""
        return self.lower().split(self.is_delimiter())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return Pieces(
            self.data, self.offsets[:-1], self.offsets[1:], np.arange(len(self) + 1)
        ).hashes()

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each span of ``data`` as a separate text. Spans may overlap."""
        view = memoryview(self.data)
        joined = b"".join(
            [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        return Texts(np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with spans of ``data`` removed. Spans must be sorted, disjoint and each within one text."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            self.data[~span_mask(starts, ends, len(self.data))],
            self.offsets - removed_before,
        )


@dataclass(frozen=True)
class Pieces:
    """Words or lines stored as spans of ``data``. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive pieces within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each piece's full contents, read in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_pieces = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_pieces] - 1) // 8
        piece_ids = np.repeat(long_pieces, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        extra_chunks = (
            uint64_view[self.starts[piece_ids] + byte_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[piece_ids] - byte_offsets, 8)]
        )
        hashes[long_pieces] += np.add.reduceat(
            hash_rows(extra_chunks, byte_offsets),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def as_texts(self) -> Texts:
        """Return each piece as a separate text."""
        return Texts(
            self.data[span_mask(self.starts, self.ends, len(self.data))],
            lengths_to_offsets(self.ends - self.starts),
        )


def factorize(column: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance. Return the codes and the distinct values."""
    encoded = pc.dictionary_encode(column)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def iter_batches(column: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Slice a text or list column into batches of about ``target_size`` bytes or elements, never splitting a value."""
    if pa.types.is_primitive(column.type):
        return iter([column])
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_overhead = 64
    return (
        column[rows]
        for rows in weighted_slices(
            length_fn(column).fill_null(0).to_numpy() + row_overhead, target_size
        )
    )
