"""Build word shingle sets for a batch of texts, as hashes for sketching or as exact ids for comparison.

ASCII letters are lowercased. A text with fewer words than the shingle length has one shingle, and a text
with no words has none.
"""

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from sensorlake.llm.text import Pieces, Texts, factorize


def hashed_shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array of 64-bit hashes, plus per-text offsets into it."""
    words = Texts.of(column).lower().words()
    padded, starts, offsets = _pad_short_texts(words, words.hashes(), length)
    return _deduplicate_shingles(window_hashes(padded, length)[starts], offsets)


def numbered_shingles(
    column: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `hashed_shingles`, but return collision-free ids that are comparable only within this batch."""
    words = Texts.of(column).lower().words()
    word_ids, vocabulary = factorize(words.as_texts().to_arrow())
    padded, starts, offsets = _pad_short_texts(words, word_ids + 1, length)
    shingle_ids = padded[starts]
    for step in range(1, length):
        shingle_ids, _ = factorize(
            shingle_ids * (len(vocabulary) + 1) + padded[starts + step]
        )
    packed_keys = np.sort(offsets_to_segment_ids(offsets) << 32 | shingle_ids)
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return packed_keys & 0xFFFFFFFF, np.searchsorted(
        packed_keys >> 32, np.arange(len(offsets))
    )


def _pad_short_texts(
    words: Pieces, values: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts, returning the padded word values, shingle start positions and per-text shingle offsets."""
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    bounds = lengths_to_offsets(padded_lengths)
    shingle_counts = np.maximum(padded_lengths - length + 1, 0)
    padded = np.zeros(bounds[-1], values.dtype)
    padded[concat_ranges(bounds[:-1], words.counts)] = values
    return (
        padded,
        concat_ranges(bounds[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def _deduplicate_shingles(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shingle_ids, _ = factorize(
        hashes * GOLDEN_GAMMA + offsets_to_segment_ids(offsets).view(np.uint64)
    )
    first_occurrences = np.flatnonzero(
        run_start_mask(np.maximum.accumulate(shingle_ids))
    )
    return hashes[first_occurrences], np.searchsorted(first_occurrences, offsets)
