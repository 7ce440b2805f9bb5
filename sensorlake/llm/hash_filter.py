"""A size-bounded Bloom filter over a column of 64-bit hashes, used by tasks to prefilter join keys that cannot match."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.frames import add_computed_columns

# Caps the filter at 32 MB for any number of hashes. Overfilling it only raises the false positive rate.
_MAX_SLOT_BITS = 22
_SLOTS_PER_HASH = 8
_BITS_PER_HASH = 6


@dataclass(frozen=True)
class HashFilter:
    """A blocked Bloom filter. A hash's high bits select one of the ``slots``, and its low bits select the bits to set."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HashFilter":
        """Build a filter from all values of a column. Spark aggregates the masks, so only one row per slot is collected."""
        slot_bits = min(
            (_SLOTS_PER_HASH * max(df.count(), 1)).bit_length(), _MAX_SLOT_BITS
        )

        def compute_slot_masks(values: pa.Array) -> dict[str, np.ndarray]:
            hashes = values.to_numpy().view(np.uint64)
            return {
                "slot": (hashes >> (64 - slot_bits)).view(np.int64),
                "mask": _bit_masks(hashes).view(np.int64),
            }

        slot_masks = add_computed_columns(
            df.select(column), column, compute_slot_masks, "slot long, mask long"
        )
        slot_idx, masks = (
            slot_masks.groupBy("slot").agg(F.bit_or("mask")).toArrow().columns
        )
        slots = np.zeros(1 << slot_bits, np.uint64)
        slots[slot_idx.to_numpy()] = masks.to_numpy().view(np.uint64)
        return cls(slots)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter. There are no false negatives."""
        slots = self.slots.take(
            (hashes >> (65 - len(self.slots).bit_length())).view(np.int64)
        )
        occupied = np.flatnonzero(slots)
        return occupied[_bit_masks(hashes[occupied]) & ~slots[occupied] == 0]


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return masks
