"""Prefilter a large table before it is shuffled for a join with a much smaller one.

The smaller side's join keys are aggregated into a Bloom filter stored as a DataFrame. Each key's hash selects one
64-bit *slot* and sets a few bits in it, and only non-empty slots are stored. The slot count is bounded, so the filter
can be broadcast regardless of the number of keys. All processing stays in the JVM.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.skew import key_hash, lookup_join
from sensorlake.session import is_broadcastable

# Caps the filter at about 1M rows of two longs. The false positive rate is 1% at 5M keys and 30% at 20M.
_SLOT_BITS = 20
_BITS_PER_KEY = 4

_SLOT, _BITS = "_slot", "_bits"


def possible_matches(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose key is in ``wanted`` (null-safe), plus false positives, without shuffling ``rows``.

    Must be followed by an exact join. The false positive rate grows with the number of keys in ``wanted``.
    """
    return _apply_bloom_filter(rows, wanted, on, "left_semi")


def certain_misses(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the complement of `possible_matches`. These rows can skip the shuffle of an anti-join or outer join."""
    return _apply_bloom_filter(rows, wanted, on, "left_anti")


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` against a table that few rows match.

    If the table cannot be broadcast, only the `possible_matches` among ``rows`` are shuffled.
    """
    if is_broadcastable(lookup_df):
        return lookup_join(rows, lookup_df, on, how)
    joined_df = lookup_join(possible_matches(rows, lookup_df, on), lookup_df, on, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_by_name([joined_df, certain_misses(rows, lookup_df, on)])
    )


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    hash_col = key_hash(rows, on)
    slot = F.shiftrightunsigned(hash_col, 64 - _SLOT_BITS)
    mask = _bloom_bit_mask(hash_col)
    bloom_df = wanted.groupBy(slot.alias(_SLOT)).agg(F.bit_or(mask).alias(_BITS))
    return rows.join(
        F.broadcast(bloom_df),
        (slot == F.col(_SLOT)) & (mask.bitwiseAND(F.col(_BITS)) == mask),
        how,
    )


def _bloom_bit_mask(hash_col: Column) -> Column:
    """Build the bit mask that a hash sets in its slot. Each position is a 6-bit chunk of the hash's low-order bits."""
    positions = (
        F.shiftrightunsigned(hash_col, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
