"""Key predicates that can be pushed down to Parquet, so that selective lookups read only a few pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys pushed down to a single scan.
MAX_KEYS_PER_SCAN = 500
# Spark pushes IN lists up to this size down to Parquet as individual values. Longer lists prune pages by range only.
_MAX_IN_LIST_SIZE = 10


def collect_keys_within_limit(
    keys_df: DataFrame, limit: int = MAX_KEYS_PER_SCAN
) -> list | None:
    """Collect a single column's sorted, distinct non-null values, or return None above ``limit`` non-null rows."""
    rows = keys_df.dropna().take(limit + 1)
    return sorted({key for (key,) in rows}) if len(rows) <= limit else None


def build_in_filter(column: str, keys: Sequence) -> Column:
    """Build ``column IN keys`` as an OR of short IN lists, so Bloom filters and page statistics apply to each key."""
    if len(keys) <= _MAX_IN_LIST_SIZE:
        return F.col(column).isin(list(keys))
    return build_in_filter(column, keys[: len(keys) // 2]) | build_in_filter(
        column, keys[len(keys) // 2 :]
    )


def build_key_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching all keys in ``df``: an IN filter if there are few, otherwise a min/max range."""
    keys = collect_keys_within_limit(df.select(column))
    if keys is not None:
        return build_in_filter(column, keys)
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())
