"""Point lookups in a very large table, at a cost proportional to the number of keys looked up.

The index is a narrow Parquet table with one entry per stored row, sorted by a hash of the key. Its row groups have
Bloom filters and its pages are small. Lookup hashes are pushed down to the scan, so a missing key is almost always
ruled out by a Bloom filter, and an existing key costs one page read. Hash matches are verified against the key itself.
A batch too large for pushdown is built into a Bloom filter of its own, so the index is scanned but not shuffled.

Each entry records the folder containing its row, and is valid only while the table references that folder. The index
is therefore correct after any rewrite by any job, as soon as the table's new folders have been indexed.
"""

from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.prefilter import possible_matches
from sensorlake.operators.skew import estimate_num_partitions
from sensorlake.sources.key_filters import (
    MAX_KEYS_PER_SCAN,
    build_in_filter,
    collect_keys_within_limit,
)
from sensorlake.sources.scratch import spill_to_parquet
from sensorlake.sources.tables import Table, empty_dataframe

_HASH = "huella"
_FOLDER = "carpeta"
_SHARD = "tramo"

_PAGE_ROWS = 200
_GROUP_ROWS = 50_000
_SHARD_ROWS = 4_000_000
# Above this limit, keys are not collected to the driver but used to filter a single full scan of the index.
_MOST_LOOKUPS = 10 * MAX_KEYS_PER_SCAN

_PARQUET_OPTIONS = {
    f"parquet.bloom.filter.enabled#{_HASH}": "true",
    f"parquet.bloom.filter.expected.ndv#{_HASH}": str(_GROUP_ROWS),
    f"parquet.bloom.filter.fpp#{_HASH}": "0.0001",
    "parquet.block.row.count.limit": str(_GROUP_ROWS),
    "parquet.page.row.count.limit": str(_PAGE_ROWS),
}


class _SortedRun(NamedTuple):
    """A sorted run of index entries, sharded by the highest ``bits`` of the hash."""

    number: int
    rows: int
    bits: int

    def shards(self) -> list[str]:
        return [f"r{self.number}s{shard}" for shard in range(1 << self.bits)]

    def shard_of(self, key_hash: int) -> str:
        return f"r{self.number}s{key_hash % 2**64 >> (64 - self.bits)}"

    def shard_column(self) -> Column:
        return F.concat(
            F.lit(f"r{self.number}s"),
            _highest_bits(F.col(_HASH), self.bits).cast("string"),
        )


def _highest_bits(hash_col: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - bits).cast("int") if bits else F.lit(0)


class _IndexEntryTable(Table):
    def _save(self, df: DataFrame, path: str) -> dict[str, Any]:
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, partitionBy=self.partition_by
        )
        return {}


class KeyIndex:
    """An index at ``path`` on the first of ``columns``. It also covers the others, as null if missing from the table."""

    def __init__(self, table: Table, path: str, columns: str):
        self._table = table
        self._entries = _IndexEntryTable(table.spark, path, _SHARD)
        self._schema = StructType.fromDDL(columns)
        self._key = self._schema.names[0]

    def find(self, offered: DataFrame) -> DataFrame:
        """Return the indexed columns of each stored row whose key is in ``offered``, using an index-only lookup."""
        self.catch_up()
        keys = offered.select(self._key)
        runs = self._runs()
        candidates = empty_dataframe(self._table.spark, self._schema)
        if not runs:
            return candidates
        num_pages = sum(run.rows for run in runs) // _PAGE_ROWS
        hashes_df = keys.select(F.xxhash64(self._key).alias(_HASH))
        hashes = collect_keys_within_limit(
            hashes_df, min(max(num_pages, MAX_KEYS_PER_SCAN), _MOST_LOOKUPS)
        )
        if hashes is None:
            if estimate_num_partitions(self._table.spark, keys.count()) > 1:
                # Hashes are much smaller than keys, so join on them first and shuffle only the keys whose hash matches.
                stored_hashes = possible_matches(
                    self._entries.read().select(_HASH), hashes_df, [_HASH]
                )
                hashes_df = spill_to_parquet(
                    stored_hashes.join(hashes_df, _HASH, "left_semi")
                )
                keys = possible_matches(
                    keys.withColumn(_HASH, F.xxhash64(self._key)), hashes_df, [_HASH]
                ).drop(_HASH)
            scans = [possible_matches(self._entries.read(), hashes_df, [_HASH])]
        else:
            scans = [
                self._entries_with(hash_batch, runs)
                for hash_batch in batched(hashes, MAX_KEYS_PER_SCAN)
            ]
        is_active = self._in_use()
        for entries in scans:
            candidates = candidates.union(
                entries.filter(is_active).select(*self._schema.names)
            )
        return candidates.join(keys, self._key, "left_semi")

    def catch_up(self) -> None:
        """Index the folders added to the table since the last update, regardless of which job wrote them.

        New entries are merged into one sorted run with all earlier runs of up to twice their size. This limits the
        number of runs a lookup must open, and each entry is rewritten only a logarithmic number of times. Each task
        sorts one hash range within a shard, and the number of ranges scales with the row count.
        """
        table_version = self._table.version().number
        indexed_version = max(self._entries.version().last_batch, 0)
        if table_version == indexed_version or not (
            num_rows := (added_df := self._table.read_added(indexed_version)).count()
        ):
            return
        runs, merged_shards = self._runs(), []
        while runs and runs[-1].rows <= 2 * num_rows:
            num_rows += runs[-1].rows
            merged_shards += runs.pop().shards()
        run = _SortedRun(
            table_version, num_rows, (num_rows // _SHARD_ROWS).bit_length()
        )
        entries = self._of(added_df)
        metrics = Observation()
        bits = max(
            run.bits,
            (estimate_num_partitions(self._table.spark, num_rows) - 1).bit_length(),
        )
        hash_col = F.xxhash64(self._key)
        sorted_entries = (
            entries.unionByName(
                self._entries.read_partitions(merged_shards, like=entries)
                .filter(self._in_use())
                .drop(_SHARD)
            )
            .drop(_HASH)
            .repartitionById(1 << bits, _highest_bits(hash_col, bits))
            .select(hash_col.alias(_HASH), "*")
            .withColumn(_SHARD, run.shard_column())
            .observe(metrics, F.count("*").alias("rows"))
            .sortWithinPartitions(_SHARD, _HASH)
        )
        draft = self._entries.draft(
            sorted_entries, replacing=merged_shards, batch=table_version
        )
        self._entries.publish(draft.noting(runs=[*runs, run._replace(**metrics.get)]))

    def _runs(self) -> list[_SortedRun]:
        return [
            _SortedRun(*run) for run in self._entries.version().notes.get("runs", [])
        ]

    def _in_use(self) -> Column:
        return F.col(_FOLDER).isin(self._table.version().folders)

    def _of(self, df: DataFrame) -> DataFrame:
        """Build index entries for ``df``, which must be read directly from the table's files."""
        depth = 2 if self._table.version().partition_by else 1
        folder = F.substring_index(
            F.substring_index(F.col("_metadata.file_path"), "/", -depth - 1), "/", depth
        )
        indexed_cols = [
            F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType)
            for f in self._schema
        ]
        return df.select(F.xxhash64(self._key), folder, *indexed_cols).toDF(
            _HASH, _FOLDER, *self._schema.names
        )

    def _entries_with(
        self, hashes: tuple[int, ...], runs: list[_SortedRun]
    ) -> DataFrame:
        shards = [run.shard_of(key_hash) for run in runs for key_hash in hashes]
        return self._entries.read_partitions(shards).filter(
            build_in_filter(_HASH, hashes)
        )
