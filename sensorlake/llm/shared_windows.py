"""Co-locate all occurrences of a text window in one task, for the deduplication operators.

1. Documents are hash-partitioned into *blocks* of a few megabytes. This is the only shuffle of the full text; every
   later pass over a block rereads its output.
2. A window's *signature* is its minimizer: the smallest hash among its half-length subwindows. Identical windows share
   a signature, and adjacent windows usually do, so the signature index is small. A window whose signature occurs in
   only one document cannot be a cross-document duplicate and is pruned.
3. Each shared signature is assigned to the *shard* of one of its documents, so consecutive windows are shuffled
   together as one contiguous text *fragment*.
4. To handle skew, a signature with too many documents or bytes for one shard is split into *slices*, even within a
   long document, and each slice is searched independently. The earliest occurrences in each slice are then
   repartitioned by window hash into progressively fewer slices. No task receives every copy of such a passage.
5. All duplicates within the earliest document would still end up in one task. A long document's *intra-document
   duplicates* are therefore not shuffled, and inherit the result of their first occurrence.

Hashes are used only for routing. A collision just shuffles an extra fragment that matches nothing.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.llm.arrays import merge_spans, segment_sums
from sensorlake.llm.frames import group_count, doc_id_or_sentinel, other_columns
from sensorlake.llm.parcels import arrow_schema, to_list_array, to_struct_array
from sensorlake.llm.window_router import WindowRouter
from sensorlake.llm.windows import Search, TextUnits
from sensorlake.llm.workers import tidy_task
from sensorlake.session import add_package_to_worker_path

_FRAGMENTS_SCHEMA = "shard long, doc_id array<long>, block array<long>, start array<long>, level array<long>, text array<binary>"
_CUT_SCHEMA = "remainder binary, n_units long, n_removed long, removed_spans array<struct<start: long, end: long>>"
# Slices are assigned to shards round-robin. Several per shard reduce the imbalance from the last, partial round.
_SLICES_PER_SHARD = 4


class BlockedCorpus:
    """A corpus partitioned into blocks, with methods to route windows, reprocess blocks and remove spans.

    All steps are lazy and form a single query, in which Spark reuses the shuffle into blocks.
    """

    def __init__(
        self,
        docs: DataFrame,
        length: int,
        by_words: bool,
        block_bytes: int,
        shard_bytes: int,
        slice_documents: int,
    ):
        if length < 2 or slice_documents < 2:
            raise ValueError(
                "Windows need at least two units, and slices at least two documents."
            )
        self._spark = docs.sparkSession
        add_package_to_worker_path(self._spark)
        n_rows, n_bytes = docs.agg(
            F.count("*"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
        ).first()
        n_blocks, self._shards = (
            group_count(self._spark, n_bytes, target)
            for target in (block_bytes, shard_bytes)
        )
        load_unit_bytes = max(shard_bytes // slice_documents, 1)
        n_load_units = max(
            n_rows, _SLICES_PER_SHARD * (n_bytes or 0) // load_unit_bytes
        )
        self._router = WindowRouter(
            length, by_words, n_blocks, n_load_units, slice_documents, load_unit_bytes
        )
        self._rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"),
            doc_id_or_sentinel().alias("doc_id"),
            F.col("text").cast("binary"),
            F.struct(*other_columns(docs, "text")).alias("row"),
        )

    def search(self, search_fn: Search, match_ddl: str) -> DataFrame:
        """Run ``search_fn`` on each shard and return its matches. There is one shard per ``shard_bytes`` of text."""
        router, n_shards = self._router, self._shards
        entry_ddl = "bucket long, block long, entries array<long>"
        route_ddl = "block long, bucket long, routes array<long>"
        entry_schema = arrow_schema(entry_ddl)
        route_schema = arrow_schema(route_ddl)
        routes_df = (
            self._blocks()
            .applyInArrow(
                lambda block: pa.table(router.census(_sort_block(block)), entry_schema),
                entry_ddl,
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: pa.table(router.routes(bucket), route_schema), route_ddl
            )
        )
        fragments = self._cogroup(
            routes_df,
            lambda block, routes: router.stretches(block, routes, n_shards),
            _FRAGMENTS_SCHEMA,
        )

        # Carry matches through the later passes in a column to keep the query plan linear.
        pass_ddl = f"{_FRAGMENTS_SCHEMA}, found array<struct<{match_ddl}>>"
        schema = arrow_schema(pass_ddl)
        fragments = fragments.withColumn(
            "found", F.lit(None).cast(f"array<struct<{match_ddl}>>")
        )

        def run_search_pass(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with tidy_task():
                for columns in router.search_shard(batches, search_fn, n_shards):
                    padded = {
                        field.name: pa.nulls(len(columns["shard"]), field.type)
                        for field in schema
                    } | columns
                    yield pa.RecordBatch.from_pydict(padded, schema)

        for _ in range(router.passes):
            fragments = fragments.groupBy("shard").applyInArrow(
                run_search_pass, pass_ddl
            )
        return fragments.select(F.inline("found"))

    def revisit(
        self,
        annotations: DataFrame,
        func: Callable[[TextUnits, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``annotations`` on ``block``, and return the columns ``func`` computes for each."""
        router = self._router
        return self._cogroup(
            annotations, lambda block, group: func(router.units(block), group), schema
        )

    def cut(
        self,
        annotations: DataFrame,
        get_spans: Callable[[TextUnits, pa.Table], tuple],
        whole_characters: bool = False,
    ) -> DataFrame:
        """Remove the spans of units that ``get_spans`` extracts from each block's ``annotations``. Spans may overlap.

        Each span must cover a run of duplicate windows. Intra-document duplicates of those windows are also removed.
        Returns each document's other columns as ``row``, its ``remainder`` (null for a null text), ``n_units``,
        ``n_removed`` and ``removed_spans``: the merged spans, as unit offsets from the start of the document.
        """
        router = self._router
        schema = StructType(
            [self._rows.schema["row"], *StructType.fromDDL(_CUT_SCHEMA)]
        )

        def remove_block_spans(block: pa.Table, group: pa.Table) -> dict:
            units = router.units(block)
            return _remove_spans(
                block,
                units,
                *router.with_echoes(units, *get_spans(units, group)),
                whole_characters,
            )

        return self._cogroup(annotations, remove_block_spans, schema)

    def _blocks(self) -> GroupedData:
        return self._rows.toDF(*self._rows.columns).groupBy("block")

    def _cogroup(
        self, annotations: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        pa_schema = to_arrow_schema(spark_schema)
        cogrouped = self._blocks().cogroup(annotations.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, group: pa.table(func(_sort_block(block), group), pa_schema),
            spark_schema,
        )


def unpack_documents(deduped: DataFrame, **outputs: Column) -> DataFrame:
    """Unpack a `BlockedCorpus.cut` result into document columns, ``outputs``, ``n_removed`` and ``removed_spans``."""
    outputs |= {name: F.col(name) for name in ("n_removed", "removed_spans")}
    passthrough_cols = F.inline(F.array(F.col("row").dropFields(*outputs)))
    return deduped.select(
        passthrough_cols, *(column.alias(name) for name, column in outputs.items())
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that positions within it are stable across passes."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _remove_spans(
    block: pa.Table,
    units: TextUnits,
    starts: np.ndarray,
    ends: np.ndarray,
    whole_characters: bool,
) -> dict:
    # Shift each span by its text's index so that spans in adjacent texts are not merged.
    shift = units.text_of(starts)
    starts, ends = merge_spans(starts + shift, ends + shift)
    text_ids = (
        np.searchsorted(units.offsets + np.arange(len(units.offsets)), starts, "right")
        - 1
    )
    starts, ends = starts - text_ids, ends - text_ids
    if whole_characters:
        is_continuation = np.append(~units.texts.starts_character(), False)
        is_continuation[units.offsets] = False
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        starts, ends, text_ids = np.stack([starts, ends, text_ids])[:, starts < ends]

    list_offsets = np.searchsorted(starts, units.offsets)
    byte_starts, byte_ends = units.byte_spans(starts, ends)
    if units.by_words:
        byte_ends = np.minimum(
            np.append(units.words.starts, len(units.texts.data))[ends],
            units.texts.offsets[text_ids + 1],
        )
    remainder = units.texts.without(byte_starts, byte_ends).to_arrow()
    return {
        "row": block["row"],
        "remainder": pc.if_else(block["text"].is_valid(), remainder, None),
        "n_units": np.diff(units.offsets),
        "n_removed": segment_sums(ends - starts, list_offsets),
        "removed_spans": to_list_array(
            list_offsets,
            to_struct_array(
                start=starts - units.offsets[text_ids],
                end=ends - units.offsets[text_ids],
            ),
        ),
    }
