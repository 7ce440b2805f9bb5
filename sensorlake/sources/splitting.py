"""Parallel reading of a single large CSV file or JSON array.

Whether a line break ends a record, or a brace an element, depends on all preceding quotes and brackets, so Spark
reads such a file in one task. Here each task cuts its input splits into *fragments* at every separator, and computes
each fragment's parser state transition (quote state and bracket depth) for both possible initial quote states. A prefix
scan with one row per split then gives each split its start state, which determines which fragments end a record. Only
records that span multiple fragments are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.functions.evaluation import evaluate_once
from sensorlake.session import add_package_to_worker_path, get_split_bytes
from sensorlake.sources.scratch import checkpoint

_MAX_SPLITS_PER_WHOLE_FILE = 2


@dataclass(frozen=True)
class RecordSyntax:
    """Record boundary rules: a ``separator`` ends a record if it is unquoted and nested at most ``depth`` brackets deep.

    For a fragment that starts outside quotes, ``ends_quoted`` returns whether it ends inside them, and ``rise`` returns
    its net change in bracket depth, including its separator.
    """

    separator: str
    ends_quoted: Callable[[Column], Column]
    rise: Callable[[Column], Column] = lambda fragment: F.lit(0)
    depth: int = 0


class _ParserState(NamedTuple):
    """The state between two fragments: quote state, bracket depth, record count, and whether a record just ended."""

    quoted: bool = False
    depth: int = 0
    records: int = 0
    ended: bool = True


def get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the size up to which a file is better read by a single task."""
    return _MAX_SPLITS_PER_WHOLE_FILE * get_split_bytes(spark)


def split_records(
    spark: SparkSession, paths: str | list[str], syntax: RecordSyntax
) -> DataFrame:
    """Split the files larger than `get_max_whole_file_bytes` into records.

    Each row has the source file (``archivo``), the record's zero-based index in that file (``numero``), whether it is
    the file's last record (``ultimo``), and its text without the trailing separator (``texto``).
    """
    add_package_to_worker_path(spark)
    fragments = checkpoint(_read_fragments(spark, paths, syntax))
    start_states, record_counts = _prefix_scan(fragments, syntax.depth)
    scan_broadcast = spark.sparkContext.broadcast((start_states, record_counts))
    max_depth = syntax.depth

    @F.arrow_udf("numero long, ultimo boolean, whole boolean")
    def assign_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for split, split_batches in _group_by_split(batches):
            state, num_records = (lookup[split] for lookup in scan_broadcast.value)
            for transitions in split_batches:
                is_end, next_state = _find_record_boundaries(
                    transitions, state, max_depth
                )
                indices = state.records + np.cumsum(is_end) - is_end
                is_start = np.append(state.ended, is_end[:-1])
                columns = {
                    "numero": indices,
                    "ultimo": indices == num_records - 1,
                    "whole": is_start & is_end,
                }
                yield pa.record_batch(columns).to_struct_array()
                state = next_state

    record_key = ["archivo", "numero", "ultimo"]
    assigned = fragments.select(
        "archivo", "orden", "texto", evaluate_once(place=assign_records("moves"))
    ).select("*", "place.*")
    sorted_texts = F.array_sort(F.collect_list(F.struct("orden", "texto")))["texto"]
    reassembled = (
        assigned.where(~F.col("whole"))
        .groupBy(*record_key)
        .agg(F.array_join(sorted_texts, syntax.separator))
    )
    return assigned.where("whole").select(*record_key, "texto").union(reassembled)


def _read_fragments(
    spark: SparkSession, paths: str | list[str], syntax: RecordSyntax
) -> DataFrame:
    file = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    text = F.col("value")
    quote_prefixed_text = F.concat(F.lit('"'), "value")
    transition_cols = {
        "split": F.xxhash64(file, offset),
        "opens": syntax.ends_quoted(text),
        "stays": syntax.ends_quoted(quote_prefixed_text),
        "rise": syntax.rise(text),
        "rise_from_quotes": syntax.rise(quote_prefixed_text),
    }
    fragments = spark.read.text(paths, lineSep=syntax.separator)
    return fragments.where(
        F.col("_metadata.file_size") > get_max_whole_file_bytes(spark)
    ).select(
        file.alias("archivo"),
        F.struct(offset.alias("offset"), F.monotonically_increasing_id()).alias(
            "orden"
        ),
        text.alias("texto"),
        F.struct(
            *(column.alias(name) for name, column in transition_cols.items())
        ).alias("moves"),
    )


def _prefix_scan(
    fragments: DataFrame, max_depth: int
) -> tuple[dict[int, _ParserState], dict[int, int]]:
    """Return each split's start state and the total record count of its file.

    The first pass tries both quote states to resolve the actual one and the bracket depth. The second counts records.
    """
    splits = (
        fragments.select("archivo", "orden.offset", "moves.split").distinct().collect()
    )
    splits_by_file = [
        [row.split for row in rows]
        for _, rows in groupby(sorted(splits), itemgetter(0))
    ]
    end_states = _compute_end_states(
        fragments, lambda split: [_ParserState(False), _ParserState(True)], max_depth
    )
    start_states = {}
    record_counts = {}
    for file_splits in splits_by_file:
        state = _ParserState()
        for split in file_splits:
            start_states[split], end_state = state, end_states[split][state.quoted]
            state = _ParserState(end_state.quoted, state.depth + end_state.depth)

    end_states = _compute_end_states(
        fragments, lambda split: [start_states[split]], max_depth
    )
    for file_splits in splits_by_file:
        state = _ParserState()
        for split in file_splits:
            start_states[split], (end_state,) = state, end_states[split]
            state = end_state._replace(records=state.records + end_state.records)
        record_counts |= dict.fromkeys(file_splits, state.records + (not state.ended))
    return start_states, record_counts


def _compute_end_states(
    fragments: DataFrame,
    get_start_states: Callable[[int], list[_ParserState]],
    max_depth: int,
) -> dict[int, list[_ParserState]]:
    """Compute each split's end state for every candidate state returned by ``get_start_states``."""
    schema_ddl = "split long, states array<struct<quoted: boolean, depth: long, records: long, ended: boolean>>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, split_batches in _group_by_split(
            batch["moves"] for batch in batches
        ):
            states = get_start_states(split)
            for transitions in split_batches:
                states = [
                    _find_record_boundaries(transitions, state, max_depth)[1]
                    for state in states
                ]
            yield pa.record_batch({"split": [split], "states": [states]}, arrow_schema)

    results = fragments.select("moves").mapInArrow(scan_splits, schema_ddl).collect()
    return {
        split: [_ParserState(*state) for state in states] for split, states in results
    }


def _group_by_split(
    batches: Iterable[pa.StructArray],
) -> Iterator[tuple[int, Iterator[pa.StructArray]]]:
    """Group a task's fragment transitions by input split, preserving their order."""

    def slice_by_split() -> Iterator[tuple[int, pa.StructArray]]:
        for transitions in batches:
            splits = transitions.field("split").to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(splits[1:] != splits[:-1]) + 1), len(splits)]
            ):
                yield int(splits[start]), transitions[start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(slice_by_split(), itemgetter(0))
    )


def _find_record_boundaries(
    transitions: pa.StructArray, state: _ParserState, max_depth: int
) -> tuple[np.ndarray, _ParserState]:
    """Return a mask of which consecutive fragments end a record, and the parser state after the last fragment.

    A fragment preserves the quote state, toggles it, or resets it to a fixed value. The state after a fragment is
    therefore the value of the most recent reset, inverted once for every toggle since.
    """
    _, opens_quote, stays_quoted, unquoted_delta, quoted_delta = (
        field.to_numpy(zero_copy_only=False) for field in transitions.flatten()
    )
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(1, len(transitions) + 1), 0)
    )
    quoted = (
        np.append(state.quoted, opens_quote ^ toggle_parity)[last_reset] ^ toggle_parity
    )
    depths = state.depth + np.cumsum(
        np.where(np.append(state.quoted, quoted[:-1]), quoted_delta, unquoted_delta)
    )
    is_end = ~quoted & (depths <= max_depth)
    return is_end, _ParserState(
        bool(quoted[-1]),
        int(depths[-1]),
        state.records + int(is_end.sum()),
        bool(is_end[-1]),
    )
