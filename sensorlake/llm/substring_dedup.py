"""Word-level substring deduplication across documents, using a compacted de Bruijn graph.

Each k-word window is an edge from the node of its first k - 1 words to the node of its last k - 1 words. A
passage shared between documents is a non-branching path of repeated edges: every occurrence of one edge
is followed by the next. Each `shared_windows` shard compacts its paths locally, and a tail-to-head
join merges paths that cross shards. Edges are identified only by hash, so each span is finally
verified against the words at its source, the path's earliest occurrence.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    segment_sums,
    run_start_mask,
    run_offsets,
    stable_argsort,
    window_hashes,
)
from sensorlake.llm.parcels import to_list_array, parcel_sizes, to_struct_array
from sensorlake.llm.shared_windows import BlockedCorpus, unpack_documents
from sensorlake.llm.text import Texts, factorize
from sensorlake.llm.windows import DocumentFragments, TextUnits
from sensorlake.operators.skew import force_shuffle_join

# `repeats` lists a path's occurrences in later documents. `colour` hashes their positions relative to the source.
_PATH_FIELDS = (
    "head: long, tail: long, edges: long, colour: long, source_block: long, source_start: long, "
    "repeats: array<struct<block: long, start: long>>"
)


def remove_repeated_words(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 8 << 20,
    slice_documents: int = 1024,
) -> DataFrame:
    """Remove every window of ``length`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are compared exactly, ignoring the whitespace between them, and windows are matched against the original
    input. Each row is returned with its deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed_spans``
    (maximal runs, as word indices). Removing a word also removes its trailing whitespace.

    Null text stays null and counts as zero words, long texts are never truncated, and empty input gives empty output.
    Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    corpus = BlockedCorpus(
        docs, length, True, block_bytes, shard_bytes, slice_documents
    )
    paths = merge_paths(corpus.search(_compact_shard, _PATH_FIELDS))
    sources = paths.withColumnRenamed("source_block", "block")
    candidate_spans = corpus.revisit(
        sources, _digest_sources, "block long, start long, end long, digest binary"
    )
    return unpack_documents(
        corpus.cut(candidate_spans, _verify_spans),
        text=F.col("remainder").cast("string"),
        n_words=F.col("n_units"),
    )


def merge_paths(subpaths: DataFrame) -> DataFrame:
    """Merge subpaths that connect tail to head and have the same occurrences.

    Connected subpaths are adjacent at their source, so a subpath with no predecessor starts a path and every
    other one belongs to the nearest preceding start. A single join therefore compacts paths of any length. The
    ``repeats`` arrays are excluded from that join and joined back only for the first subpath of each path.
    """
    tails = subpaths.select(
        "source_block",
        "colour",
        F.col("tail").alias("head"),
        (F.col("source_start") + F.col("edges")).alias("source_start"),
        F.lit(True).alias("continues"),
    )
    join_keys = ["source_block", "colour", "source_start"]
    linked = subpaths.drop("repeats").join(
        force_shuffle_join(tails), [*join_keys, "head"], "left"
    )
    window_spec = Window.partitionBy("source_block", "colour").orderBy("source_start")
    path_start = F.max(F.when(F.col("continues").isNull(), F.col("source_start"))).over(
        window_spec
    )
    paths = (
        linked.withColumn("source_start", path_start)
        .groupBy(*join_keys)
        .agg(F.sum("edges").alias("edges"))
    )
    return subpaths.select(*join_keys, "repeats").join(
        force_shuffle_join(paths), join_keys
    )


def _compact_shard(
    arrivals: Iterator[DocumentFragments],
) -> Iterator[tuple[DocumentFragments, pa.StructArray, np.ndarray]]:
    """Find the non-branching paths of repeated edges within one shard.

    Edge ids are assigned by first occurrence, in document order. The edges of a path therefore have
    consecutive ids, and an edge's first occurrence is its source.
    """
    fragments = _sort_by_document(list(arrivals))
    units = fragments.units
    starts = units.words.window_starts(units.length)
    fragment_ids = units.words.owners[starts]
    edge_ids, distinct_edges = factorize(
        window_hashes(units.hashes(), units.length)[starts]
    )
    source_windows = np.flatnonzero(run_start_mask(np.maximum.accumulate(edge_ids)))
    is_repeat = (
        fragments.doc_id[fragment_ids]
        > fragments.doc_id[fragment_ids[source_windows]][edge_ids]
    )

    edge_counts = np.bincount(edge_ids)
    has_successor = (edge_ids[1:] == edge_ids[:-1] + 1) & (
        fragment_ids[1:] == fragment_ids[:-1]
    )
    successor_counts = np.bincount(
        edge_ids[:-1][has_successor], minlength=len(distinct_edges)
    )
    is_branch = np.ones(len(distinct_edges) + 1, bool)
    is_branch[1:-1] = (successor_counts[:-1] != edge_counts[:-1]) | (
        successor_counts[:-1] != edge_counts[1:]
    )
    repeat_counts = np.bincount(edge_ids[is_repeat], minlength=len(distinct_edges))
    is_path_start = is_branch[:-1] & (repeat_counts > 0)
    first_edges = np.flatnonzero(is_path_start)
    last_edges = np.flatnonzero(is_branch[1:] & (repeat_counts > 0))

    def locate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owner_ids = fragment_ids[windows]
        return (
            fragments.block[owner_ids],
            fragments.start[owner_ids] + starts[windows] - units.offsets[owner_ids],
        )

    repeat_heads = np.flatnonzero(is_path_start[edge_ids] & is_repeat)
    block, start = locate_windows(repeat_heads[stable_argsort(edge_ids[repeat_heads])])
    (source_block, source_start), repeat_offsets = locate_windows(
        source_windows[first_edges]
    ), lengths_to_offsets(repeat_counts[first_edges])
    node_hashes = window_hashes(units.hashes(), units.length - 1).view(np.int64)
    paths = to_struct_array(
        head=node_hashes[starts[source_windows[first_edges]]],
        tail=node_hashes[starts[source_windows[last_edges]] + 1],
        edges=last_edges - first_edges + 1,
        colour=segment_sums(
            hash_rows(
                block, start - np.repeat(source_start, repeat_counts[first_edges])
            ).view(np.int64),
            repeat_offsets,
        ),
        source_block=source_block,
        source_start=source_start,
        repeats=to_list_array(
            repeat_offsets, to_struct_array(block=block, start=start)
        ),
    )
    is_earliest = np.zeros(len(units.words), bool)
    is_earliest[starts[~is_repeat]] = True
    yield fragments, paths, is_earliest


def _sort_by_document(batches: list[DocumentFragments]) -> DocumentFragments:
    doc_id, block, start, level = (
        np.concatenate([getattr(batch, name) for batch in batches])
        for name in ("doc_id", "block", "start", "level")
    )
    order = np.lexsort((start, block, doc_id))
    texts = Texts.of(
        pa.chunked_array([batch.units.texts.to_arrow() for batch in batches]).take(
            order
        )
    )
    units = TextUnits(texts, by_words=True, length=batches[0].units.length)
    return DocumentFragments(
        doc_id[order], block[order], start[order], level[order], units
    )


def _digest_sources(units: TextUnits, paths: pa.Table) -> dict:
    """Chain paths that are contiguous in both the duplicate and the source into spans, and hash each source span."""
    block, start = (
        column.to_numpy()
        for column in pc.list_flatten(paths["repeats"]).combine_chunks().flatten()
    )
    repeat_counts = parcel_sizes(paths, "repeats")
    source_start, edges = (
        np.repeat(paths[name].to_numpy(), repeat_counts)
        for name in ("source_start", "edges")
    )
    order = np.lexsort((start, start - source_start, block))
    block = block[order]
    start = start[order]
    source_start = source_start[order]
    edges = edges[order]
    chain_offsets = run_offsets(
        block, start - source_start, start - lengths_to_offsets(edges)[:-1]
    )
    first = chain_offsets[:-1]
    n_words = segment_sums(edges, chain_offsets) + units.length - 1
    digests = _digest_spans(units, source_start[first], source_start[first] + n_words)
    return {
        "block": block[first],
        "start": start[first],
        "end": start[first] + n_words,
        "digest": digests,
    }


def _verify_spans(units: TextUnits, claims: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate spans whose digest matches that of their source."""
    starts = claims["start"].to_numpy()
    ends = claims["end"].to_numpy()
    is_match = (
        pc.equal(_digest_spans(units, starts, ends), claims["digest"])
        .to_numpy(zero_copy_only=False)
        .astype(bool)
    )
    return starts[is_match], ends[is_match]


def _digest_spans(units: TextUnits, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Hash each span's words, each followed by one space, with SHA-256 truncated to 128 bits."""
    words = units.words.as_texts().to_arrow()
    spaced_words = Texts.of(
        pc.binary_join_element_wise(words, pa.scalar(b""), pa.scalar(b" "))
    )
    view = memoryview(spaced_words.data)
    bounds = zip(
        spaced_words.offsets[starts].tolist(), spaced_words.offsets[ends].tolist()
    )
    return pa.array(
        [hashlib.sha256(view[start:end]).digest()[:16] for start, end in bounds],
        pa.binary(),
    )
