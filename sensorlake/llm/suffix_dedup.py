"""Byte-level substring deduplication across documents, using suffix arrays.

Most text in a `shared_windows` shard matches other text for only half a window, so each shard is first filtered to
passages that may contain a full duplicate window. These are concatenated, and their suffix array is built by external
induced sorting. Adjacent suffixes with a common prefix of at least one window form a group, and within each group
all windows except those with the smallest ``doc_id`` are duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.arrays import (
    merge_spans,
    concat_ranges,
    slices,
    span_mask,
    weighted_slices,
    window_hashes,
)
from sensorlake.llm.induced_sort import sorted_suffixes
from sensorlake.llm.parcels import to_struct_array
from sensorlake.llm.shared_windows import BlockedCorpus, unpack_documents
from sensorlake.llm.spill import SpillSpace, SpillableArrayBuilder
from sensorlake.llm.text import Texts, factorize
from sensorlake.llm.windows import DocumentFragments, TextUnits
from sensorlake.sources.files import Folder
from sensorlake.sources.scratch import get_scratch_dir

_MEMORY_WITH_SPILLING = 32 << 20
_MEMORY_WITHOUT = 512 << 20
# Bytes of memory needed per shard byte to sort without spilling, including headroom for skew.
_MEMORY_PER_SHARD_BYTE = 64


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 16 << 20,
    slice_documents: int = 1024,
    memory_bytes: int | None = None,
    spill_folder: str | None = None,
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input and never cross document boundaries. Each row is returned with
    ``kept_bytes`` in place of its ``text``, plus ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal
    runs, as ``start`` and ``end``). With ``whole_characters``, partially covered characters are kept
    so that the output is valid UTF-8.

    Null text stays null and counts as zero bytes, long texts are never truncated, and empty input gives empty output.
    Rows with the same id are not deduplicated against each other, and null ids sort last.

    Tasks spill data exceeding ``memory_bytes`` (default 32 MB) to ``spill_folder``, which executors must be able to
    access. It defaults to the shared scratch directory if that is locally mounted. Without a spill folder the budget
    (default 512 MB) is still enforced: shards are sized to fit it, and a task that would exceed it fails.
    """
    folder = spill_folder or _mounted_shared_folder(docs.sparkSession)
    space = SpillSpace(
        folder, memory_bytes or (_MEMORY_WITH_SPILLING if folder else _MEMORY_WITHOUT)
    )
    if folder is None:
        shard_bytes = min(shard_bytes, space.memory_bytes // _MEMORY_PER_SHARD_BYTE + 1)
    corpus = BlockedCorpus(
        docs, length, False, block_bytes, shard_bytes, slice_documents
    )
    spans = corpus.search(
        partial(_search_shard, length, space), "block: long, start: long, end: long"
    )
    deduplicated = corpus.cut(
        spans,
        lambda _, matches: (matches["start"].to_numpy(), matches["end"].to_numpy()),
        whole_characters,
    )
    return unpack_documents(
        deduplicated, kept_bytes=F.col("remainder"), n_bytes=F.col("n_units")
    )


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    scheme, _, path = Folder(spark, get_scratch_dir(spark)).address().partition(":")
    return path if scheme == "file" else None


@dataclass(frozen=True)
class _Shard:
    """Distinct fragments concatenated in ``text``, with their ``offsets`` and smallest ``doc_ids``.

    ``copies`` has one row per input fragment: its doc_id, block, start and level, then its offset and size in ``text``.
    Identical fragments are deduplicated only within an input batch. ``batches`` is the number of input batches.
    """

    text: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    copies: np.ndarray
    batches: int

    @classmethod
    def gather(
        cls, arrivals: Iterator[DocumentFragments], padding: int, space: SpillSpace
    ) -> "_Shard":
        text, offsets, doc_ids, copies = (
            SpillableArrayBuilder(space, dtype)
            for dtype in (np.uint8, np.int64, np.int64, np.int64)
        )
        n_batches = 0
        for n_batches, batch in enumerate(arrivals, 1):
            codes, distinct = factorize(batch.units.texts.to_arrow())
            distinct, min_doc_ids = Texts.of(distinct), np.full(
                len(distinct), np.iinfo(np.int64).max
            )
            np.minimum.at(min_doc_ids, codes, batch.doc_id)
            text_offsets = text.size + distinct.offsets[:-1]
            sizes = np.diff(distinct.offsets)
            columns = [
                batch.doc_id,
                batch.block,
                batch.start,
                batch.level,
                text_offsets[codes],
                sizes[codes],
            ]
            copies.append(np.column_stack(columns).ravel())
            offsets.append(text_offsets)
            doc_ids.append(min_doc_ids)
            text.append(distinct.data)
        offsets.append([text.size])
        text.append(np.zeros(padding))
        return cls(
            text.finish(),
            offsets.finish(),
            doc_ids.finish(),
            copies.finish().reshape(-1, 6),
            n_batches,
        )

    def repeated(self, length: int, space: SpillSpace) -> np.ndarray:
        """Return a mask over ``text`` marking the start of each window that also occurs in an earlier document."""
        candidates = _Shard.gather(self._passages(length, space), length, space)
        repeat_mask = space.zeros(len(self.text), bool)
        for fragments, is_repeat in candidates.verdicts(
            candidates._repeated_suffixes(length, space), length, space
        ):
            repeat_mask[
                concat_ranges(fragments.start, np.diff(fragments.units.offsets))[
                    is_repeat
                ]
            ] = True
        return repeat_mask

    def verdicts(
        self, repeat_mask: np.ndarray, length: int, space: SpillSpace
    ) -> Iterator[tuple[DocumentFragments, np.ndarray]]:
        """Yield the input fragments with a mask of the windows that are in ``repeat_mask`` or in a later copy."""
        for rows in (
            self.copies[chunk] for chunk in slices(len(self.copies), space.batch)
        ):
            for chunk in weighted_slices(rows[:, -1], 32 * space.batch):
                *columns, text_offsets, sizes = np.ascontiguousarray(rows[chunk].T)
                texts = Texts(self.text, self.offsets).excerpts(
                    text_offsets, text_offsets + sizes
                )
                fragments = DocumentFragments(*columns, TextUnits(texts, False, length))
                is_later_copy = (
                    fragments.doc_id
                    > self.doc_ids[np.searchsorted(self.offsets, text_offsets)]
                )
                starts = texts.offsets[:-1][is_later_copy]
                ends = texts.offsets[1:][is_later_copy] - length + 1
                yield fragments, repeat_mask[
                    concat_ranges(text_offsets, sizes)
                ] | span_mask(starts, ends, len(texts.data))

    def _passages(self, length: int, space: SpillSpace) -> Iterator[DocumentFragments]:
        """Yield the candidate passages flagged by `_may_recur`, each with its offset in ``text`` as ``start``."""
        is_candidate = self._may_recur(length, space)
        for chunk in slices(len(is_candidate), space.memory_bytes // 2 + 1):
            run_starts, run_ends = _runs(is_candidate[chunk]) + chunk.start
            # Exclude each span's last byte so that overlapping spans merge but spans in adjacent fragments do not.
            starts, inclusive_ends = merge_spans(run_starts, run_ends + length - 2)
            if len(starts):
                doc_ids = self.doc_ids[
                    np.searchsorted(self.offsets, starts, "right") - 1
                ]
                zeros = np.zeros_like(starts)
                texts = Texts(self.text, self.offsets).excerpts(
                    starts, inclusive_ends + 1
                )
                yield DocumentFragments(
                    doc_ids, zeros, starts, zeros, TextUnits(texts, False, length)
                )

    def _may_recur(self, length: int, space: SpillSpace) -> np.ndarray:
        """Mark the start of each window in ``text`` whose hash is not unique. Only these can be duplicates."""
        units = TextUnits(Texts(self.text, self.offsets), False, length)
        position_bits = len(self.text).bit_length()
        entries = space.zeros(
            int(self.offsets[-1]) - (length - 1) * len(self.doc_ids), np.int64
        )
        n_entries = 0
        for chunk in slices(self.offsets[-1] - length + 1, 2 * space.batch):
            first_fragment, last_fragment = units.text_of(
                np.array([chunk.start, chunk.stop - 1])
            )
            bounds = self.offsets[first_fragment : last_fragment + 2]
            starts, ends = (
                np.clip(offsets, chunk.start, chunk.stop)
                for offsets in (bounds[:-1], bounds[1:] - length + 1)
            )
            positions = concat_ranges(starts, ends - starts)
            hashes = window_hashes(
                units.hashes(slice(chunk.start, chunk.stop + length - 1)), length
            ).view(np.int64)
            entries[n_entries : n_entries + len(positions)] = (
                hashes[positions - chunk.start] >> position_bits << position_bits
                | positions
            )
            n_entries += len(positions)
        entries.sort()
        is_candidate = space.zeros(len(self.text), bool)
        for chunk in slices(len(entries) - 1, 2 * space.batch):
            chunk_entries = entries[chunk.start : chunk.stop + 1]
            hash_matches = np.flatnonzero(
                (chunk_entries[1:] ^ chunk_entries[:-1]) >> position_bits == 0
            )
            is_candidate[
                chunk_entries[np.append(hash_matches, hash_matches + 1)]
                & ((1 << position_bits) - 1)
            ] = True
        return is_candidate

    def _repeated_suffixes(self, length: int, space: SpillSpace) -> np.ndarray:
        """Compute the `repeated` mask from the full suffix array of ``text``, without prefiltering."""
        repeat_mask = space.zeros(len(self.text), bool)
        only_distinct_windows = self.batches == 1 and self.offsets[-1] == length * len(
            self.doc_ids
        )
        if only_distinct_windows:
            return repeat_mask
        for positions, group_starts in _group_equal_windows(
            sorted_suffixes(self.text, length, space), length
        ):
            fragment_ids = np.searchsorted(self.offsets, positions, "right") - 1
            in_bounds = positions + length <= self.offsets[fragment_ids + 1]
            doc_ids = np.where(
                in_bounds, self.doc_ids[fragment_ids], np.iinfo(np.int64).max
            )
            min_doc_ids = np.repeat(
                np.minimum.reduceat(doc_ids, group_starts),
                np.diff(group_starts, append=len(positions)),
            )
            repeat_mask[positions[in_bounds & (doc_ids > min_doc_ids)]] = True
        return repeat_mask


def _group_equal_windows(
    suffixes: Iterator[tuple[np.ndarray, np.ndarray]], length: int
) -> Iterator[tuple]:
    """Yield (positions, group starts) for complete groups of two or more suffixes sharing a ``length``-byte prefix."""
    pending_group = np.zeros(0, np.int64)
    for positions, lcp in suffixes:
        is_group_start = np.append(np.arange(len(pending_group)) == 0, lcp < length)
        positions = np.append(pending_group, positions)
        last_start = np.flatnonzero(is_group_start).max(initial=0)
        non_singletons = np.flatnonzero(
            ~(is_group_start[:last_start] & is_group_start[1 : last_start + 1])
        )
        yield positions[non_singletons], np.flatnonzero(is_group_start[non_singletons])
        pending_group = positions[last_start:]
    yield pending_group, np.zeros(min(len(pending_group), 1), np.int64)


def _search_shard(
    length: int, space: SpillSpace, arrivals: Iterator[DocumentFragments]
) -> Iterator[tuple]:
    shard = _Shard.gather(arrivals, length, space)
    for fragments, is_repeat in shard.verdicts(
        shard.repeated(length, space), length, space
    ):
        yield fragments, _spans(fragments, is_repeat), ~is_repeat


def _runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _spans(fragments: DocumentFragments, is_repeat: np.ndarray) -> pa.StructArray:
    """Convert each run of repeated windows to a byte span within its block."""
    run_starts, run_ends = _runs(is_repeat)
    fragment_ids = fragments.units.text_of(run_starts)
    shift = fragments.start[fragment_ids] - fragments.units.offsets[fragment_ids]
    return to_struct_array(
        block=fragments.block[fragment_ids],
        start=run_starts + shift,
        end=run_ends + shift + fragments.units.length - 1,
    )
