"""Task-side logic for `shared_windows`: count window signatures (minimizers) and route fragments to shards.

There is one count entry and reply for every few windows, so each is packed into a single 64-bit integer::

    entry:  signature (32 bits) | chunk hash (19)  | log2 of bytes per load unit (5) | load (7) | multi-document (1)
    reply:  signature (32 bits) | routing key (27) | level (5)

The document with the smallest chunk hash determines a signature's routing key, a hash that selects the shard. The
level is log2 of the number of salt values. The routing key and level together form the signature's route.

Salted partitions are sized in *load units*. A signature's load is the larger of its document count and the size of
its shuffled text divided by ``load_bytes``. All signatures of a chunk share one routing key, so each occurrence
counts as at least a full chunk: the surrounding text may be routed to the same shard.

Salting is expensive for a common *phrase*, because its windows are mostly distinct and must all be reshuffled
individually. The larger the corpus, the more phrases exceed the load limit. Such a signature gets its own routing
key instead of its chunk's, so only its own bytes count, and is salted only if those exceed the limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import (
    hash_rows,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_start_mask,
    run_offsets,
    mix64,
    slices,
    span_mask,
    stable_argsort,
    window_hashes,
)
from sensorlake.llm.parcels import to_list_array, pack, parcel_sizes, unpack
from sensorlake.llm.text import Texts, factorize
from sensorlake.llm.windows import Search, DocumentFragments, TextUnits

# Chunk size in bytes. Each chunk has its own hash, so long documents are also spread across shards.
_CLAIM_BYTES = 4096
# Intra-document repeat detection: maximum windows per segment, and minimum segments per text and signature.
_ECHO_WINDOWS = 64
_ECHO_PARTS = 4
# Load values that an entry can encode, four per doubling. Other values are rounded up.
_LOADS = np.unique(np.ceil(2 ** (np.arange(128) / 4))).astype(np.int64)
# Maximum shuffled bytes per load unit for a signature to count as a phrase.
_PHRASE_BYTES = 192
_LEVEL_BITS = 5
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class WindowRouter:
    """Routes windows to shards, skipping intra-document repeats in texts longer than ``load_bytes``.

    ``loads`` is the total load of the corpus. Signature counting uses as many buckets as there are ``blocks``.
    """

    length: int
    by_words: bool
    blocks: int
    loads: int
    slice_loads: int
    load_bytes: int

    @property
    def top_level(self) -> int:
        """The maximum salt level, reached by a signature that all windows share."""
        return min(
            max((self.loads - 1) // self.slice_loads, 0).bit_length(),
            (1 << _LEVEL_BITS) - 1,
        )

    @property
    def levels_per_pass(self) -> int:
        """The decrease in salt level when a pass merges the first occurrences from multiple salted partitions."""
        return self.slice_loads.bit_length() - 1

    @property
    def passes(self) -> int:
        """The number of search passes needed to merge all salted partitions."""
        return 1 + -(-self.top_level // self.levels_per_pass)

    @property
    def section(self) -> int:
        """The section size in units (about 30 KB of text) for splitting a hot fragment across salted partitions."""
        return 1 << 12 if self.by_words else 1 << 15

    def units(self, block: pa.Table) -> TextUnits:
        """Return the texts of a block as byte or word units."""
        return TextUnits(Texts.of(block["text"]), self.by_words, self.length)

    def census(self, block: pa.Table) -> dict:
        """Pre-aggregate a block into one count entry per distinct signature."""
        units = self.units(block)
        starts, ends, signatures, text_ids = self._signature_runs(units)
        byte_starts, byte_ends = units.byte_spans(starts, ends + self.length - 1)
        chunk_ids = (byte_starts - units.texts.offsets[text_ids]) // _CLAIM_BYTES
        chunk_hashes = (
            hash_rows(block["doc_id"].to_numpy()[text_ids] + text_ids, chunk_ids) >> 45
        ).view(np.int64)
        order = stable_argsort(signatures)
        signatures = signatures[order]
        groups = run_offsets(signatures)
        doc_counts = segment_sums(run_start_mask(signatures, text_ids[order]), groups)
        shuffle_bytes = segment_sums(
            np.maximum(byte_ends - byte_starts, _CLAIM_BYTES)[order], groups
        )
        loads = np.maximum(doc_counts, shuffle_bytes // self.load_bytes)
        log2_bytes = np.frexp(
            (segment_sums((byte_ends - byte_starts)[order], groups) - 1) // loads
        )[1]
        packed_stats = (
            (np.minimum(log2_bytes, 31) << 8)
            | (np.searchsorted(_LOADS, loads) << 1)
            | (doc_counts > 1)
        )
        distinct = signatures[groups[:-1]]
        entries = (
            (distinct << 32)
            | (np.minimum.reduceat(chunk_hashes[order], groups[:-1]) << 13)
            | packed_stats
        )
        packed = pack("bucket", distinct >> 32, entries=entries)
        return packed | {
            "block": np.full(len(packed["bucket"]), block["block"][0].as_py())
        }

    def routes(self, bucket: pa.Table) -> dict:
        """Return each block's routes for shared signatures, keyed by minimum chunk hash or, for phrases, signature."""
        entries = unpack(bucket, "entries")
        order = stable_argsort(entries >> 32)
        entries = entries[order]
        blocks = np.repeat(bucket["block"].to_numpy(), parcel_sizes(bucket, "entries"))[
            order
        ]
        groups = run_offsets(entries >> 32)
        block_counts = np.diff(groups)
        entry_loads = _LOADS[(entries & 255) >> 1]
        loads = segment_sums(entry_loads, groups)
        sizes = segment_sums(entry_loads << ((entries >> 8) & 31), groups)
        is_small = sizes <= np.minimum(
            loads * _PHRASE_BYTES, self.slice_loads * self.load_bytes // 2
        )
        phrases = np.flatnonzero((loads > self.slice_loads) & is_small)
        chunk_hashes = (entries & _LOW_32_BITS_MASK) >> 13
        owners = np.minimum.reduceat((chunk_hashes << 32) | blocks, groups[:-1])
        owners[phrases], loads[phrases] = entries[groups[phrases]] >> 32, 1
        shared = np.flatnonzero(
            np.repeat(block_counts > 1, block_counts) | (entries & 1)
        )
        signature_ids = offsets_to_segment_ids(groups)[shared]
        levels = np.minimum(
            np.frexp((loads[signature_ids] - 1) // self.slice_loads)[1], self.top_level
        )
        routing_keys = (mix64(owners[signature_ids]) >> (32 + _LEVEL_BITS)).view(
            np.int64
        )
        packed = pack(
            "block",
            blocks[shared],
            routes=(entries[shared] & ~_LOW_32_BITS_MASK)
            | (routing_keys << _LEVEL_BITS)
            | levels,
        )
        return packed | {
            "bucket": np.full(len(packed["block"]), bucket["bucket"][0].as_py())
        }

    def stretches(self, block: pa.Table, replies: pa.Table, num_shards: int) -> dict:
        """Group consecutive windows with the same route into fragments and pack them by destination shard."""
        units = self.units(block)
        routes = unpack(replies, "routes")
        buckets = np.repeat(
            replies["bucket"].to_numpy(), parcel_sizes(replies, "routes")
        )
        routed_signatures = (buckets << 32) | ((routes >> 32) & _LOW_32_BITS_MASK)
        repeats, counts, _ = self._echoes(units)
        starts, ends, signatures, text_ids = self._signature_runs(
            units, np.union1d(*merge_spans(repeats, repeats + counts))
        )
        route_indices = (
            pc.index_in(pa.array(signatures), pa.array(routed_signatures))
            .fill_null(-1)
            .to_numpy()
        )
        run_routes = np.append(routes & _LOW_32_BITS_MASK, -1)[route_indices]
        sections = np.where(
            run_routes % (1 << _LEVEL_BITS) > 0, starts // self.section, 0
        )
        runs = run_offsets(
            run_routes,
            text_ids,
            sections,
            starts - lengths_to_offsets(ends - starts)[:-1],
        )
        is_shared = run_routes[runs[:-1]] >= 0
        first = runs[:-1][is_shared]
        last = runs[1:][is_shared] - 1
        doc_ids, blocks = (
            block[name].to_numpy()[text_ids[first]] for name in ("doc_id", "block")
        )
        routing_keys, levels = np.divmod(run_routes[first], 1 << _LEVEL_BITS)
        excerpts = self._cut_out(units, starts[first], ends[last])
        return self._parcels(
            DocumentFragments(doc_ids, blocks, starts[first], levels, excerpts),
            routing_keys,
            num_shards,
        )

    def search_shard(
        self, batches: Iterator[pa.RecordBatch], search: Search, num_shards: int
    ) -> Iterator[dict]:
        """Yield a shard's new and previous matches, and the packed windows to compare across salted partitions."""
        previous_matches, shard = [], []

        def read_fragments() -> Iterator[DocumentFragments]:
            for batch in batches:
                shard[:] = batch["shard"][:1].to_pylist()
                previous_matches.append(pc.list_flatten(batch["found"]))
                columns = (
                    unpack(batch, name)
                    for name in ("doc_id", "block", "start", "level")
                )
                yield DocumentFragments(
                    *columns,
                    TextUnits(
                        Texts.of(pc.list_flatten(batch["text"])),
                        self.by_words,
                        self.length,
                    )
                )

        def pack_matches(matches: pa.StructArray) -> dict:
            offsets = np.append(np.arange(0, len(matches), 256), len(matches))
            return {
                "shard": shard * (len(offsets) - 1),
                "found": to_list_array(offsets, matches),
            }

        for fragments, matches, is_earliest in search(read_fragments()):
            yield pack_matches(matches)
            is_salted = fragments.level > 0
            units = fragments.units
            windows = concat_ranges(
                units.offsets[:-1][is_salted], units.window_counts[is_salted]
            )
            windows = windows[is_earliest[windows]]
            for batch_slice in slices(len(windows), (1 << 18) // self.length + 1):
                yield self._promote(fragments, windows[batch_slice], num_shards)
        yield from map(pack_matches, previous_matches)

    def with_echoes(
        self, units: TextUnits, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given spans of duplicate windows plus the spans of their intra-document repeats."""
        repeats, counts, sources = (
            self._echoes(units) if len(starts) else np.zeros((3, 0), np.int64)
        )
        if not len(repeats):
            return starts, ends
        is_duplicate = span_mask(
            *merge_spans(starts, ends - self.length + 1), units.offsets[-1]
        )
        windows = concat_ranges(repeats, counts)[
            is_duplicate[concat_ranges(sources, counts)]
        ]
        runs = run_offsets(windows - np.arange(len(windows)))
        return np.append(starts, windows[runs[:-1]]), np.append(
            ends, windows[runs[1:] - 1] + self.length
        )

    def _echoes(self, units: TextUnits) -> np.ndarray:
        """Find exact repeats of window runs within each long text. Return their starts, counts and source starts."""
        byte_offsets = units.texts.offsets
        long_ids = np.flatnonzero(np.diff(byte_offsets) > self.load_bytes)
        long_units = TextUnits(
            units.texts.excerpts(byte_offsets[long_ids], byte_offsets[long_ids + 1]),
            self.by_words,
            self.length,
        )
        starts, ends, signatures, text_ids = self._signature_runs(long_units)
        segment_counts, (group_ids, _) = -(
            -(ends - starts) // _ECHO_WINDOWS
        ), factorize(hash_rows(signatures, text_ids))
        segment_counts[
            np.bincount(group_ids, segment_counts)[group_ids] < _ECHO_PARTS
        ] = 0
        starts = np.repeat(starts, segment_counts) + _ECHO_WINDOWS * concat_ranges(
            0, segment_counts
        )
        text_ids = np.repeat(text_ids, segment_counts)
        counts = np.minimum(np.repeat(ends, segment_counts) - starts, _ECHO_WINDOWS)

        content_ids, _ = factorize(
            self._cut_out(long_units, starts, starts + counts).texts.to_arrow()
        )
        _, first, inverse = np.unique(
            content_ids * len(long_ids) + text_ids,
            return_index=True,
            return_inverse=True,
        )
        starts += (units.offsets[long_ids] - long_units.offsets[:-1])[text_ids]
        return np.stack([starts, counts, starts[first[inverse]]])[
            :, first[inverse] < np.arange(len(starts))
        ]

    def _promote(
        self, fragments: DocumentFragments, windows: np.ndarray, num_shards: int
    ) -> dict:
        units = fragments.units
        fragment_ids = fragments.units.text_of(windows)
        window_units = self._cut_out(units, windows, windows + 1)
        routing_keys = window_hashes(window_units.hashes(), self.length)[:: self.length]
        starts = fragments.start[fragment_ids] + windows - units.offsets[fragment_ids]
        levels = np.maximum(fragments.level[fragment_ids] - self.levels_per_pass, 0)
        promoted = DocumentFragments(
            fragments.doc_id[fragment_ids],
            fragments.block[fragment_ids],
            starts,
            levels,
            window_units,
        )
        return self._parcels(promoted, routing_keys, num_shards)

    def _cut_out(
        self, units: TextUnits, window_starts: np.ndarray, window_ends: np.ndarray
    ) -> TextUnits:
        texts = units.texts.excerpts(
            *units.byte_spans(window_starts, window_ends + self.length - 1)
        )
        return TextUnits(texts, self.by_words, self.length)

    def _parcels(
        self, fragments: DocumentFragments, routing_keys: np.ndarray, num_shards: int
    ) -> dict:
        """Pack fragments by shard, salting by document section. A routing key's salts map to shards round-robin."""
        salts = hash_rows(
            fragments.doc_id, fragments.block, fragments.start // self.section
        ).view(np.int64)
        destinations = (
            (mix64(routing_keys) % num_shards).view(np.int64)
            + (salts & ((1 << fragments.level) - 1))
        ) % num_shards
        columns = {
            name: getattr(fragments, name)
            for name in ("doc_id", "block", "start", "level")
        }
        return pack(
            "shard", destinations, **columns, text=fragments.units.texts.to_arrow()
        )

    def _signature_runs(
        self, units: TextUnits, skip_bounds: np.ndarray = np.zeros(0, np.int64)
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end, signature (bucket in the high 32 bits) and text index of each same-signature run.

        ``skip_bounds`` holds alternating starts and exclusive ends of the window ranges to exclude.
        """
        offsets = units.offsets
        ngram_size = self.length // 2
        limits = offsets[:-1] + units.window_counts
        boundaries = np.unique(np.concatenate([offsets, limits, skip_bounds]))
        num_windows = max(offsets[-1] - self.length + 1, 0)
        starts = [np.zeros(0, np.int64)]
        minima = [np.zeros(0, np.uint64)]
        for batch in slices(num_windows, 1 << 15):
            hashes = window_hashes(
                units.hashes(slice(batch.start, batch.stop + self.length - 1)),
                ngram_size,
            )
            minimizers = _sliding_minima(hashes, self.length - ngram_size + 1)
            run_starts = run_start_mask(minimizers)
            run_starts[
                boundaries[slice(*boundaries.searchsorted([batch.start, batch.stop]))]
                - batch.start
            ] = True
            run_starts = np.flatnonzero(run_starts)
            starts.append(run_starts + batch.start)
            minima.append(minimizers[run_starts])
        starts = np.concatenate(starts)
        minima = np.concatenate(minima)
        text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        valid = np.flatnonzero(
            (starts < limits[text_ids])
            & (np.searchsorted(skip_bounds, starts, "right") & 1 == 0)
        )
        signatures = (mix64(minima[valid]) % (self.blocks << 32)).view(np.int64)
        return (
            starts[valid],
            np.append(starts, num_windows)[valid + 1],
            signatures,
            text_ids[valid],
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
