"""Executor-side near-duplicate detection: sketch texts, filter pairs by likelihood and verify them on full sets."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    run_offsets,
    mix64,
    stable_argsort,
    weighted_slices,
)
from sensorlake.llm.parcels import pack, unpack
from sensorlake.llm.setsketch import JointEstimate, sketch_sets
from sensorlake.llm.shingles import hashed_shingles, numbered_shingles
from sensorlake.llm.text import Texts

_MAX_BAND_REGISTERS = 16


@dataclass(frozen=True)
class SimilarityCriteria:
    """Links texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Links are verified exactly. For a pair at the threshold, the LSH ``bands`` and the likelihood test each have
    a false negative rate of about ``miss_rate``. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and self.band_registers
        ):
            raise ValueError(
                "Shingles need a word, and the threshold must be high enough for the bands to find it."
            )

    @cached_property
    def band_registers(self) -> int:
        """Maximum number of registers per band that satisfies the miss rate."""
        sizes = range(1, _MAX_BAND_REGISTERS + 1)
        return sum(
            (1 - self.threshold**size) ** self.bands <= self.miss_rate for size in sizes
        )

    @property
    def registers(self) -> int:
        """Total number of registers in a sketch."""
        return self.bands * self.band_registers

    def sketch(self, texts: pa.Array) -> dict:
        """Compute ``n_shingles``, a ``sketch`` and a 128-bit ``fingerprint`` of each text's shingle set."""
        shingles, offsets = hashed_shingles(texts, self.shingle_words)
        fingerprint_halves = [
            segment_sums(mix64(variant), offsets, np.uint64)
            for variant in (shingles, ~shingles)
        ]
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": _rows_as_binary(np.column_stack(fingerprint_halves)),
            "sketch": _rows_as_binary(sketch_sets(shingles, offsets, self.registers)),
        }

    def shortlist(self, members: pa.Table) -> dict:
        """Return candidate pairs with the same ``tile`` and different ``side`` whose sketches may reach the threshold.

        A pair is emitted only for its first matching ``band``, unless the band is negative. Pairs are packed into
        one parcel per pair of ``cell`` values, along with the ``nodes`` they reference and those nodes' text sizes.
        """
        members = members.sort_by([("tile", "ascending"), ("side", "ascending")])
        tile, side, band, cell, node, size, text_bytes = (
            members[name].to_numpy()
            for name in ("tile", "side", "band", "cell", "node", "n_shingles", "bytes")
        )
        sketches = (
            Texts.of(members["sketch"]).data.view(np.uint16).reshape(-1, self.registers)
        )
        side_offsets = run_offsets(tile, side)
        tile_offsets = run_offsets(tile)
        side_end, tile_end = (
            np.repeat(offsets[1:], np.diff(offsets))
            for offsets in (side_offsets, tile_offsets)
        )
        pair_counts, pairs = tile_end - side_end, []
        for rows in weighted_slices(pair_counts, 1 << 13):
            left = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
            right = concat_ranges(side_end[rows], pair_counts[rows])
            selected = self._plausible(
                sketches[left], sketches[right], size[left], size[right], band[left]
            )
            pairs.append(np.stack([left[selected], right[selected]]))

        left, right = np.concatenate(pairs, axis=1)
        parcel_keys = hash_rows(
            np.minimum(cell[left], cell[right]), np.maximum(cell[left], cell[right])
        ).view(np.int64)
        parcel_keys, parcel = np.unique(parcel_keys, return_inverse=True)
        node_parcel, node_rows = np.divmod(
            np.union1d(parcel * len(node) + left, parcel * len(node) + right), len(node)
        )
        packed_nodes = pack(
            "meeting",
            parcel_keys[node_parcel],
            nodes=node[node_rows],
            bytes=text_bytes[node_rows],
        )
        return (
            pack("meeting", parcel_keys[parcel], left=node[left], right=node[right])
            | packed_nodes
        )

    def _plausible(
        self, left: np.ndarray, right: np.ndarray, left_size, right_size, band
    ) -> np.ndarray:
        num_higher = (left > right).sum(axis=1, dtype=np.int16)
        num_lower = (left < right).sum(axis=1, dtype=np.int16)
        estimate = JointEstimate(
            num_higher, num_lower, self.registers, left_size, right_size
        )
        candidates = np.flatnonzero(estimate.may_reach(self.threshold, self.miss_rate))
        band_matches = (
            (left[candidates] == right[candidates])
            .reshape(-1, self.bands, self.band_registers)
            .all(axis=2)
        )
        return candidates[
            (band[candidates] < 0) | (band[candidates] == band_matches.argmax(axis=1))
        ]

    def confirm(self, texts: pa.Table, parcels: pa.Table) -> dict:
        """Verify candidate pairs by exact Jaccard similarity and return a spanning forest of links ``(a, b)``."""
        texts = texts.sort_by("node")
        nodes, (shingles, offsets) = texts["node"].to_numpy(), numbered_shingles(
            texts["text"], self.shingle_words
        )
        left, right = (
            np.searchsorted(nodes, unpack(parcels, side)) for side in ("left", "right")
        )
        order = stable_argsort(left)
        sizes = np.diff(offsets)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        groups = _DisjointSets(len(nodes))
        in_node = np.zeros(shingles.max(initial=0) + 1, bool)
        links = []
        runs = run_offsets(left[order])
        for start, end in zip(runs[:-1], runs[1:]):
            node, others = left[order[start]], right[order[start:end]]
            node_shingles = shingles[offsets[node] : offsets[node + 1]]
            others = others[groups.of[others] != groups.of[node]]
            in_node[node_shingles] = True
            overlap = segment_sums(
                in_node[shingles[concat_ranges(offsets[others], sizes[others])]],
                lengths_to_offsets(sizes[others]),
            )
            in_node[node_shingles] = False
            matches = others[
                overlap * threshold.denominator
                >= threshold.numerator * (sizes[node] + sizes[others] - overlap)
            ]
            matched_groups, first_indices = np.unique(
                groups.of[matches], return_index=True
            )
            groups.unite([groups.of[node], *matched_groups])
            links += [(node, other) for other in matches[first_indices]]
        return dict(zip("ab", nodes[np.array(links, int).reshape(-1, 2).T]))


class _DisjointSets:
    """Union-find over node indices. Uses union by size, so each node is relabelled only a few times."""

    def __init__(self, nodes: int):
        self.of = np.arange(nodes)
        self._members = [[node] for node in range(nodes)]

    def unite(self, groups: list[int]) -> None:
        *smaller, largest = sorted(groups, key=lambda group: len(self._members[group]))
        for group in smaller:
            self.of[self._members[group]] = largest
            self._members[largest] += self._members[group]


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return Texts(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).to_arrow()
