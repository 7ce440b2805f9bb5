"""Gaussian (2-stable) LSH tables with query-directed probing (Datar et al., 2004; Lv et al., 2007).

Each hash function quantizes a random projection into fixed-width slots, and a bucket combines one slot
from each of a table's projections. A neighbour outside the query's bucket most likely lies just across the
slot boundaries closest to the query, so those buckets are probed first.
"""

from dataclasses import dataclass

import numpy as np

from sensorlake.llm.arrays import mix64


@dataclass(frozen=True)
class HashTables:
    """LSH tables. ``directions[table, hash]`` are in slot-width units; ``factors`` combine slots into a bucket key."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, table_ids: range, num_hashes: int, width: float, seed: int
    ) -> "HashTables":
        """Generate a seeded random table for each id. With zero hashes, all vectors fall into a single bucket."""
        rngs = [np.random.default_rng([seed, table_id]) for table_id in table_ids]
        return cls(
            np.stack(
                [rng.standard_normal((num_hashes, dimensions)) / width for rng in rngs]
            ),
            np.stack([rng.random(num_hashes) for rng in rngs]),
            np.stack([rng.integers(1 << 63, size=num_hashes) for rng in rngs]),
        )

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's slot for every projection in every table."""
        return np.floor(self._project(vectors))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        return self._keys(self.slots(vectors))

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the keys of the ``num_probes`` lowest-cost buckets per vector and table, in ascending cost order.

        A bucket's cost is the sum of squared distances to the adjacent slot boundaries crossed to reach it.
        Costs are additive, so pruning to ``num_probes`` after each projection never discards a top bucket.
        """
        projected = self._project(vectors)
        slots = np.floor(projected)
        keys = self._keys(slots)[..., None]
        costs = np.zeros(keys.shape, np.float32)
        for slot_offset, factor in zip(
            np.moveaxis(projected - slots, 2, 0).astype(np.float32), self.factors.T
        ):
            lower_distance = slot_offset[..., None]
            key_step = factor[:, None]
            costs = np.concatenate(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2],
                axis=2,
            )
            keys = np.concatenate([keys, keys - key_step, keys + key_step], axis=2)
            # Non-negative floats sort in the same order as their bit patterns, and the index breaks ties.
            ranked = np.sort(
                costs.view(np.int32).astype(np.int64) << 32 | np.arange(costs.shape[2])
            )[..., :num_probes]
            costs = (ranked >> 32).astype(np.int32).view(np.float32)
            keys = np.take_along_axis(keys, ranked & 0xFFFFFFFF, axis=2)
        return keys

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("nd,thd->nth", vectors, self.directions) + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        table_keys = mix64(np.arange(len(self.factors))).view(np.int64)
        return (slots.astype(np.int64) * self.factors).sum(axis=2) + table_keys
