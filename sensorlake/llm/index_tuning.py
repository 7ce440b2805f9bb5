"""Joint tuning of the table count, slot width, hash count and probe count of a multi-probe LSH index.

Each table configuration is evaluated on a bounded sample of vectors with known ground-truth neighbours in the full
dataset. The neighbours determine the probes needed to reach the target recall, and collisions with the other sampled
vectors estimate the fraction of rows a query is scored against. The index with the lowest query cost is selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count, product
from typing import NamedTuple

import numpy as np

from sensorlake.llm.p_stable import HashTables

_FEWEST_HASHES, _MOST_HASHES = 4, 96
# Search grid: multipliers for the base slot width, and for the hash count implied by the target number of buckets.
_WIDTHS, _FINENESS = (1.0, 1.5), (1.0, 0.5)
# Rough costs in cosine computations: generating and sending a probe, and one table's shuffle amortized per query.
_PROBE_COST, _TABLE_COST = 16, 20_000


@dataclass(frozen=True)
class SearchIndex:
    """LSH parameters for ``values`` total vector components. ``hashes`` and a query's ``probes`` are per table.

    ``measured_share`` is the number of cosine computations per sampled query, relative to a brute-force search.
    """

    tables: int
    hashes: int
    probes: int
    values: int
    width: float = 3.0
    seed: int = 0
    measured_recall: float = 1.0
    measured_share: float = 1.0

    def hash_tables(self, dimensions: int, first_table: int = 0) -> HashTables:
        """Generate the hash tables from ``first_table`` onwards. They are seeded, so every task gets the same ones."""
        return HashTables.draw(
            dimensions,
            range(first_table, self.tables),
            self.hashes,
            self.width,
            self.seed,
        )

    def exhaustive(self) -> "SearchIndex":
        """Return a single-bucket index, which makes the search exact."""
        return SearchIndex(1, 0, 1, self.values)

    def cost(self, num_rows: int) -> float:
        """Estimate the cost of one query over ``num_rows`` rows, in cosine computations."""
        return num_rows * self.measured_share + self.tables * (
            _TABLE_COST + _PROBE_COST * self.probes
        )


class GroundTruthNeighbours(NamedTuple):
    """Distinct sampled unit vectors of equal dimension. ``neighbours[i]`` is a true neighbour of query ``query_of[i]``."""

    queries: np.ndarray
    query_of: np.ndarray
    neighbours: np.ndarray


@dataclass(frozen=True)
class IndexTuner:
    """Tunes an index over ``rows`` rows to reach the target ``recall`` on a sample within ``max_probes`` per table."""

    sample: Sequence[GroundTruthNeighbours]
    rows: int
    recall: float
    max_probes: int

    def cheapest(self, base_index: SearchIndex, num_buckets: float) -> SearchIndex:
        """Return the cheapest index with at least ``base_index.tables`` tables of about ``num_buckets`` buckets each.

        Wider slots or fewer hashes are chosen only if they also reduce cosine computations. A tight probe budget
        therefore leads to more tables rather than to buckets that hold most rows.
        """
        best = None
        for width_scale, hash_scale in product(_WIDTHS, _FINENESS):
            config = replace(base_index, width=width_scale * base_index.width)
            collision_rate = self._collision(config)
            hashes = int(
                np.clip(
                    hash_scale * math.log(max(num_buckets, 1), 1 / collision_rate),
                    _FEWEST_HASHES,
                    _MOST_HASHES,
                )
            )
            candidate = self._add_tables(
                replace(config, hashes=hashes), collision_rate**hashes, best
            )
            if not best or candidate.measured_share < best.measured_share:
                best = candidate
        return best

    def _collision(self, config: SearchIndex) -> float:
        """Estimate the probability that two unrelated vectors collide under a single hash function."""
        vectors = max((ground_truth.queries for ground_truth in self.sample), key=len)
        slots = (
            replace(config, tables=1, hashes=_MOST_HASHES)
            .hash_tables(vectors.shape[1])
            .slots(vectors)
        )
        return float(
            np.clip(
                (slots == np.roll(slots, len(slots) // 2, axis=0)).mean(), 0.01, 0.99
            )
        )

    def _add_tables(
        self, config: SearchIndex, bucket_fraction: float, best: SearchIndex | None
    ) -> SearchIndex:
        """Add tables to ``config`` until doubling them no longer lowers the cost. Return the cheaper of it and ``best``.

        Sampling misses very small buckets, so each table is assumed to scan at least ``bucket_fraction`` of the rows.
        """
        num_pairs = max(
            sum(
                len(ground_truth.queries) * (len(ground_truth.queries) - 1)
                for ground_truth in self.sample
            ),
            1,
        )
        probes_needed, collisions, limit, local_best = (
            np.inf,
            np.zeros(self.max_probes),
            self.max_probes,
            None,
        )
        for tables in count(1):
            if best:
                limit = min(
                    limit,
                    int((best.cost(self.rows) / tables - _TABLE_COST) / _PROBE_COST),
                )
            if limit < 1 or (local_best and tables > 2 * local_best.tables):
                return best
            index = replace(config, tables=tables)
            hit_ranks, table_collisions = zip(
                *(
                    _evaluate_last_table(index, ground_truth, limit)
                    for ground_truth in self.sample
                )
            )
            probes_needed = np.minimum(probes_needed, np.concatenate(hit_ranks))
            collisions = collisions[:limit] + sum(table_collisions)
            if (
                tables >= config.tables
                and (probes := np.quantile(probes_needed, self.recall, method="higher"))
                <= limit
            ):
                limit = int(probes)
                recall = np.mean(probes_needed <= limit)
                scan_fraction = max(
                    collisions[:limit].sum() / num_pairs, tables * bucket_fraction
                )
                index = replace(
                    index,
                    probes=limit,
                    measured_recall=float(recall),
                    measured_share=float(scan_fraction),
                )
                local_best = self._cheaper(local_best, index)
                best = self._cheaper(best, index)

    def _cheaper(
        self, current: SearchIndex | None, candidate: SearchIndex
    ) -> SearchIndex:
        return (
            current
            if current and current.cost(self.rows) <= candidate.cost(self.rows)
            else candidate
        )


def _evaluate_last_table(
    index: SearchIndex, ground_truth: GroundTruthNeighbours, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each neighbour's probe rank (infinity if missed) and the total collisions with other queries per rank."""
    table = index.hash_tables(ground_truth.queries.shape[1], index.tables - 1)
    probes = table.probes(ground_truth.queries, limit)[:, 0]
    query_buckets = table.buckets(ground_truth.queries)
    hits = probes[ground_truth.query_of] == table.buckets(ground_truth.neighbours)
    sorted_buckets = np.sort(query_buckets, axis=None)
    collisions = (
        np.searchsorted(sorted_buckets, probes, "right")
        - np.searchsorted(sorted_buckets, probes, "left")
        - (probes == query_buckets)
    )
    hit_ranks = np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
    return hit_ranks, np.pad(collisions.sum(axis=0), (0, limit - probes.shape[1]))
