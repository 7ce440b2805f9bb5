"""Exact cosine similarity ranking of the vectors in probed buckets, within a single task."""

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import run_offsets, slices
from sensorlake.llm.parcels import parcel_sizes, unpack

# Conservative bound on the rounding error of cosines computed as matrix products of unit vectors.
_ROUNDING_TOLERANCE = 1e-10
# Maximum number of elements in an intermediate matrix.
_MATRIX_VALUES = 1 << 19


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be nonzero."""
    rescaled = _rescale_vectors(vectors)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)


def search_tile(
    index_table: pa.Table, query_table: pa.Table, dimensions: int, k: int
) -> dict[str, np.ndarray]:
    """Return each query's ``k`` nearest neighbors among the buckets of ``index_table`` that it probes.

    Matrix products select the candidates, which are then rescored pairwise so that identical vectors tie exactly.
    """
    vectors, queries = (
        _rescale_vectors(unpack(table, "embedding").reshape(-1, dimensions))
        for table in (index_table, query_table)
    )
    vec_ids = index_table["vec_id"].to_numpy()
    buckets = index_table["bucket"].to_numpy()
    retained_idx = _prune_duplicate_vectors(buckets, vectors, vec_ids, k)
    vectors = vectors[retained_idx]
    vec_ids = vec_ids[retained_idx]
    buckets = buckets[retained_idx]
    # Over-fetch to allow for the query's own id and for ids shared by different vectors in a bucket.
    n_candidates = (
        k
        + 1
        + len(retained_idx)
        - np.unique(np.stack([buckets, vec_ids]), axis=1).shape[1]
    )
    query_idx, vector_idx = _find_candidate_pairs(
        unit_vectors(vectors), buckets, unit_vectors(queries), query_table, n_candidates
    )

    scores = np.zeros(len(query_idx))
    for batch in slices(len(query_idx), _MATRIX_VALUES // dimensions + 1):
        scores[batch] = (queries[query_idx[batch]] * vectors[vector_idx[batch]]).sum(
            axis=1
        )
    scores /= (
        np.linalg.norm(queries, axis=1)[query_idx]
        * np.linalg.norm(vectors, axis=1)[vector_idx]
    )
    return _select_top_k(
        query_table["query_id"].to_numpy()[query_idx], vec_ids[vector_idx], scores, k
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosines are preserved exactly."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _prune_duplicate_vectors(
    buckets: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the rows to keep, sorted by bucket.

    Among identical vectors in a bucket, only the ``k + 1`` smallest ids can win a tie, so the rest are dropped.
    """
    _, vector_codes = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, vector_codes, buckets))
    order = order[run_offsets(buckets[order], vector_codes[order], ids[order])[:-1]]
    return order[_places(buckets[order], vector_codes[order]) <= k]


def _find_candidate_pairs(
    vectors: np.ndarray,
    buckets: np.ndarray,
    queries: np.ndarray,
    query_table: pa.Table,
    n_candidates: int,
) -> np.ndarray:
    """Return the (query, vector) index pairs that may rank in a query's top ``n_candidates``.

    Expects unit vectors. The largest buckets are scanned first to raise the pruning thresholds early.
    """
    probe_buckets = unpack(query_table, "buckets")
    probe_query_idx = np.repeat(
        np.arange(len(query_table)), parcel_sizes(query_table, "buckets")
    )
    order = np.argsort(probe_buckets)
    bucket_offsets = run_offsets(buckets)
    probe_starts, probe_ends = (
        np.searchsorted(probe_buckets[order], buckets[bucket_offsets[:-1]], side)
        for side in ("left", "right")
    )
    thresholds = np.full(len(query_table), -np.inf)
    pairs = [np.zeros((2, 0), np.int64)]
    for bucket in sorted(
        np.flatnonzero(probe_ends > probe_starts),
        key=lambda bucket: bucket_offsets[bucket] - bucket_offsets[bucket + 1],
    ):
        start, end, query_idx = (
            bucket_offsets[bucket],
            bucket_offsets[bucket + 1],
            probe_query_idx[order[probe_starts[bucket] : probe_ends[bucket]]],
        )
        for batch_idx in (
            query_idx[batch]
            for batch in slices(len(query_idx), _MATRIX_VALUES // (end - start) + 1)
        ):
            cosines = queries[batch_idx] @ vectors[start:end].T
            if end - start >= n_candidates:
                thresholds[batch_idx] = np.maximum(
                    thresholds[batch_idx],
                    np.partition(cosines, -n_candidates)[:, -n_candidates]
                    - _ROUNDING_TOLERANCE,
                )
            row, column = np.nonzero(cosines >= thresholds[batch_idx, None])
            pairs.append(np.stack([batch_idx[row], start + column]))
    return np.concatenate(pairs, axis=1)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> dict[str, np.ndarray]:
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[run_offsets(query_ids[order], vec_ids[order])[:-1]]
    order = order[query_ids[order] != vec_ids[order]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[_places(query_ids[order]) < k]
    return {
        "query_id": query_ids[order],
        "vec_id": vec_ids[order],
        "score": scores[order],
    }


def _places(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal rows."""
    offsets = run_offsets(*columns)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
