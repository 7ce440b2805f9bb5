"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

For unit vectors, maximizing cosine similarity is equivalent to minimizing Euclidean distance. Buckets are
partitioned into cells. Each vector is routed to its bucket's cell in every table, and each query is routed once
to every cell it probes. Cells with many vectors or queries are split into tiles of bounded size, so a hot
bucket is searched in full but across many tasks. Cosine similarity requires equal dimensions, so each
dimension has its own tables and cells.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sensorlake.llm.arrays import slices
from sensorlake.llm.cosines import search_tile, unit_vectors
from sensorlake.llm.frames import (
    Materializer,
    add_computed_columns,
    bounded_sample,
    group_count,
    work_tables,
)
from sensorlake.llm.index_tuning import GroundTruthNeighbours, SearchIndex, IndexTuner
from sensorlake.llm.parcels import arrow_schema, to_list_array, pack
from sensorlake.operators.skew import lookup_join
from sensorlake.sources.scratch import materialize

_TILE_VALUES = 1 << 19
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


def fit_index(
    vectors: DataFrame,
    k: int,
    recall: float = 0.98,
    tables: int = 4,
    width: float = 3.0,
    bucket_rows: int = 64,
    max_probes: int = 1_024,
    sample_size: int = 256,
    seed: int = 0,
) -> SearchIndex:
    """Select the lowest-cost index for ``vectors`` (``vec_id``, ``embedding``) that reaches the target ``recall``.

    Recall is measured on ``sample_size`` vectors against their exact ``k`` nearest neighbours among all rows. Tuning
    tries slot widths from ``width`` up, in tables with about ``bucket_rows`` rows per bucket and in tables with half
    as many hashes. ``tables`` is a minimum: more are added while ``max_probes`` per table is insufficient or while they
    reduce cost. Tuning never falls back to exhaustive search. If no neighbours exist, the smallest index is returned.

    A pair is scored once per table in which it collides, so ``tables=1`` works best for unclustered vectors.
    """
    valid_vectors = _filter_valid_vectors(vectors, "vec_id")
    num_rows, num_values = valid_vectors.agg(
        F.count("*"), F.coalesce(F.sum(F.size("embedding")), F.lit(0))
    ).first()
    index = SearchIndex(tables, 1, 1, num_values, width, seed)
    with work_tables(vectors.sparkSession) as store:
        sample = store(
            bounded_sample(
                valid_vectors, sample_size, seed, "vec_id", "embedding"
            ).toDF("query_id", "embedding")
        )
        exact_results = store(_search(vectors, sample, index.exhaustive(), k, store))
        neighbour_vectors = valid_vectors.join(F.broadcast(exact_results), "vec_id")
        pairs = neighbour_vectors.join(
            F.broadcast(sample.toDF("query_id", "query")), "query_id"
        )
        pairs_table = pairs.orderBy("query_id", "rank").limit(sample_size * k).toArrow()
    if not len(pairs_table):
        return index
    queries, neighbours = (
        [normalized for _, normalized in _group_by_dimension(pairs_table[side])]
        for side in ("query", "embedding")
    )
    ground_truth = [
        GroundTruthNeighbours(
            *np.unique(query_matrix, axis=0, return_inverse=True), neighbour_matrix
        )
        for query_matrix, neighbour_matrix in zip(queries, neighbours)
    ]
    return IndexTuner(ground_truth, num_rows, recall, max_probes).cheapest(
        index, num_rows / bucket_rows
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    index: SearchIndex,
    k: int,
    tile_values: int = _TILE_VALUES,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each of ``queries`` (``query_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity in double precision.
    Ties are broken by the smaller id, and duplicate ids keep only their best score. A query with fewer than ``k``
    results falls back to exhaustive search over vectors of the same dimension. Rows are ignored if their id is null, or
    their vector is null, all zeros, or has a null or non-finite component. Empty input returns an empty result. A task
    holds about ``tile_values`` vector components on each side.
    """
    with work_tables(vectors.sparkSession) as store:
        results = store(_search(vectors, queries, index, k, store, tile_values))
        complete_ids = results.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = store(
            _filter_valid_vectors(queries, "query_id").join(
                complete_ids, "query_id", "left_anti"
            )
        )
        if not incomplete_queries.isEmpty():
            fallback_results = _search(
                vectors, incomplete_queries, index.exhaustive(), k, store, tile_values
            )
            results = results.join(complete_ids, "query_id", "left_semi").unionByName(
                fallback_results
            )
        return materialize(results)


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col(id_col).isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(F.col(id_col).cast("long"), "embedding")


def _group_by_dimension(
    embeddings: pa.ListArray | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for rows in (
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    ):
        yield rows, unit_vectors(
            pc.list_flatten(embeddings.take(rows)).to_numpy().reshape(len(rows), -1)
        )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    index: SearchIndex,
    k: int,
    store: Materializer,
    tile_values: int = _TILE_VALUES,
) -> DataFrame:
    num_cells = group_count(
        vectors.sparkSession, index.values * index.tables, tile_values / 2
    )
    members = _members(
        _filter_valid_vectors(vectors, "vec_id"), index, num_cells
    ).withColumn("length", F.size("embedding"))
    probes = _route_queries(
        _filter_valid_vectors(queries, "query_id"), index, num_cells
    ).withColumn("length", F.size("embedding"))

    cell_key = ["length", "cell"]
    loads = members.select(
        *cell_key, F.col("length").alias("held"), F.lit(0).alias("asked")
    ).union(probes.select(*cell_key, F.lit(0), F.col("length") + F.size("buckets")))
    partition_counts = [
        F.ceil(F.sum(load_col) / tile_values).alias(load_col)
        for load_col in ("held", "asked")
    ]
    tile_grids = store(
        loads.groupBy(*cell_key)
        .agg(*partition_counts)
        .filter((F.col("held") > 0) & (F.col("asked") > 0))
    )

    def group_by_tile(
        df: DataFrame, salt_col: str, replica_col: str, id_col: str
    ) -> GroupedData:
        salted = lookup_join(df, tile_grids, cell_key).withColumn(
            salt_col, F.pmod(F.xxhash64(id_col, "embedding"), salt_col)
        )
        return salted.withColumn(replica_col, _explode_range(replica_col)).groupBy(
            *cell_key, "held", "asked"
        )

    schema = arrow_schema(_SCORES_SCHEMA)

    def score_tile(
        tile_key: tuple, tile_vectors: pa.Table, tile_queries: pa.Table
    ) -> pa.Table:
        return pa.table(
            search_tile(tile_vectors, tile_queries, tile_key[0].as_py(), k), schema
        )

    cogrouped = group_by_tile(members, "held", "asked", "vec_id").cogroup(
        group_by_tile(probes, "asked", "held", "query_id")
    )
    scores = cogrouped.applyInArrow(score_tile, _SCORES_SCHEMA)
    best_scores = scores.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _members(vectors: DataFrame, index: SearchIndex, num_cells: int) -> DataFrame:
    """Return one row per vector and hash table, with the vector's ``bucket`` and that bucket's ``cell``."""

    def compute_buckets(embeddings: pa.ListArray) -> dict[str, pa.Array]:
        buckets = np.zeros((len(embeddings), index.tables), np.int64)
        for rows, normalized in _group_by_dimension(embeddings):
            buckets[rows] = index.hash_tables(normalized.shape[1]).buckets(normalized)
        return {
            "buckets": to_list_array(
                np.arange(len(buckets) + 1) * buckets.shape[1], buckets.ravel()
            )
        }

    bucketed = add_computed_columns(
        vectors, "embedding", compute_buckets, "buckets array<long>"
    )
    exploded = bucketed.select(
        "vec_id", "embedding", F.explode_outer("buckets").alias("bucket")
    )
    return exploded.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))


def _route_queries(queries: DataFrame, index: SearchIndex, num_cells: int) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``buckets`` to probe in that cell."""
    output_ddl = (
        "query_id long, embedding array<double>, cell long, buckets array<long>"
    )
    schema = arrow_schema(output_ddl)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slices(len(batch), 256 // index.tables + 1)
        ):
            for rows, normalized in _group_by_dimension(chunk["embedding"]):
                buckets = index.hash_tables(normalized.shape[1]).probes(
                    normalized, index.probes
                )
                routing_keys = buckets % num_cells + num_cells * rows[:, None, None]
                parcels = pack("visit", routing_keys.ravel(), buckets=buckets.ravel())
                query_rows, cells = np.divmod(parcels["visit"].to_numpy(), num_cells)
                yield pa.record_batch(
                    [*chunk.take(query_rows).columns, cells, parcels["buckets"]], schema
                )

    return queries.mapInArrow(route_batches, output_ddl)
