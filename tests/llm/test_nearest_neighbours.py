"""Test LSH probe sequences against exhaustive enumeration, and nearest neighbours against brute-force search."""

import math
import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.cosines import unit_vectors
from sensorlake.llm.index_tuning import GroundTruthNeighbours, SearchIndex, IndexTuner
from sensorlake.llm.nearest_neighbours import fit_index, nearest_neighbours
from sensorlake.llm.p_stable import HashTables
from tests.comparison import assert_rows, collect_rows


def table(spark, rows):
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(3)
    return vectors.withColumns(dict.fromkeys(("cell", "score", "rank"), F.lit("mine")))


def as_queries(vectors, every=1):
    return vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )


def brute_force_neighbours(rows, k, every=1):
    ids, vectors = (np.array(column) for column in zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = []
    for query_id, vector, norm in zip(ids.tolist(), vectors, norms):
        scores = (vectors * vector).sum(axis=1) / (norms * norm)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][
            : k * (query_id % every == 0)
        ]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def count_bucket_collisions(index, queries, vectors):
    """Count the hash tables in which each query probes each vector's bucket, i.e. how often the pair is scored."""
    tables = index.hash_tables(vectors.shape[1])
    buckets = tables.buckets(vectors)
    return np.stack(
        [
            np.isin(buckets, probed).sum(axis=1)
            for probed in tables.probes(queries, index.probes)
        ]
    )


def test_probes_are_ordered_by_lowest_perturbation_cost():
    tables = HashTables.draw(8, range(1), 5, 1.0, seed=0)
    vector = np.random.default_rng(1).normal(size=(1, 8))
    position_in_bucket = (tables.directions[0] @ vector[0] + tables.shifts[0]) % 1
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        (perturbations < 0) * position_in_bucket**2
        + (perturbations > 0) * (1 - position_in_bucket) ** 2
    ).sum(axis=1)
    expected = (
        tables.buckets(vector)[0]
        + perturbations[np.argsort(costs)[:40]] @ tables.factors[0]
    )
    assert tables.probes(vector, 40)[0, 0].tolist() == expected.tolist()


@pytest.mark.parametrize("clusters", [0, 40])
def test_recall_reaches_90_percent_with_exact_scores(spark, clusters):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2_000, 32))
    if clusters:
        points += (
            4 * rng.normal(size=(clusters, 32))[rng.integers(clusters, size=2_000)]
        )
    rows = list(enumerate((points * rng.uniform(0.1, 9, (2_000, 1))).tolist()))
    vectors = table(spark, rows)
    index = fit_index(vectors, 5)
    neighbours = collect_rows(
        nearest_neighbours(vectors, as_queries(vectors, 20), index, 5)
    )
    actual = {(query_id, vec_id): score for query_id, _, vec_id, score in neighbours}
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(rows, 5, every=20)
    }
    assert index.hashes > 3 and (index.probes < 10 or not clusters)
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.9 * len(
        expected
    )
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected
    )


def test_scores_fewer_pairs_than_brute_force_on_sample_embeddings(spark):
    vectors = spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    )
    rows = sorted(map(tuple, vectors.select("vec_id", "embedding").collect()))
    index = fit_index(vectors, 5, tables=1)
    actual = collect_rows(
        nearest_neighbours(vectors, as_queries(vectors, 20), index, 5).select(
            "query_id", "vec_id"
        )
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows, 5, every=20)
    }
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)

    normalized = unit_vectors(np.array([embedding for _, embedding in rows]))
    scored_fraction = count_bucket_collisions(
        index, normalized[::20], normalized
    ).mean()
    assert scored_fraction < 1 and scored_fraction == pytest.approx(
        index.measured_share, abs=0.03
    )


@pytest.mark.parametrize(("clustering", "share"), [(0, 1.0), (4, 0.1)])
def test_index_with_few_tables_prunes_candidates_for_held_out_queries(
    clustering, share
):
    rng = np.random.default_rng(5)
    normalized = unit_vectors(
        rng.normal(size=(20_000, 64))
        + clustering * np.tile(rng.normal(size=(400, 64)), (50, 1))
    )
    top_k = np.argsort(-normalized[:300] @ normalized.T, axis=1)[:, 1:6]
    ground_truth = GroundTruthNeighbours(
        normalized[:256], np.repeat(np.arange(256), 5), normalized[top_k[:256].ravel()]
    )
    index = IndexTuner([ground_truth], len(normalized), 0.98, 1_024).cheapest(
        SearchIndex(1, 1, 1, normalized.size), len(normalized) / 64
    )
    collisions = count_bucket_collisions(index, normalized[256:300], normalized)
    assert index.tables <= 4 and collisions.mean() < share
    assert (np.take_along_axis(collisions, top_k[256:], axis=1) > 0).mean() >= 0.9


def test_searches_mixed_dimensions_and_adds_tables_when_probes_are_capped(spark):
    rng = np.random.default_rng(4)
    points_8d = rng.normal(size=(900, 8)).tolist()
    points_4d = rng.normal(size=(700, 4)).tolist()
    groups = [
        list(enumerate(points_8d)),
        list(enumerate(points_4d, 1_000)),
        [(5_000, [1.0]), (5_001, [-2.0])],
    ]
    vectors = table(spark, sum(groups, []))
    index = fit_index(vectors, 5, tables=2, max_probes=2)
    assert index.tables > 2 and index.probes <= 2 and index.hashes > 3

    actual = collect_rows(
        nearest_neighbours(vectors, as_queries(vectors, 20), index, 5).select(
            "query_id", "vec_id"
        )
    )
    for rows in groups:
        expected = {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force_neighbours(rows, 5, every=20)
        }
        assert len(expected.intersection(actual)) >= 0.9 * len(expected)
    assert len(actual) == 5 * (45 + 35) + 1


def test_tiles_skewed_bucket_and_falls_back_for_queries_with_too_few_candidates(
    spark, at_scale
):
    isolated_vectors = np.random.default_rng(3).normal(size=(30, 4)).tolist()
    valid_rows = list(enumerate([[1.0, 2.0, 0.0, 3.0]] * 60 + isolated_vectors))
    unusable_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [1.0, math.inf, 1.0, 1.0],
        [1.0, 2.0],
    ]
    vectors = table(
        spark,
        [
            *valid_rows,
            *valid_rows[::7],
            *enumerate(unusable_vectors, 100),
            (None, isolated_vectors[0]),
        ],
    )
    low_recall_index = SearchIndex(
        tables=2, hashes=40, probes=1, values=400, width=0.05
    )
    assert_rows(
        nearest_neighbours(
            vectors, as_queries(vectors), low_recall_index, 5, tile_values=80
        ),
        brute_force_neighbours(valid_rows, 5),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [1e200, 1e200])]]
)
def test_returns_all_other_vectors_when_fewer_than_k(spark, rows):
    vectors = table(spark, rows)
    actual = nearest_neighbours(
        vectors, as_queries(vectors, 3), fit_index(vectors, 5), 5
    )
    assert_rows(actual, [(0, 1, 2, math.sqrt(0.5)), (0, 2, 1, -1.0)] if rows else [])
