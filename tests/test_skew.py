"""Test that the skew-handling operators return exact results and distribute hot keys across tasks."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import ordered, quantiles, skew
from sensorlake.operators.components import connected_components
from sensorlake.operators.faults import sensor_agreement
from sensorlake.operators.migration import assign_ids_by_content
from sensorlake.session import is_broadcastable
from tests.builders import time_at, reading, readings
from tests.comparison import assert_rows, collect_rows

ROWS = 3_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 100)
    return spark.range(ROWS, numPartitions=8).select(
        "id", key.alias("key"), (F.col("id") * 7919 % 1009).alias("value")
    )


def max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_detects_only_the_hot_key(at_scale, lopsided):
    assert_rows(
        lopsided.filter(skew.hot_key_predicate(lopsided, ["key"]))
        .select("key")
        .distinct(),
        [(0,)],
    )
    assert_rows(skew.find_oversized_groups(lopsided, ["key"]), [(0,)])
    assert skew.hot_key_predicate(lopsided, ["id"]) is None
    assert skew.find_oversized_groups(lopsided, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_lookup_matches_unsalted_join(spark, at_scale, lopsided, how, first_key):
    lookup_df = spark.range(first_key, 50).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    assert_rows(
        skew.lookup_join(lopsided, lookup_df, ["key"], how),
        collect_rows(lopsided.join(lookup_df, "key", how)),
    )


def test_salted_lookup_distributes_identical_rows(spark, at_scale, lopsided):
    joined_df = skew.lookup_join(
        lopsided.select("key"), spark.range(100).toDF("key"), ["key"]
    )
    assert max_partition_rows(joined_df) < ROWS / 3


def test_salted_lookup_distributes_hot_key_from_single_partition(spark, at_scale):
    df = spark.range(ROWS, numPartitions=1).withColumn("key", F.col("id") * 0)
    assert (
        max_partition_rows(skew.lookup_join(df, spark.range(100).toDF("key"), ["key"]))
        < ROWS / 3
    )


def test_salts_thousands_of_hot_keys(spark, at_scale, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "20000",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
        }
    )
    df = spark.range(200_000, numPartitions=1).withColumn("key", F.col("id") % 2_000)
    assert [
        num_salts for _, num_salts in collect_rows(skew.salt_counts(df, ["key"]))
    ] == [40] * 2_000
    assert (
        skew.salted_join(
            df, spark.range(1_000, numPartitions=1).toDF("key"), ["key"]
        ).count()
        == 100_000
    )


def test_detects_skew_in_small_file_with_millions_of_rows(spark, tmp_path):
    spark.range(3_000_000).selectExpr("'A' AS key", "2D AS value").write.parquet(
        str(tmp_path / "flood")
    )
    df = spark.read.parquet(str(tmp_path / "flood"))
    assert is_broadcastable(df) and skew.hot_key_predicate(df, ["key"]) is not None
    assert_rows(skew.find_oversized_groups(df, ["key"]), [("A",)])
    assert_rows(
        quantiles.aggregate_with_quantiles(df, ["key"], "value", {"median": 0.5}),
        [("A", 2)],
    )


def test_sensor_agreement_pairs_burst_of_readings_across_slices(spark, at_scale):
    dense_rows = [
        reading(time_at(milliseconds=10 * step), step % 7, sensor="01")
        for step in range(900)
    ]
    sparse_rows = [
        reading(time_at(seconds=1), 10, sensor="02"),
        reading(time_at(seconds=8), 20, sensor="02"),
    ]
    differences = [(10 if step <= 450 else 20) - step % 7 for step in range(900)]
    expected = ("A", "01", "02", 900, -np.mean(differences), np.mean(differences), 20)
    assert_rows(sensor_agreement(readings(spark, dense_rows + sparse_rows)), [expected])


def test_assigns_sequential_ids_in_order_across_tasks(at_scale, lopsided):
    df = lopsided.withColumnRenamed("id", "tie")
    numbered_df = ordered.assign_sequential_ids(df, ["key", "value", "tie"], first=10)
    sorted_rows = sorted(collect_rows(df), key=lambda row: (row[1], row[2], row[0]))
    assert_rows(
        numbered_df, [(row_id, *row) for row_id, row in enumerate(sorted_rows, 10)]
    )
    assert len(numbered_df.inputFiles()) > 3


def test_lag_lead_and_running_aggregates_span_slices(any_scale, lopsided):
    series_by_key = {}
    for row_id, key, value in sorted(collect_rows(lopsided)):
        series_by_key.setdefault(key, []).append((row_id, value))
    expected_adjacent, expected_running = [], []
    for key, entries in series_by_key.items():
        values = [value for _, value in entries]
        for index, (row_id, value) in enumerate(entries):
            expected_adjacent.append(
                (row_id, key, value, [None, *values][index], [*values, None][index + 1])
            )
            expected_running.append(
                (
                    row_id,
                    key,
                    value,
                    max(values[: index + 1]),
                    sum(values[index:]),
                    min(values[index:]),
                )
            )
    assert_rows(
        ordered.with_adjacent(lopsided, ["key"], ["id"], F.col("value")),
        expected_adjacent,
    )
    aggregates = {
        "highest_so_far": ordered.RunningAggregate("max", F.col("value")),
        "sum_to_come": ordered.RunningAggregate("sum", F.col("value"), backwards=True),
        "lowest_to_come": ordered.RunningAggregate(
            "min", F.col("value"), backwards=True
        ),
    }
    assert_rows(
        ordered.with_running_aggregates(lopsided, ["key"], ["id"], **aggregates),
        expected_running,
    )


@pytest.mark.parametrize("min_readings", [1, 3])
def test_runs_are_merged_across_slices(spark, any_scale, min_readings):
    rng = random.Random(3)
    rows, expected, minute = [], [], 0
    for run_index, length in enumerate(
        [400, *(rng.randint(1, 6) for _ in range(150)), 300]
    ):
        # Each pair of consecutive runs shares a value, so only the time gap separates them.
        minute += 61 if run_index % 2 else 0
        value, start = run_index // 2 % 2, minute
        for step in range(length):
            minute += rng.choice([0, 60]) if step else 0
            rows.append(reading(time_at(minutes=minute), value))
        if length >= min_readings:
            expected.append(
                (
                    len(rows) - length + 1,
                    time_at(minutes=start),
                    time_at(minutes=minute),
                    length,
                )
            )
    runs_df = ordered.find_reading_runs(
        readings(spark, rows),
        ["estacion_id"],
        lambda sliced_df: sliced_df.withColumn("label", F.col("valor")),
        timedelta(hours=1),
        min_readings,
    )
    assert_rows(runs_df.select("primera_id", "desde", "hasta", "lecturas"), expected)


@pytest.mark.parametrize("limit", [50, 2_000])
def test_quantiles_of_oversized_groups_are_exact(spark, at_scale, configure, limit):
    configure({skew.MAX_ROWS_PER_KEY_CONF: str(limit)})
    rng = np.random.default_rng(5)
    groups = {
        "smooth": rng.normal(size=20_000),
        "tied": rng.integers(3, size=9_000).astype(float),
        "split": np.repeat([0.0, 100.0], [2_500, 7_500]),
        "few": np.array([1.0, 2.0, 3.0, 10.0]),
    }
    df = readings(
        spark,
        [
            reading(time_at(), value, name)
            for name, values in groups.items()
            for value in values
        ],
    )
    probabilities = {"lowest": 0.0, "q1": 0.25, "q3": 0.75, "highest": 1.0}
    result_df = quantiles.aggregate_with_quantiles(
        df, ["estacion_id"], "valor", probabilities, F.avg("valor")
    )
    levels = list(probabilities.values())
    assert_rows(
        result_df,
        [
            (name, values.mean(), *np.quantile(values, levels))
            for name, values in groups.items()
        ],
    )


def test_duplicate_rows_get_unique_ids_across_tasks(spark, at_scale):
    duplicates_df = spark.range(ROWS).select((F.col("id") * 0).alias("codigo"))
    documents_df = assign_ids_by_content(duplicates_df, "observaciones", ["codigo"])
    assert documents_df.count() == documents_df.select("_id").distinct().count() == ROWS
    assert max_partition_rows(documents_df) < ROWS / 3


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (5_000, 5_001), (5_001, 5_000), (9_000, 9_000)],
        "a long, b long",
    )
    members = {}
    for node, component in collect_rows(connected_components(edges_df)):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(301)),
        [*range(1_000, 1_200), 2_000],
        [5_000, 5_001],
    ]
