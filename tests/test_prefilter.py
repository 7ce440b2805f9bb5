"""Test that the pre-join Bloom filter has no false negatives, few false positives and a bounded size."""

from pyspark.sql import functions as F

from sensorlake.operators import prefilter
from sensorlake.operators.prefilter import certain_misses, possible_matches
from tests.comparison import assert_rows


def test_only_lookup_keys_are_shuffled(spark, measure, at_scale):
    with measure() as metrics:
        candidate_keys = {
            key
            for (key,) in possible_matches(
                spark.range(200_000), spark.range(2_000), ["id"]
            ).collect()
        }
    assert candidate_keys >= set(range(2_000)) and len(candidate_keys) < 2_010
    assert metrics.rows_shuffled <= 2_000


def test_saturated_filter_has_more_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(prefilter, "_SLOT_BITS", 8)
    for keys_per_slot, max_false_positive_rate in ((5, 0.015), (20, 0.34), (300, 1.0)):
        num_keys = keys_per_slot << 8
        candidates_df = possible_matches(
            spark.range(num_keys + 50_000), spark.range(num_keys), ["id"]
        )
        matches, false_positives = candidates_df.agg(
            F.count_if(F.col("id") < num_keys), F.count_if(F.col("id") >= num_keys)
        ).first()
        assert (
            matches == num_keys
            and 0 < false_positives <= max_false_positive_rate * 50_000
        )


def test_every_row_is_either_a_possible_match_or_a_certain_miss(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "_SLOT_BITS", 4)
    df = spark.range(3_000).select(F.nullif("id", F.lit(2_999)).alias("id"))
    candidates_df, misses_df = (
        filter_fn(df, spark.range(300), ["id"])
        for filter_fn in (possible_matches, certain_misses)
    )
    assert_rows(candidates_df.union(misses_df), [*zip(range(2_999)), (None,)])
    assert 1_000 < misses_df.count() < 2_700 and misses_df.filter("id < 300").isEmpty()
    assert certain_misses(df, spark.range(0), ["id"]).count() == 3_000


def test_supports_null_duplicate_composite_and_mixed_width_keys(spark):
    expected = [(1, "a", 0.5), (1, "a", 0.5), (None, "b", 1.5)]
    df = spark.createDataFrame(
        [*expected, (1, "b", 2.5), (2, None, 3.5)],
        "number long, name string, value double",
    )
    keys_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", None), ("c", 7)], "name string, number int"
    )
    assert_rows(possible_matches(df, keys_df, ["number", "name"]), expected)
    assert_rows(possible_matches(df, keys_df.limit(0), ["number", "name"]), [])
