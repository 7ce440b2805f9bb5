"""Test that every query with reference SQL matches DuckDB's result for that SQL."""

import inspect

import pytest

from sensorlake.cli import get_commands
from sensorlake.queries import (
    audits,
    coverage,
    documents,
    merges,
    outliers,
    patterns,
    places,
    series,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows

WITH_SQL = {
    name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL"))
    for name, query in get_commands().items()
    if hasattr(inspect.getmodule(query), f"{name.upper()}_SQL")
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_migrated_readings_match_sql_and_have_unique_ids(spark, data_dir):
    migrated_df = documents.migrate_to_documents(spark, data_dir)
    assert_matches_sql(
        migrated_df.drop("_id"), documents.MIGRATED_READINGS_SQL, data_dir
    )
    assert (
        migrated_df.select("_id")
        .filter("_id RLIKE '^[0-9a-f]{24}$'")
        .distinct()
        .count()
        == migrated_df.count()
    )


def test_merged_readings_match_sql_and_continue_id_sequence(spark, data_dir):
    merged_df = merges.merge_new_readings(spark, data_dir)
    assert_matches_sql(merged_df.drop("id"), merges.MERGED_READINGS_SQL, data_dir)
    id_pairs = collect_rows(merged_df.select("id", "id_previo"))
    first_new_id = max((previous_id or 0 for _, previous_id in id_pairs), default=0) + 1
    new_ids = sorted(row_id for row_id, previous_id in id_pairs if previous_id is None)
    assert new_ids == list(range(first_new_id, first_new_id + len(new_ids)))


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (audits.duplicate_groups, lambda row: -row.total),
        (coverage.missing_days, lambda row: row.fecha_sin_observaciones),
        (coverage.hourly_coverage, lambda row: row.porcentaje_del_total),
        (outliers.outliers, lambda row: (row.z_score is not None, -(row.z_score or 0))),
        (outliers.outlier_frequency, lambda row: -row.total),
        (patterns.cyclic_patterns, lambda row: row[:3]),
        (places.monthly_trend, lambda row: row[:3]),
        (series.daily_average, lambda row: row[:2]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_are_sorted(spark, larger_sample_dir, query, key):
    sort_keys = [key(row) for row in query(spark, larger_sample_dir).collect()]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "wrong",
    [
        [(1, 0.5)],
        [(1, 0.5), (1, 0.500001)],
        [(1, 0.5), (2, 0.5)],
        [(1, 0.5), (1, None)],
    ],
)
def test_assert_rows_fails_on_mismatch(spark, wrong):
    result_df = spark.sql("VALUES (1, 0.5D), (1, 0.5D)")
    with pytest.raises(AssertionError):
        assert_rows(result_df, wrong)
