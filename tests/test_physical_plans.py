"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from sensorlake.operators.validation import FIELDS
from sensorlake.queries import (
    coverage,
    documents,
    faults,
    loading,
    outliers,
    places,
    series,
    spatial,
    stations,
)
from sensorlake.queries.storage import write_timeseries


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [coverage.hourly_coverage, outliers.station_month_stats, series.period_summary],
)
def test_scan_uses_date_filter_pushdown_and_column_pruning(
    spark, sample_dir, plan, query
):
    plan_text = plan(query(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fecha.*LessThan\(fecha", plan_text
    )
    assert "unidad_medida" not in plan_text


def test_latest_readings_apply_limit_before_shuffle(spark, sample_dir, plan):
    single_plan = plan(series.latest_readings(spark, sample_dir))
    assert (
        "TakeOrderedAndProject" in single_plan
        and "EqualTo(estacion_id" in single_plan
        and "Exchange" not in single_plan
    )
    grouped_plan = plan(series.latest_readings_named(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", grouped_plan
    )


@pytest.mark.parametrize(
    "query",
    [places.observation_locations, loading.apply_corrections, documents.coerce_dates],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, plan, query):
    assert "Exchange hashpartitioning" not in plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        places.observation_locations,
        places.location_rollup,
        places.clean_monthly_trend,
        documents.remap_fact_references,
        faults.sensor_agreement,
        series.rolling_day_stats,
        spatial.nearest_stations,
        spatial.temperature_grid,
        stations.match_unknown_municipalities,
    ],
)
def test_large_tables_use_only_equi_joins_and_no_python_udfs(
    spark, sample_dir, at_scale, plan, query
):
    plan_text = plan(query(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|Python|Pandas|Arrow", plan_text)
    # Only hot-key salts and slice boundaries are broadcast. Both are bounded by the number of tasks.
    assert all(
        re.search(r"\b(_key|_slice)#", join)
        for join in re.findall("BroadcastHashJoin.*", plan_text)
    )


def test_filters_do_not_duplicate_parsing_expressions(spark, sample_dir, plan):
    assert plan(documents.check_types(spark, sample_dir)).count("from_json(") == len(
        FIELDS
    )
    assert plan(stations.station_history(spark, sample_dir)).count("RLIKE") == 1


@pytest.mark.parametrize(
    "query", [spatial.neighbour_check, spatial.neighbour_correlation]
)
def test_series_are_not_exploded_before_comparison(
    spark, sample_dir, at_scale, plan, query
):
    assert not re.search(
        r"Broadcast|Cartesian|Generate \w+\(series", plan(query(spark, sample_dir))
    )


def test_zone_trend_filters_stations_before_aggregation(spark, sample_dir, plan):
    below_first_aggregate = plan(places.monthly_trend(spark, sample_dir)).rpartition(
        "HashAggregate"
    )[2]
    assert (
        "BroadcastHashJoin [estacion_id" in below_first_aggregate
        and "RÍO TALVÉ" in below_first_aggregate
    )


@pytest.mark.parametrize("query", [series.period_summary, series.daily_average])
def test_stored_series_queries_prune_month_partitions(
    spark, sample_dir, warehouse, plan, query
):
    write_timeseries(spark, sample_dir, warehouse.folder)
    assert re.search(
        r"PartitionFilters: \[[^\]]*mes#\d+ >= 2024-09-01",
        plan(query(spark, warehouse.folder)),
    )
