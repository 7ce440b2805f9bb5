"""Tests that full sorts and aggregations scale their task count with the input, even with few shuffle partitions set."""

import pytest

from sensorlake.operators import audits, fault_scores, quality_control
from sensorlake.operators.skew import MAX_ROWS_PER_KEY_CONF, ROWS_PER_TASK_CONF
from sensorlake.plans import collections, migrate
from tests import builders, generated

ROWS, TASK = 16_000, 1_000


@pytest.fixture
def readings(spark, configure):
    configure(
        {
            ROWS_PER_TASK_CONF: str(TASK),
            MAX_ROWS_PER_KEY_CONF: "4000",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    return generated.generate_readings(spark, 160, ROWS // 160)


def test_quality_control_limits_rows_per_task(readings, warehouse, measure):
    with measure() as metrics:
        flagged_df = warehouse.table("flagged").replace(
            quality_control.flag_readings(readings)
        )
        daily_stats = quality_control.daily_quality_stats(flagged_df).collect()
    assert (
        sum(day.atascadas + day.atipicas + day.validas for day in daily_stats) == ROWS
    )
    assert metrics.most_rows_dealt < 3 * TASK


def test_fault_features_limit_rows_per_task(spark, readings, measure):
    tables = {
        "observaciones": readings,
        "estaciones": generated.generate_stations(spark, 160),
    }
    with measure() as metrics:
        assert fault_scores.build_hourly_features(tables).count() == ROWS
    assert metrics.most_rows_dealt < 3 * TASK


def test_duplicate_audit_limits_rows_per_task(spark, readings, measure):
    values_df = readings.selectExpr(f"double(id % {ROWS - 10}) AS valorobservado")
    raw_df = values_df.crossJoin(
        builders.make_raw_df(spark, builders.raw_row()).drop("valorobservado")
    )
    with measure() as metrics:
        groups = audits.find_duplicate_groups(raw_df).collect()
    assert [(group.valorobservado, group.total) for group in groups] == [
        (value, 2) for value in range(10)
    ]
    assert metrics.most_rows_dealt < 3 * TASK


def test_accepted_id_indexing_limits_rows_per_task(spark, readings, warehouse, measure):
    rows = [
        (i, "observaciones", builders.reading_document(i % (ROWS - 10)))
        for i in range(ROWS)
    ]
    with measure() as metrics:
        validation_df = migrate.enforce_rules(
            builders.table(spark, "documentos_entrantes", rows), warehouse
        )
    assert validation_df.filter("resultado = 'duplicate_id'").count() == 10
    assert metrics.most_rows_dealt < 3 * TASK


def test_time_series_write_and_duplicate_check_limit_rows_per_task(
    spark, readings, warehouse, measure
):
    series_df = readings.selectExpr(
        "format_string('%024x', id) AS _id", *readings.columns[1:]
    )
    incoming_rows = [
        (i, "observaciones", builders.reading_document(i)) for i in (7, ROWS)
    ]
    with measure() as metrics:
        collections.ReadingCollection(warehouse).replace(series_df)
        tables = collections.insert_documents(
            builders.table(spark, "documentos_entrantes", incoming_rows), warehouse
        )
    assert tables["observaciones"].count() == ROWS + 1
    assert metrics.most_rows_dealt < 3 * TASK
