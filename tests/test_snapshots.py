"""Tests for the outlier snapshot: statistics from value counts, incremental refresh and source tracking."""

import re

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import outliers as fences
from sensorlake.operators.outliers import HIGH, OutlierConfig
from sensorlake.plans.incremental import load_delivery
from sensorlake.plans.merges import merge_readings
from sensorlake.plans.model_tables import copy_model
from sensorlake.plans.normalize import normalize, read_model
from sensorlake.plans.snapshots import OUTLIERS, VALUE_COUNTS, OutlierSnapshot
from sensorlake.queries.merges import run_incremental_load
from sensorlake.queries.outliers import (
    outlier_frequency,
    outliers,
    refresh_outlier_snapshot,
)
from tests.builders import (
    PLACES,
    time_at,
    hourly_readings,
    model,
    with_ids,
    make_raw_df,
    raw_row,
    reading,
    readings,
    table,
    write_dataset,
)
from tests.comparison import assert_rows, collect_rows
from tests.measuring import corrupt_files_except

OUTLIER_TEST = OutlierConfig(2024)


def export(day, values):
    times = (f"{day} {hour}:00:00 AM" for hour in range(1, 12))
    return [
        raw_row(fechaobservacion=time, valorobservado=float(value))
        for time, value in zip(times, values)
    ]


def assert_matches_full_rebuild(warehouse):
    tables = read_model(warehouse)
    assert_rows(
        warehouse.read(OUTLIERS),
        collect_rows(fences.classify_outliers(tables, OUTLIER_TEST)),
    )
    assert_rows(
        warehouse.read(VALUE_COUNTS),
        collect_rows(fences.value_counts(tables["observaciones"], OUTLIER_TEST.year)),
    )


def test_stats_from_merged_counts_match_stats_from_readings(spark, any_scale):
    high_cardinality = [(i * 37 % 211) / 10 for i in range(700)]
    low_variance = [1e4 + i % 3 / 100 for i in range(40)]
    series = {
        "A": high_cardinality,
        "B": low_variance,
        "C": [7],
        "D": [0.1] * 9,
        "E": [1, 2, 3, 10],
        "F": [20] * 99 + [-99.9],
    }
    df = readings(
        spark,
        [
            row
            for station, values in series.items()
            for row in hourly_readings(values, station=station)
        ],
    )
    partial_counts = (
        fences.value_counts(df.filter(F.col("id") % 2 == parity), 2024)
        for parity in (0, 1)
    )
    stats_df = fences.month_stats_from_counts(
        fences.merge_value_counts(*partial_counts)
    )
    assert_rows(stats_df, collect_rows(fences.station_month_stats(df, 2024)))
    assert_rows(
        stats_df.filter("estacion_id = 'E'").select("promedio", "q1", "q3"),
        [(4, 1.75, 4.75)],
    )


def test_full_build_scans_readings_twice(spark, sample_dir, measure):
    with measure() as metrics:
        outliers(spark, sample_dir).collect()
    assert len(metrics.scans("observaciones.parquet")) == 2


def test_refresh_scans_only_affected_calendar_month_once(spark, warehouse, measure):
    days = ["3/1/2024", "4/1/2024", "5/1/2024", "3/1/2025"]
    history = [row for day in days for row in export(day, [5, 5, 5, 5, 9])]
    tables = normalize(
        make_raw_df(spark, *history), table(spark, "correcciones", []), warehouse
    )
    snapshot = OutlierSnapshot(warehouse, OUTLIER_TEST)
    assert snapshot.catch_up(tables).count() == 4
    corrupt_files_except(
        warehouse.path("observaciones"), "mes=2024-03-01", "mes=2025-03-01"
    )
    corrupt_files_except(warehouse.path(VALUE_COUNTS), "mes=3")

    merge_readings(
        make_raw_df(spark, *export("3/2/2024", [9, 9, 9, 90])),
        tables,
        warehouse,
        "marzo",
    )
    with measure() as metrics:
        refreshed_df = snapshot.catch_up(tables)
    assert_rows(
        refreshed_df.select(F.month("fecha"), "valor"), [(3, 90), (4, 9), (5, 9)]
    )
    (scan,) = metrics.scans("observaciones/write=v1")
    assert re.search(r"PartitionFilters: \[[^\]]*month\(mes#\d+\) = 3", scan)


def test_late_reading_refresh_prunes_stored_model_partitions(spark, warehouse, measure):
    copy_model(
        model(
            spark,
            [
                *hourly_readings([5, 5, 5, 5]),
                reading(time_at(40), 5),
                reading(time_at(1), 9),
            ],
        ),
        warehouse,
    )
    with measure() as metrics:
        assert_rows(
            refresh_outlier_snapshot(spark, warehouse.folder).select(
                "valor", "tipo_despues"
            ),
            [(9, HIGH)],
        )
    assert re.search(
        r"PartitionFilters: \[[^\]]*month\(mes#\d+\) = 3",
        metrics.scans("observaciones/write=v1")[-1],
    )


def test_load_after_failed_publish_does_not_double_count(
    spark, warehouse, stop_before_publishing
):
    copy_model(model(spark, hourly_readings([5, 5, 5, 5, 9])), warehouse)
    with stop_before_publishing(OUTLIERS, 2):
        load_delivery(
            make_raw_df(spark, *export("3/2/2024", [9, 9, 9, 90])),
            warehouse,
            OUTLIER_TEST,
            "primera",
        )
    second_batch_df = make_raw_df(
        spark, *export("4/2/2024", [1, 1, 1, 1, 7]), *export("4/2/2023", [1, 8])
    )
    load_delivery(second_batch_df, warehouse, OUTLIER_TEST, "segunda")
    assert_matches_full_rebuild(warehouse)
    assert_rows(warehouse.read(OUTLIERS).select("valor"), [(90,), (7,), (8,)])


def test_station_rename_updates_snapshot_without_scanning_readings(
    spark, warehouse, measure
):
    copy_model(model(spark, hourly_readings([5, 5, 5, 5, 9])), warehouse)
    outliers(spark, warehouse.folder, f"{warehouse.folder}/")
    warehouse.table("estaciones").replace(
        warehouse.read("estaciones").withColumn("nombre", F.lower("nombre"))
    )
    with measure() as metrics:
        refreshed_df = OutlierSnapshot(warehouse, OUTLIER_TEST).catch_up(
            read_model(warehouse)
        )
    assert refreshed_df.first().estacion_nombre == "alfa" and not metrics.scans(
        "observaciones/"
    )
    assert_matches_full_rebuild(warehouse)


def test_snapshot_is_rebuilt_when_source_changes(spark, warehouse, tmp_path):
    def write_source(name, max_value):
        return write_dataset(
            tmp_path / name,
            {
                **PLACES,
                "observaciones": with_ids(hourly_readings([5, 5, 5, 5, max_value])),
            },
        )

    for expected_version, (name, max_value) in enumerate(
        [("first", 9), ("second", 8), ("second", 7)], 1
    ):
        source_dir = write_source(name, max_value)
        for _ in range(2):
            assert_rows(
                outlier_frequency(spark, source_dir, warehouse.folder),
                [(HIGH, max_value, 1)],
            )
            assert warehouse.table(OUTLIERS).version().number == expected_version


def test_loaded_model_snapshot_is_reused_and_never_overwritten(
    spark, warehouse, tmp_path, sample_dir
):
    tables = {
        "observaciones": with_ids(hourly_readings([5, 5, 5, 5])),
        "datos_provisionales": export("3/2/2024", [9]),
    }
    source_dir = write_dataset(tmp_path / "origin", {**PLACES, **tables})
    run_incremental_load(spark, source_dir, warehouse.folder)
    for input_dir in (source_dir, warehouse.folder):
        assert_rows(
            outlier_frequency(spark, input_dir, warehouse.folder), [(HIGH, 9, 1)]
        )
    with pytest.raises(ValueError, match="another input"):
        outlier_frequency(spark, sample_dir, warehouse.folder)
    assert warehouse.table(OUTLIERS).version().number == 2
