"""Tests for time series partition pruning, bucketing and repair. All readings are synthetic."""

import hashlib
import math
import re

import pytest

from sensorlake.operators import series as plain
from sensorlake.plans import repair
from sensorlake.plans.collections import insert_documents
from sensorlake.plans.migrate import REFUSED, open_time_series
from sensorlake.queries import series
from sensorlake.queries.documents import REPAIR_TIMESERIES_SQL, repair_timeseries
from tests.builders import (
    PLACES,
    time_at,
    hourly_readings,
    make_measurements_df,
    with_ids,
    object_id,
    reading,
    reading_document,
    table,
    write_dataset,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.measuring import corrupt_files_except

MARCH = {"start": "2024-03-01", "end": "2024-04-01"}

# Station A has documents a1 and a2, B has b, and C has none. Document x matches no station.
STATION_DOCUMENTS = [
    ("a2", "ALFA", "m", 5.0, -75.0),
    ("a1", "ALFA BIS", "m", 5.0, -75.0),
    ("b", "BETA", "m", 5.1, -75.0),
    ("x", "EQUIS", "m", None, -75.0),
]
DOCUMENTS = [
    reading(time_at(), 20, "a2", "s2"),
    reading(time_at(), 20, "a1", "s1"),
    reading(time_at(), 20, "a1", "s2"),
    reading(time_at(1), math.nan, "b", "s1"),
    reading(time_at(2), None, "b", "s1"),
    reading(time_at(40), 22, "b", None),
    reading(time_at(70), 23, "x", "s1"),
    reading(time_at(70), 24, None, "s1"),
]
READINGS = [
    *[reading(time_at(), 20)] * 2,
    reading(time_at(1), math.nan, "B"),
    reading(time_at(40), 22, "B"),
    reading(time_at(40), 22, "B", "02"),
    reading(time_at(100), 25),
    reading(time_at(100), 26, "C"),
]


def network(base_dir, documents=DOCUMENTS, readings=READINGS, extra=()):
    measurements = [(object_id(row_id), *row) for row_id, *row in with_ids(documents)]
    tables = {
        "estaciones_doc": STATION_DOCUMENTS,
        "mediciones": [*measurements, *extra],
        "observaciones": with_ids(readings),
    }
    return write_dataset(base_dir / "network", PLACES | tables)


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def stored(spark, warehouse):
    """Store a year of readings in which a1 reports regularly, a2 rarely, b only at the start, and x never."""
    rows = [reading(time_at(day), day, "a1") for day in range(0, 365, 2)] + [
        reading(time_at(364), 0.5, "a1")
    ] * 2
    rows += [
        reading(time_at(day), day, "a2") for day in range(0, 365, 50)
    ] + hourly_readings([1, 2, 3], station="b")
    rows += [
        reading(None, 9, "b"),
        *(
            reading(time_at(day), 0, station)
            for day in (0, 364)
            for station in (None, *"pqrst")
        ),
    ]
    warehouse.table("estaciones").replace(
        table(spark, "estaciones_doc", STATION_DOCUMENTS)
    )
    open_time_series(warehouse).replace(make_measurements_df(spark, rows))
    return make_measurements_df(spark, rows)


def test_latest_readings_from_monthly_scan_match_full_scan(spark, warehouse, stored):
    for station in ("a1", "a2", "b", "x"):
        expected = collect_rows(plain.latest_readings(stored, station))
        assert_rows(
            series.latest_readings(spark, warehouse.folder, station),
            expected,
            ordered=True,
        )
    expected = collect_rows(
        plain.latest_readings_with_station_name(stored, warehouse.read("estaciones"))
    )
    assert_rows(series.latest_readings_named(spark, warehouse.folder), expected)


def test_active_station_lookup_reads_one_bucket_of_one_partition(
    spark, warehouse, stored
):
    warehouse.table("estaciones").replace(
        warehouse.read("estaciones").filter("_id = 'a1'")
    )
    corrupt_files_except(warehouse.path("mediciones"), "mes=2025-02-01")
    assert series.latest_readings_named(spark, warehouse.folder).count() == 5
    (bucket,) = spark.sql("SELECT pmod(hash('a1'), 4)").first()
    corrupt_files_except(warehouse.path("mediciones"), f"_{bucket:05d}.")
    latest_df = series.latest_readings(spark, warehouse.folder, "a1").select("valor")
    assert_rows(latest_df, [(0.5,), (0.5,), (364,), (362,), (360,)], ordered=True)


def test_bucketed_aggregation_avoids_shuffle_after_append(
    spark, warehouse, stored, measure
):
    store = open_time_series(warehouse)
    new_df = make_measurements_df(spark, hourly_readings([7, 8], station="b"))
    store.table.append(store.arrange(new_df))
    for query, reference in (
        (series.period_summary, plain.period_summary),
        (series.daily_average, plain.daily_average),
    ):
        for station, num_buckets in ((None, 4), ("b", 1)):
            result_df = query(spark, warehouse.folder, station=station, **MARCH)
            assert_rows(
                result_df,
                collect_rows(reference(stored.union(new_df), station=station, **MARCH)),
            )
            aggregate_subplan = get_final_plan(result_df).partition("HashAggregate")[2]
            assert (
                "Exchange" not in aggregate_subplan
                and f"Count: {num_buckets} out of 4" in aggregate_subplan
            )

    daily_df = series.daily_average(spark, warehouse.folder, **MARCH)
    with measure() as metrics:
        daily_df.collect()
    assert metrics.rows_read == store.read_period(**MARCH).count()


def test_skewed_bucket_is_split_across_tasks(spark, warehouse, configure, at_scale):
    hot_key_rows = [
        reading(time_at(seconds=second), second % 997 / 10, "busy")
        for second in range(20_000)
    ]
    measurements_df = make_measurements_df(
        spark, hot_key_rows + [reading(time_at(), 1, station) for station in "abcdefgh"]
    )
    open_time_series(warehouse).replace(measurements_df)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    summary_df = series.period_summary(spark, warehouse.folder, **MARCH)
    assert_rows(
        summary_df, collect_rows(plain.period_summary(measurements_df, **MARCH))
    )
    assert re.findall("Bucketed: true|Exchange hash", get_final_plan(summary_df)) == [
        "Bucketed: true",
        "Exchange hash",
    ]
    partition_ids_df = (
        open_time_series(warehouse)
        .read_period(series="busy", **MARCH)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() > 4

    warehouse.table("mediciones").compact()
    assert series.period_summary(
        spark, warehouse.folder, station="busy", **MARCH
    ).first().total_mediciones == len(hot_key_rows)


def test_repair_recovers_from_failure_and_is_idempotent(
    spark, warehouse, tmp_path, stop_before_publishing
):
    source_dir = network(tmp_path)
    with stop_before_publishing("warehouse/mediciones", 2):
        repair_timeseries(spark, source_dir, warehouse.folder)
    assert warehouse.read("mediciones").count() == len(DOCUMENTS)

    repaired_df = repair_timeseries(spark, source_dir, warehouse.folder)
    retained_rows = [
        (object_id(row_id), None, *DOCUMENTS[row_id - 1])
        for row_id in (1, 2, 4, 6, 7, 8)
    ]
    inserted_rows = [
        (None, 5, *reading(time_at(40), 22, "b", None)),
        (None, 6, *reading(time_at(100), 25, "a1", "s2")),
    ]
    assert_rows(repaired_df.drop("_id"), retained_rows + inserted_rows)
    assert all(
        "write=v1-" in path
        for path in repaired_df.inputFiles()
        if "mes=2024-05-01" in path
    )

    rerun_df = repair_timeseries(spark, source_dir, warehouse.folder)
    assert_rows(rerun_df.select("id_previo"), collect_rows(repaired_df.select("_id")))
    assert warehouse.table("mediciones").version().number == 2
    assert_rows(
        warehouse.read(repair.REMOVED),
        [(object_id(n), *DOCUMENTS[n - 1], None, 1) for n in (3, 5)],
    )
    assert_rows(warehouse.read(repair.INSERTED).select("observacion_id"), [(5,), (6,)])
    assert_rows(warehouse.read(repair.STATIONS_WITHOUT_DOCUMENT).select("id"), [("C",)])
    assert_rows(
        warehouse.read(repair.ORPHAN_READINGS).select("_id"),
        [(object_id(7),), (object_id(8),)],
    )


def test_generated_id_avoids_collisions_and_cannot_be_reused(
    spark, warehouse, tmp_path
):
    colliding_id = hashlib.sha256(b"reparacion:1:0").hexdigest()[:24]
    source_dir = network(
        tmp_path,
        [],
        [reading(time_at(100), 25)],
        extra=[(colliding_id, *reading(time_at(), 1, "x"))],
    )
    (inserted_row,) = (
        repair_timeseries(spark, source_dir, warehouse.folder)
        .filter("observacion_id = 1")
        .collect()
    )
    assert (
        re.fullmatch("[0-9a-f]{24}", inserted_row._id)
        and inserted_row._id != colliding_id
    )

    duplicate_rows = [
        (1, "observaciones", reading_document(_id={"$oid": inserted_row._id}))
    ]
    corrupt_files_except(warehouse.path("mediciones"), "mes=2024-06-01")
    insert_documents(table(spark, "documentos_entrantes", duplicate_rows), warehouse)
    assert warehouse.read(REFUSED).first().resultado == "duplicate_id"
    assert_rows(
        series.latest_readings(spark, warehouse.folder, "a1", 1),
        [(time_at(100), 25, "°C")],
    )


def test_repair_matches_sql_with_skewed_duplicate_readings(spark, tmp_path, at_scale):
    row_counts = {
        (0.0, "s1"): 150,
        (-0.0, "s2"): 200,
        (math.nan, "s3"): 90,
        (None, "s4"): 300,
    }
    documents = [
        reading(time_at(), value, "b", sensor)
        for (value, sensor), count in row_counts.items()
        for _ in range(count)
    ]
    source_dir = network(
        tmp_path,
        documents,
        [reading(time_at(), 0, "B")] * 170 + [reading(time_at(), math.nan, "B")] * 400,
    )
    assert_matches_sql(
        repair_timeseries(spark, source_dir), REPAIR_TIMESERIES_SQL, source_dir
    )
