"""Check that merging batches into stored tables is idempotent and recovers from failures without data loss."""

import pytest

from sensorlake.operators.arrivals import prune_to_incoming_days
from sensorlake.operators.integrity import IntegrityError
from sensorlake.operators.outliers import HIGH, OutlierConfig, classify_outliers
from sensorlake.plans import merges
from sensorlake.plans.incremental import load_delivery
from sensorlake.plans.model_catalog import attach
from sensorlake.plans.model_tables import copy_model
from sensorlake.plans.normalize import normalize, read_model
from sensorlake.plans.snapshots import OUTLIERS, OutlierSnapshot
from sensorlake.queries.outliers import outlier_frequency, outliers
from sensorlake.queries.places import publish_model_catalog
from sensorlake.schemas import COLUMN_COMMENTS, TABLE_COMMENTS
from sensorlake.sources.dataset import Dataset
from tests.builders import (
    PLACES,
    time_at,
    hourly_readings,
    model,
    make_raw_df,
    raw_row,
    reading,
    readings,
    table,
)
from tests.comparison import assert_rows, collect_rows


def test_merge_readings_is_atomic_and_idempotent(
    spark, warehouse, stop_before_publishing
):
    tables = model(spark, [reading(time_at(), 20), reading(time_at(), 20)])
    warehouse.start_from({"observaciones": tables["observaciones"]})
    new_row = raw_row(valorobservado=21.0)
    invalid_rows = [
        raw_row(codigoestacion="?"),
        raw_row(codigosensor="?"),
        raw_row(codigoestacion=None),
    ]
    batch_df = make_raw_df(spark, raw_row(), new_row, new_row, *invalid_rows)

    with stop_before_publishing("observaciones", 2):
        merges.merge_readings(batch_df, tables, warehouse, "marzo")
    assert warehouse.read("observaciones").count() == 2
    for _ in range(2):
        merged_df = merges.merge_readings(batch_df, tables, warehouse, "marzo")
        assert_rows(merged_df.select("id", "valor"), [(1, 20), (2, 20), (3, 21)])
        reasons = [("estacion_desconocida",), ("sensor_desconocido",), ("con_nulos",)]
        assert_rows(warehouse.read("cuarentena/marzo").select("motivo"), reasons)


def test_merge_places_continues_existing_id_sequence(spark, warehouse):
    warehouse.start_from({name: model(spark)[name] for name in merges.PLACE_TABLES})
    batch_df = make_raw_df(
        spark,
        raw_row(municipio=" villa", zonahidrografica="COSTA"),
        *[raw_row(municipio="Aldea", departamento=" este ", zonahidrografica="llano")]
        * 2,
        raw_row(municipio="ALDEA", departamento="ESTE", zonahidrografica="COSTA"),
        raw_row(municipio="X", departamento="OESTE"),
    )
    for _ in range(2):
        merged_tables = merges.merge_places(batch_df, warehouse)
        assert_rows(
            merged_tables["departamentos"], [*PLACES["departamentos"], (3, "ESTE")]
        )
        assert_rows(merged_tables["zonas"], [*PLACES["zonas"], (3, "LLANO")])
        assert_rows(
            merged_tables["municipios"], [*PLACES["municipios"], (3, "ALDEA", 3, 3)]
        )


def test_upsert_stations_uses_latest_valid_record(spark, warehouse):
    places = model(spark)
    empty_rules_df = table(spark, "correcciones", [])
    warehouse.start_from({"estaciones": places["estaciones"]})
    batch_df = make_raw_df(
        spark,
        raw_row(nombreestacion="VIEJA"),
        raw_row(nombreestacion="NUEVA", fechaobservacion="03/02/2024 01:00:00 AM"),
        raw_row(
            nombreestacion="PERDIDA",
            fechaobservacion="03/03/2024 01:00:00 AM",
            latitud=500.0,
        ),
        raw_row(codigoestacion="D"),
        raw_row(codigoestacion="E", municipio="NINGUNO"),
    )
    for actions in (("updated", "inserted"), ("unchanged", "unchanged")):
        result_df = merges.upsert_stations(batch_df, empty_rules_df, places, warehouse)
        upserted_rows = [("A", "NUEVA", actions[0]), ("D", "ALFA", actions[1])]
        unchanged_rows = [("B", "BETA", "unchanged"), ("C", "GAMMA", "unchanged")]
        assert_rows(
            result_df.select("id", "nombre", "accion"), upserted_rows + unchanged_rows
        )
        assert_rows(
            warehouse.read("estaciones"), collect_rows(result_df.drop("accion"))
        )
    assert_rows(warehouse.read(merges.SHARED_POSITIONS).select("id"), [("A",), ("D",)])
    assert_rows(warehouse.read(merges.UNUSABLE_CODES), [("E",)])


def test_daily_summaries_count_each_reading_once(
    spark, warehouse, stop_before_publishing
):
    stored_df = readings(spark, [reading(time_at(), 20), reading(time_at(40), 5)])
    first_batch_df = make_raw_df(
        spark, raw_row(), raw_row(valorobservado=22.0), raw_row(valorobservado=127.0)
    )
    second_batch_df = make_raw_df(
        spark, raw_row(valorobservado=22.0), raw_row(valorobservado=30.0)
    )
    april_summary = ("A", time_at(40).date(), 1, 5, 5, 5, 0)

    with stop_before_publishing(merges.DAILY_SUMMARIES, 2):
        merges.merge_daily_summaries(stored_df, first_batch_df, warehouse)
    for _ in range(2):
        merged_df = merges.merge_daily_summaries(stored_df, first_batch_df, warehouse)
        assert_rows(
            merged_df, [("A", time_at().date(), 2, 21, 20, 22, 1), april_summary]
        )
    warehouse.table(merges.SUMMARISED_READINGS).compact()
    merged_df = merges.merge_daily_summaries(stored_df, second_batch_df, warehouse)
    assert_rows(merged_df, [("A", time_at().date(), 3, 24, 20, 30, 2), april_summary])
    assert all(
        "write=v1-" in path for path in merged_df.inputFiles() if "mes=2024-04" in path
    )


def test_snapshot_refresh_matches_rebuild_and_skips_unaffected_partitions(
    spark, warehouse
):
    config = OutlierConfig(2024)
    values = [5, 5, 5, 5, 9]
    initial_rows = (
        hourly_readings(values)
        + hourly_readings(values, station="B")
        + hourly_readings(values, time_at(40))
    )
    full_model = model(spark, initial_rows + hourly_readings([9, 9, 9, 90], time_at(1)))
    batch_df = full_model["observaciones"].filter(f"id > {len(initial_rows)}")
    snapshot = OutlierSnapshot(warehouse, config)
    snapshot.build(model(spark, initial_rows))

    changes_df = snapshot.refresh(full_model, batch_df)
    assert_rows(
        changes_df.select("observacion_id", "tipo_antes", "tipo_despues"),
        [(5, HIGH, None), (19, None, HIGH)],
    )
    assert snapshot.refresh(full_model, batch_df).isEmpty()
    refreshed_df = warehouse.read(OUTLIERS)
    assert_rows(refreshed_df, collect_rows(classify_outliers(full_model, config)))
    assert all(
        "write=v1-" in path for path in refreshed_df.inputFiles() if "mes=4" in path
    )
    assert_rows(
        outlier_frequency(spark, "no such folder", warehouse.folder),
        [(HIGH, 9, 2), (HIGH, 90, 1)],
    )


def test_prunes_stored_rows_to_incoming_days_without_shuffle(
    spark, warehouse, any_scale
):
    copy_model(
        {"observaciones": readings(spark, hourly_readings(range(24 * 70)))}, warehouse
    )
    batch_df = readings(
        spark, [reading(time_at(3), 1), reading(time_at(40, hours=9), 1)]
    )
    pruned_df = prune_to_incoming_days(warehouse.read("observaciones"), batch_df)
    assert (
        "Exchange hash" not in pruned_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(
        pruned_df.select("fecha"),
        [(time_at(day, hours=hour),) for day in (3, 40) for hour in range(24)],
    )


def test_copy_and_merge_reject_duplicate_primary_keys(spark, warehouse, monkeypatch):
    tables = model(spark, hourly_readings([1, 2]))
    with pytest.raises(IntegrityError, match="primary_key"):
        copy_model(
            {
                "observaciones": tables["observaciones"].union(
                    tables["observaciones"].filter("id = 2")
                )
            },
            warehouse,
        )
    copy_model(tables, warehouse)
    monkeypatch.setattr(merges, "last_reading_id", lambda table: 1)
    with pytest.raises(IntegrityError, match="primary_key"):
        merges.merge_readings(make_raw_df(spark, raw_row()), tables, warehouse, "marzo")
    assert warehouse.read("observaciones").count() == 2


def test_load_delivery_updates_snapshot_and_catalog_on_retry(
    spark, warehouse, stop_before_publishing
):
    def make_raw_rows(month, day, values):
        timestamps = (f"{month}/{day}/2024 {hour}:00:00 AM" for hour in range(1, 10))
        return [
            raw_row(fechaobservacion=ts, valorobservado=float(value))
            for ts, value in zip(timestamps, values)
        ]

    config = OutlierConfig(2024)
    initial_rows = make_raw_rows(3, 1, [5, 5, 5, 5, 9]) + make_raw_rows(
        4, 1, [5, 5, 5, 5, 8]
    )
    normalize(
        make_raw_df(spark, *initial_rows), table(spark, "correcciones", []), warehouse
    )
    outliers(spark, warehouse.folder, warehouse.folder)
    assert (
        publish_model_catalog(spark, warehouse.folder, warehouse.folder)
        .first()
        .lecturas
        == 10
    )
    reader_session = spark.newSession()
    attach(reader_session, warehouse.folder)

    batch_df = make_raw_df(spark, *make_raw_rows(3, 2, [9, 9, 9, 90]), *initial_rows)
    with stop_before_publishing(OUTLIERS, 2):
        load_delivery(batch_df, warehouse, config, "marzo")
    for _ in range(2):
        _, refreshed_df = load_delivery(batch_df, warehouse, config, "marzo")
        assert_rows(
            refreshed_df,
            collect_rows(classify_outliers(read_model(warehouse), config).drop("mes")),
        )
        assert [
            warehouse.table(name).version().number
            for name in ("observaciones", OUTLIERS)
        ] == [2, 2]
    assert all(
        "write=v1-" in path for path in refreshed_df.inputFiles() if "mes=4" in path
    )
    assert_rows(reader_session.sql("SELECT valor FROM outlier_snapshot"), [(8,), (90,)])
    assert reader_session.table("v_ubicacion_observacion").count() == 14


def test_attach_restores_catalog_from_published_folder(spark, sample_dir, warehouse):
    for _ in range(2):
        published_df = publish_model_catalog(spark, sample_dir, warehouse.folder)
    for entry in published_df.sparkSession.catalog.listTables():
        spark.sql(
            f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {entry.namespace[0]}.{entry.name}"
        )
    reader_session = spark.newSession()
    attach(reader_session, warehouse.folder)
    stations_df = Dataset(spark, sample_dir)["estaciones"]
    assert reader_session.table("v_ubicacion_estacion").count() == stations_df.count()
    assert (
        reader_session.catalog.getTable("estaciones").description
        == TABLE_COMMENTS["estaciones"]
    )
    columns = [
        (entry.name, entry.dataType, entry.description)
        for entry in reader_session.catalog.listColumns("estaciones")
    ]
    assert columns == [
        (name, dtype, COLUMN_COMMENTS[name]) for name, dtype in stations_df.dtypes
    ]
