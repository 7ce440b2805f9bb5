"""Tests for integrity rules, document migration and document validation."""

import json
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import migration, series
from sensorlake.operators.integrity import (
    Length,
    Range,
    find_orphan_keys,
    find_duplicate_keys,
    find_rule_violations,
)
from sensorlake.operators.validation import find_mistyped_fields, validate
from sensorlake.plans import migrate
from sensorlake.plans.collections import Collection, insert_documents, open_collection
from sensorlake.plans.ingest import QUARANTINE
from sensorlake.queries.series import latest_readings_named
from sensorlake.schemas import DIMENSIONS
from tests.builders import (
    time_at,
    hourly_readings,
    model,
    with_ids,
    object_id,
    reading,
    reading_document,
    readings,
    table,
)
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def exported(spark):
    return {name: migration.to_export_format(df) for name, df in model(spark).items()}


def test_range_rule_is_inclusive_and_rejects_nan(spark):
    readings_df = readings(
        spark, hourly_readings([-50, 100, None, -50.1, 100.1, math.nan])
    )
    violations_df = find_rule_violations(
        readings_df, [Range("valor", -50, 100)], "id", "double"
    ).select("clave", "regla", "valor")
    assert_rows(
        violations_df,
        [
            ("4", "too_low", -50.1),
            ("5", "too_high", 100.1),
            ("6", "not_a_number", math.nan),
        ],
    )


def test_length_rule_counts_characters(spark):
    zones_df = table(
        spark, "zonas", with_ids([("ÁÉ",), ("ABC",), ("🌡🌡🌡",), ("ABCD",), (None,)])
    )
    violations_df = find_rule_violations(zones_df, [Length("nombre", 3, 3)]).select(
        "valor", "regla"
    )
    assert_rows(violations_df, [("ÁÉ", "too_short"), ("ABCD", "too_long")])


def test_duplicate_and_orphan_checks_ignore_null_keys(spark):
    readings_df = readings(
        spark,
        [reading(time_at(), 1, station) for station in (None, None, "A", "a", "a")],
    )
    assert_rows(find_duplicate_keys(readings_df, ["estacion_id"]), [("a", 2)])
    assert_rows(
        find_orphan_keys(readings_df, "estacion_id", model(spark)["estaciones"]),
        [("estacion_id", "a", 2)],
    )


def test_document_ids_are_unique_across_collections_and_independent_of_other_rows(
    exported,
):
    dimensions = migration.identify_dimensions(exported)
    ids = [row._id for df in dimensions.values() for row in df.collect()]
    assert len(set(ids)) == len(ids)
    single_zone_df = migration.assign_document_ids(
        exported["zonas"].filter("codigo = 2"), "zonas"
    )
    assert (
        single_zone_df.collect() == dimensions["zonas"].filter("codigo = 2").collect()
    )


def test_remap_preserves_existing_reference_for_orphan_rows(exported):
    zones_df = migration.assign_document_ids(
        exported["zonas"].filter("codigo = 1"), "zonas"
    )
    towns_df = exported["municipios"]
    zone_id = zones_df.first()._id
    assert_rows(
        migration.remap_reference(towns_df, zones_df, "zona_id").select("zona_id"),
        [(zone_id,), (None,)],
    )
    prefilled_df = towns_df.withColumn("zona_id", F.lit("antes"))
    assert_rows(
        migration.remap_reference(prefilled_df, zones_df, "zona_id").select("zona_id"),
        [(zone_id,), ("antes",)],
    )


def test_remap_fails_on_duplicate_parent_codes(exported):
    zones_df = migration.assign_document_ids(exported["zonas"], "zonas")
    with pytest.raises(Exception, match="Several parents for zona_codigo"):
        migration.remap_reference(
            exported["municipios"], zones_df.union(zones_df), "zona_id"
        ).collect()


def test_migration_is_deterministic_and_drops_code_columns(spark, warehouse, exported):
    valid_row = (1, "A", "01", 20.0, "°C", "2024-03-01T00:00:00-05:00")
    rows = [
        valid_row,
        valid_row,
        (2, "?", "01", 127.0, "°C", "2024-03-01"),
        (3, "A", "01", 20.0, "°C", "2024-02-30"),
    ]
    imported_df = table(spark, "observaciones_doc", rows)
    first_run = migrate.migrate_to_documents(
        {**exported, "observaciones": imported_df}, warehouse
    )
    assert not [
        column
        for df in first_run.values()
        for column in df.columns
        if "codigo" in column
    ]
    enriched_df = migration.with_parent_names(
        first_run["observaciones"], first_run, ancestors=True
    )
    assert_rows(
        enriched_df.select("fecha", "zona_nombre"),
        [(time_at(hours=5), "RÍO ALTO")] * 2 + [(time_at(), None)],
    )
    assert_rows(warehouse.read(QUARANTINE).select("codigo", "estado"), [(3, "invalid")])
    assert_rows(
        warehouse.read(migrate.BREACHES).drop("_id"),
        [("observaciones", "estacion_id,valor")],
    )
    assert warehouse.read(migrate.CODE_MAP).count() == sum(
        exported[name].count() for name in DIMENSIONS
    )

    shuffled_df = table(spark, "observaciones_doc", reversed(rows)).repartition(3)
    for name, rerun_df in migrate.migrate_to_documents(
        {**exported, "observaciones": shuffled_df}, warehouse
    ).items():
        assert_rows(rerun_df, collect_rows(first_run[name]))


def test_station_query_results_match_before_and_after_migration(spark, warehouse):
    source_tables = model(
        spark, hourly_readings(range(30)) + hourly_readings([5], station="B")
    )
    exported = {
        name: migration.to_export_format(df) for name, df in source_tables.items()
    }
    migrated = migrate.migrate_to_documents(exported, warehouse, unique_codes=True)
    document_id = (
        warehouse.read(migrate.CODE_MAP)
        .filter("coleccion = 'estaciones' AND codigo = 'A'")
        .first()
        ._id
    )

    def run_station_queries(tables, station, key):
        readings_df = tables["observaciones"]
        results = [
            series.latest_readings(readings_df, station, key=key),
            series.latest_readings_with_station_name(
                readings_df, tables["estaciones"], station, key=key
            ).orderBy("posicion"),
            series.period_summary(readings_df, time_at(), time_at(1), station),
            series.daily_average(readings_df, time_at(), time_at(2), station),
        ]
        return [collect_rows(df.drop("estacion_id")) for df in results]

    expected = run_station_queries(source_tables, "A", "id")
    assert (
        all(expected) and run_station_queries(migrated, document_id, "_id") == expected
    )


def test_enforce_rules_stores_only_accepted_documents_and_is_idempotent(
    spark, warehouse
):
    extra_field_document = reading_document(1, nota={"texto": "extra"})
    # Synthetic documents, some deliberately invalid.
    incoming_rows = [
        (10, "observaciones", reading_document(1, valor="12", unidad_medida="C")),
        (11, "observaciones", extra_field_document),
        (12, "observaciones", reading_document(1)),
        (13, "zonas", reading_document(1, nombre="RÍO")),
        (14, "zonas", "{"),
        (15, "otra", "{}"),
    ]
    expected_results = [
        (10, "observaciones", "invalid", "unidad_medida,valor"),
        (11, "observaciones", "accepted", None),
        (12, "observaciones", "duplicate_id", None),
        (13, "zonas", "accepted", None),
        (14, "zonas", "malformed", None),
    ]
    for _ in range(2):
        assert_rows(
            migrate.enforce_rules(
                table(spark, "documentos_entrantes", incoming_rows), warehouse
            ),
            expected_results,
        )
        stored_df = warehouse.read(migrate.DOCUMENTS).select(
            "entrega_id", "coleccion", "documento"
        )
        assert_rows(stored_df, [incoming_rows[1], incoming_rows[3]])
        rejected_df = warehouse.read(migrate.REFUSED).select(
            "entrega_id", "coleccion", "documento"
        )
        assert_rows(rejected_df, [incoming_rows[0], incoming_rows[2], incoming_rows[4]])
    assert json.loads(stored_df.filter("entrega_id = 11").first().documento)[
        "nota"
    ] == {"texto": "extra"}

    late_arrival_df = table(
        spark, "documentos_entrantes", [(1, "observaciones", reading_document(1))]
    )
    assert (
        migrate.enforce_rules(late_arrival_df, warehouse).first().resultado
        == "duplicate_id"
    )


def test_validation_ignores_extra_fields_defined_by_other_collections(spark):
    zone_json = (
        json.dumps({"_id": {"$oid": object_id(1)}, "nombre": "RÍO"})[:-1]
        + ', "valor": {"a": 1, "a": 2}}'
    )
    incoming_df = table(spark, "documentos_entrantes", [(1, "zonas", zone_json)])
    assert (
        validate(incoming_df).first().resultado == "accepted"
        and find_mistyped_fields(incoming_df).isEmpty()
    )


def test_insert_documents_appends_to_migrated_collections(
    spark, warehouse, monkeypatch
):
    source_tables = model(spark, [reading(time_at(), 1), reading(time_at(40), 2)])
    exported = {
        name: migration.to_export_format(df) for name, df in source_tables.items()
    }
    migrated = migrate.migrate_to_documents(exported, warehouse)
    existing_reading = migrated["observaciones"].filter("valor = 1").first()
    zone = migrated["zonas"].first()
    latest_fields = {
        "estacion_id": existing_reading.estacion_id,
        "fecha": {"$date": "2024-09-01T00:00:00Z"},
    }
    # Synthetic documents, some deliberately invalid.
    incoming_rows = [
        (1, "observaciones", reading_document(1, valor=7, **latest_fields)),
        (2, "zonas", reading_document(1, nombre="NUEVA")),
        (3, "observaciones", reading_document(1, valor=8, **latest_fields)),
        (
            4,
            "observaciones",
            reading_document(_id={"$oid": existing_reading._id}, **latest_fields),
        ),
        (5, "zonas", reading_document(_id={"$oid": zone._id}, nombre="OTRA")),
        (6, "zonas", "{"),
    ]
    incoming_df = table(spark, "documentos_entrantes", incoming_rows)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Collection, "arrange", lambda *args: 1 / 0)
        insert_documents(incoming_df, warehouse)
    for _ in range(2):
        stored = insert_documents(incoming_df, warehouse)
        assert_rows(
            stored["zonas"].select("nombre", "entrega_id"),
            [("RÍO ALTO", None), ("COSTA", None), ("NUEVA", 2)],
        )
        latest_df = latest_readings_named(spark, warehouse.folder).select(
            "posicion", "nombre_estacion", "valor"
        )
        assert_rows(latest_df, [(1, "ALFA", 7), (2, "ALFA", 2), (3, "ALFA", 1)])
        expected_rejected = [
            (*row, "duplicate_id", None) for row in incoming_rows[2:5]
        ] + [(*incoming_rows[5], "malformed", None)]
        assert_rows(warehouse.read(migrate.REFUSED), expected_rejected)

    matches_df = open_collection(warehouse, "observaciones").holders(
        stored["observaciones"].filter("valor IN (2, 7)")
    )
    assert_rows(
        matches_df.selectExpr("entrega_id", "string(mes)"),
        [(None, "2024-04-01"), (1, "2024-09-01")],
    )
