"""Test that the published model's catalog reflects every load and that a batch extends all six tables."""

import re
from datetime import date

import pytest

from sensorlake.operators.integrity import IntegrityError, find_key_violations
from sensorlake.operators.outliers import OutlierConfig, classify_outliers
from sensorlake.plans import incremental
from sensorlake.plans.incremental import load_into_model
from sensorlake.plans.model_catalog import attach, store_views
from sensorlake.plans.model_tables import DUPLICATE_KEYS, copy_model
from sensorlake.plans.normalize import read_model
from sensorlake.plans.snapshots import OUTLIERS, OutlierSnapshot
from sensorlake.queries import loading, merges
from sensorlake.schemas import (
    COLUMN_COMMENTS,
    DIMENSIONS,
    RELATIONAL_SCHEMAS,
    TABLE_COMMENTS,
)
from sensorlake.sources.folder_catalog import FolderCatalog
from tests.builders import (
    PLACES,
    time_at,
    hourly_readings,
    model,
    with_ids,
    make_raw_df,
    raw_row,
    reading,
    table,
    write_dataset,
)
from tests.comparison import assert_rows, collect_rows
from tests.measuring import corrupt_files_except

HISTORY = [
    reading(time_at(), 20),
    reading(time_at(40), 21),
    reading(time_at(70), 22, "B"),
]
ZONES = [*PLACES["zonas"], (7, "Llano"), (9, "LLANO")]
RULES = [(1, "DELT_", "DELTA", 6.0, -76.0)]


def new_station(code, **overrides):
    defaults = {
        "nombreestacion": code,
        "municipio": "aldea",
        "departamento": "Este",
        "latitud": float(ord(code)),
    }
    return raw_row(codigoestacion=code, **{**defaults, **overrides})


DELIVERY = [
    raw_row(),
    raw_row(
        valorobservado=30.0,
        nombreestacion="OTRO NOMBRE",
        municipio="OTRO",
        codigosensor="03",
    ),
    *[new_station("D", nombreestacion="delto", zonahidrografica="selva")] * 2,
    new_station(
        "D", nombreestacion="ANTES", zonahidrografica="COSTA", valorobservado=1.0
    ),
    new_station("E", zonahidrografica="llano"),
    new_station("F", municipio="villa", departamento="sur", latitud=5.0),
    new_station("G", longitud=None),
]
EXPECTED_TABLES = {
    "departamentos": [*PLACES["departamentos"], (3, "ESTE")],
    "zonas": [*ZONES, (10, "SELVA")],
    "municipios": [*PLACES["municipios"], (3, "ALDEA", 3, 7)],
    "estaciones": [
        *PLACES["estaciones"],
        ("D", "DELTA", 3, 6, -76),
        ("E", "E", 3, 69, -75),
        ("F", "F", 2, 5, -75),
    ],
    "sensores": [*PLACES["sensores"], ("03", "GARITA")],
    "observaciones": with_ids(
        [
            *HISTORY,
            reading(time_at(), 30, sensor="03"),
            reading(time_at(), 1, "D"),
            *(reading(time_at(), 20, code) for code in "DEF"),
        ]
    ),
}


@pytest.fixture
def reader(spark, warehouse):
    """Publish a small model and return a separate Spark session that attaches to it once."""
    copy_model(model(spark, HISTORY, zonas=ZONES), warehouse)
    store_views(warehouse)
    session = spark.newSession()
    attach(session, warehouse.folder)
    assert session.table("v_ubicacion_observacion").count() == len(HISTORY)
    return session


@pytest.fixture
def load(spark, warehouse):
    return lambda: load_into_model(
        make_raw_df(spark, *DELIVERY),
        table(spark, "correcciones", RULES),
        warehouse,
        "marzo",
    )


def assert_published_tables(reader, expected_tables):
    for name, rows in expected_tables.items():
        assert_rows(reader.table(name).drop("mes"), rows)


def test_views_reflect_every_job_without_reattaching(
    spark, warehouse, reader, tmp_path
):
    rows = [raw_row(valorobservado=30.0, nombreestacion="NUEVA"), new_station("D")]
    batch_dir = write_dataset(
        tmp_path / "delivery", {"datos_provisionales": rows, **PLACES}
    )
    pre_merge_df = reader.table("v_ubicacion_observacion")

    def count_readings_by_station():
        return reader.sql(
            """
            SELECT e.estacion_nombre, e.municipio_nombre, count(observacion_id)
            FROM v_ubicacion_estacion e LEFT JOIN v_ubicacion_observacion USING (estacion_id) GROUP BY ALL"""
        )

    unchanged_rows = [("BETA", "VILLA", 1), ("GAMMA", "VILLA", 0)]
    merges.merge_new_readings(spark, batch_dir, warehouse.folder)
    assert_rows(count_readings_by_station(), [("ALFA", "VILLA", 3), *unchanged_rows])
    merges.merge_places(spark, batch_dir, warehouse.folder)
    assert_published_tables(
        reader, {"municipios": [*PLACES["municipios"], (3, "ALDEA", 3, 1)]}
    )
    merges.upsert_stations(spark, batch_dir, warehouse.folder)
    assert_rows(
        count_readings_by_station(),
        [("NUEVA", "VILLA", 3), ("D", "ALDEA", 0), *unchanged_rows],
    )
    merges.merge_new_readings(spark, batch_dir, warehouse.folder)
    warehouse.table("observaciones").compact()
    assert_rows(
        count_readings_by_station(),
        [("NUEVA", "VILLA", 3), ("D", "ALDEA", 1), *unchanged_rows],
    )
    loading.normalize(spark, batch_dir, warehouse.folder)
    assert_rows(count_readings_by_station(), [("NUEVA", "VILLA", 1), ("D", "ALDEA", 1)])

    assert pre_merge_df.count() == len(HISTORY)
    assert (
        reader.catalog.getTable("observaciones").description
        == TABLE_COMMENTS["observaciones"]
    )
    assert all(
        column.description == COLUMN_COMMENTS[column.name]
        for column in reader.catalog.listColumns("estaciones")
    )


def test_month_filter_on_catalog_table_prunes_partitions(warehouse, reader):
    corrupt_files_except(warehouse.path("observaciones"), "mes=2024-04-01")
    april_df = reader.sql(
        "SELECT valor, mes FROM observaciones WHERE mes = DATE '2024-04-01'"
    )
    assert_rows(april_df, [(21, date(2024, 4, 1))])


def test_catalog_reflects_rewritten_and_null_partitions_new_columns_and_truncation(
    spark, warehouse
):
    numbers_table = warehouse.table("numbers", partition_by="part")
    catalog = warehouse.catalog()
    catalog.publish(["numbers"], {})
    qualified_name = f"{catalog.register()}.numbers"
    numbers_table.replace(
        spark.sql("VALUES (1, 1), (2, 2), (3, NULL) AS numbers (n, part)"),
        "It's a \\ test",
    )
    numbers_table.rewrite(spark.sql("SELECT 4 AS n, 2 AS part"), ["2"])
    numbers_table.add_column("note", "string")
    assert_rows(
        spark.table(qualified_name), [(1, 1, None), (4, 2, None), (3, None, None)]
    )
    assert spark.catalog.getTable(qualified_name).description == "It's a \\ test"
    numbers_table.replace(numbers_table.read().limit(0), "Nothing")
    assert (
        spark.table(qualified_name).isEmpty()
        and spark.catalog.getTable(qualified_name).description == "Nothing"
    )


def test_load_extends_all_six_tables_idempotently(warehouse, reader, load, any_scale):
    for _ in range(2):
        load()
        assert_published_tables(reader, EXPECTED_TABLES)
        assert [
            warehouse.table(name).version().number for name in RELATIONAL_SCHEMAS
        ] == [2] * 6
    assert_rows(warehouse.read("cuarentena/marzo"), [(*DELIVERY[-1], "con_nulos", 1)])
    violations_df = warehouse.read(DUPLICATE_KEYS).select("tabla", "valor", "filas")
    assert_rows(
        violations_df, [("estaciones", "5.0,-75.0", 2), ("sensores", "GARITA", 2)]
    )


def test_interrupted_load_leaves_no_orphans_and_recovers_on_retry(
    reader, load, stop_before_publishing, monkeypatch
):
    for name in ("municipios", "estaciones", "observaciones"):
        with stop_before_publishing(name, 2):
            load()
        published = {table: reader.table(table) for table in RELATIONAL_SCHEMAS}
        assert (
            find_key_violations(
                {table: published[table] for table in DIMENSIONS}, published
            )
            .filter("regla != 'unique'")
            .isEmpty()
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            FolderCatalog,
            "follow",
            lambda catalog, name, table: 1 / (name != "observaciones"),
        )
        load()
    load()
    assert_published_tables(reader, EXPECTED_TABLES)


def test_foreign_key_violation_prevents_publishing(
    warehouse, reader, load, monkeypatch
):
    original_missing_dimensions = incremental.missing_dimensions

    def omit_new_sensors(accepted, stored):
        return original_missing_dimensions(accepted, stored) | {
            "sensores": stored["sensores"].limit(0)
        }

    monkeypatch.setattr(incremental, "missing_dimensions", omit_new_sensors)
    with pytest.raises(IntegrityError, match="sensores.*foreign_key.*03"):
        load()
    assert [warehouse.table(name).version().number for name in RELATIONAL_SCHEMAS] == [
        1
    ] * 6


def test_load_scans_only_affected_month_and_refreshes_snapshot(
    spark, warehouse, load, measure
):
    config = OutlierConfig(2024)
    history = hourly_readings([20, 20, 21, 21, 22]) + hourly_readings(
        [5, 5, 5, 5, 9], time_at(40)
    )
    copy_model(model(spark, history), warehouse)
    OutlierSnapshot(warehouse, config).catch_up(read_model(warehouse))
    with measure() as metrics:
        loaded_tables = load()
    assert_rows(
        warehouse.read(OUTLIERS), collect_rows(classify_outliers(loaded_tables, config))
    )
    assert_rows(warehouse.read(OUTLIERS).select("valor"), [(9,), (30,)])
    scans = metrics.scans("observaciones/write=v1")
    assert len(scans) == 2 and all(
        re.search(r"PartitionFilters: \[[^\]]*mes#", scan) for scan in scans
    )
