"""Test reports on small inputs against hand-computed results."""

import math
from datetime import date

from pyspark.sql import functions as F

from sensorlake.operators.dimensions import extract_natural_dimension
from sensorlake.queries import (
    audits,
    coverage,
    faults,
    integrity,
    outliers,
    places,
    spatial,
    stations,
)
from tests.builders import (
    PLACES,
    time_at,
    hourly_readings,
    with_ids,
    object_id,
    make_raw_df,
    raw_row,
    reading,
    write_dataset,
)
from tests.comparison import assert_rows

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def network(base_dir, rows=(), **tables):
    return write_dataset(
        base_dir / "data", {**PLACES, "observaciones": with_ids(rows), **tables}
    )


def test_staging_profile_and_load_reconciliation(spark, tmp_path):
    rows = [
        raw_row(),
        raw_row(fechaobservacion="3/1/2024 12:00:00 AM"),
        raw_row(valorobservado=-3.0),
        raw_row(valorobservado=math.nan),
        raw_row(fechaobservacion="?"),
        raw_row(unidadmedida="grados"),
        raw_row(codigoestacion=None, unidadmedida=None),
    ]
    data_dir = network(tmp_path, datos_provisionales=rows)
    profile = audits.profile_staging(spark, data_dir).filter(
        "columna IN ('valorobservado', 'unidadmedida')"
    )
    assert_rows(
        profile,
        [
            ("valorobservado", 7, 0, 3, None, None, -3, 20),
            ("unidadmedida", 7, 1, 2, 2, 6, None, None),
        ],
    )
    assert_rows(
        audits.load_reconciliation(spark, data_dir),
        [("A", 6, 0, 1, 1, 1, 1, 2), (None, 1, 1, 0, 0, 0, 0, 0)],
    )


def test_stores_are_reconciled_by_coordinates_timestamp_and_value(spark, tmp_path):
    documents = [
        reading(time_at(), 1, "doc"),
        reading(time_at(), 3, "doc"),
        reading(time_at(40), 1, "lost"),
    ]
    data_dir = network(
        tmp_path,
        [reading(time_at(), 1), reading(time_at(), 1), reading(time_at(), 2)],
        estaciones_doc=[("doc", "x", "x", 5.0, -75.0)],
        mediciones=[(object_id(row_id), *row) for row_id, *row in with_ids(documents)],
    )
    expected = [("A", MARCH, 3, 2, 1, 2, 1, False), (None, APRIL, 0, 1, 0, 0, 1, False)]
    assert_rows(audits.reconcile_stores(spark, data_dir), expected)


def test_gap_completeness_and_late_arrival_reports(spark, tmp_path):
    data_dir = network(
        tmp_path, [reading(time_at(hours=hour), 1) for hour in (0, 240, 1, 2, 239, 240)]
    )
    expected_gaps = [
        ("A", date(2024, 1, 1), date(2024, 2, 29), 60),
        ("A", date(2024, 3, 2), date(2024, 3, 9), 8),
        ("A", date(2024, 3, 12), date(2024, 12, 31), 295),
        *((station, date(2024, 1, 1), date(2024, 12, 31), 366) for station in "BC"),
    ]
    assert_rows(coverage.station_gap_runs(spark, data_dir), expected_gaps)
    expected_completeness = (
        "A",
        "01",
        5,
        time_at(),
        time_at(10),
        3_600,
        237 * 3_600,
        241,
        5 / 241,
    )
    assert_rows(coverage.station_completeness(spark, data_dir), [expected_completeness])
    assert_rows(
        coverage.late_arrival_audit(spark, data_dir), [("A", 6, 3, 2, 2, 239 * 3_600)]
    )


def test_location_rollup_extremes_trend_and_outlier_ranking(spark, tmp_path):
    rows = (
        hourly_readings([5, 5, 5, 5, 30])
        + hourly_readings([30, 4], station="B")
        + hourly_readings([8], station="C")
        + hourly_readings([10], time_at(31))
    )
    data_dir = network(tmp_path, rows)
    north_stats = (7, 2, 12, 4, 30)
    south_stats = (1, 1, 8, 8, 8)
    expected_rollup = [
        *(
            (level, 1, name, MARCH, *north_stats)
            for level, name in [("municipio", "VILLA"), ("zona", "RÍO ALTO")]
        ),
        *(
            (level, 2, name, MARCH, *south_stats)
            for level, name in [("municipio", "VILLA"), ("zona", "COSTA")]
        ),
        ("departamento", 1, "NORTE", MARCH, *north_stats),
        ("departamento", 2, "SUR", MARCH, *south_stats),
        ("red", None, None, MARCH, 8, 3, 11.5, 4, 30),
    ]
    assert_rows(
        places.location_rollup(spark, data_dir).filter("month(mes) = 3"),
        expected_rollup,
    )
    extremes = places.zone_daily_extremes(spark, data_dir).filter(
        "zona_id = 1 AND month(dia) = 3"
    )
    assert_rows(
        extremes, [(1, MARCH, 30, "B", time_at(), 4, "B", time_at(hours=1), 25.5)]
    )
    expected_trend = [
        (1, 1, 3, 7, 1, 12, 9, None),
        (1, 1, 4, 1, 0, 10, 10, 1),
        (2, 2, 3, 1, 0, 8, 8, None),
    ]
    assert_rows(places.clean_monthly_trend(spark, data_dir), expected_trend)
    assert_rows(
        outliers.station_outlier_ranking(spark, data_dir),
        [(1, "RÍO ALTO", 1, "A", "ALFA", 6, 1, 1 / 6)],
    )


def test_temperature_grid_weights_stations_by_inverse_squared_distance(spark, tmp_path):
    data_dir = network(tmp_path, [reading(time_at(), 10), reading(time_at(), 20, "B")])
    grid_step_km = 6371 * math.radians(0.1)
    expected_at_station = (10 + 20 / grid_step_km**2) / (1 + 1 / grid_step_km**2)
    grid_column = (
        spatial.temperature_grid(spark, data_dir)
        .filter("columna = -750 AND fila <= 50")
        .drop("columna", "mes")
    )
    assert_rows(grid_column, [(48, 1, 10), (49, 2, 12), (50, 2, expected_at_station)])


def test_quality_control_applies_each_check_to_rows_passing_earlier_checks(
    spark, tmp_path, warehouse
):
    # The sentinel (127) and the superseded 9 are excluded first, so the surrounding 7s form one stuck-sensor run.
    rows = [
        *hourly_readings([7, 127, 9, 7, 10, 11, 12, 13, 40]),
        reading(time_at(hours=2), 7),
        reading(time_at(hours=4.5), 14),
    ]
    daily_summary = faults.run_quality_control(
        spark, network(tmp_path, rows), warehouse.folder
    )
    assert_rows(daily_summary, [("A", MARCH, 1, 1, 3, 1, 5, 4, 12, 10, 14)])
    flags = [
        "atascada",
        "fuera_de_rango",
        "sustituida",
        "atascada",
        *["valida"] * 4,
        "atipica",
        "atascada",
        "valida",
    ]
    assert_rows(
        warehouse.read("lecturas_marcadas"),
        [(*row, flag) for row, flag in zip(with_ids(rows), flags)],
    )


def test_only_nulls_count_as_missing_values(spark, tmp_path):
    rows = [
        *[raw_row(municipio=None)] * 2,
        raw_row(codigoestacion=None, latitud=None),
        raw_row(municipio="", valorobservado=math.nan),
    ]
    data_dir = network(
        tmp_path,
        datos_provisionales=rows,
        mediciones=[(object_id(1), *reading(time_at(), None))],
    )
    staging_violations = [
        ("municipio", "A", 2),
        ("codigoestacion", None, 1),
        ("latitud", None, 1),
    ]
    expected = [
        *(("datos_provisionales", *row) for row in staging_violations),
        ("mediciones", "valor", object_id(1), 1),
    ]
    assert_rows(integrity.check_required(spark, data_dir), expected)


def test_conflict_requires_two_distinct_finite_values_from_same_sensor(spark, tmp_path):
    rows = [reading(time_at(), value) for value in (21, 19, 21, 20, math.nan)] + [
        reading(time_at(), 5, sensor="02")
    ]
    rows += [reading(time_at(1), value) for value in (7, 7, math.inf)]
    assert_rows(
        faults.conflicting_readings(spark, network(tmp_path, rows)),
        [("A", "01", time_at(), 4, 3, 19, 21, 20)],
    )


def test_station_codes_are_grouped_transitively_by_shared_coordinates(spark, tmp_path):
    code_latitudes = [
        ("C", 1.0),
        ("B", 1.0),
        ("B", 2.0),
        ("A", 2.0),
        ("D", 500.0),
        ("E", 500.0),
        ("E", None),
        (None, 1.0),
    ]
    data_dir = network(
        tmp_path,
        datos_provisionales=[
            raw_row(codigoestacion=code, latitud=lat) for code, lat in code_latitudes
        ],
    )
    expected = [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 1),
        ("E", "E", 1, 2),
    ]
    assert_rows(stations.station_identity_groups(spark, data_dir), expected)


def test_natural_dimension_has_one_variant_per_distinct_description(spark):
    descriptions = [
        ("01", "GARITA"),
        ("01", "GARITA"),
        ("01", "garita"),
        ("01", None),
        ("1", "SONDA"),
        (None, "SONDA"),
    ]
    raw_df = make_raw_df(
        spark,
        *(
            raw_row(codigosensor=code, descripcionsensor=name)
            for code, name in descriptions
        ),
    )
    sensors = extract_natural_dimension(
        raw_df, "codigosensor", {"nombre": F.col("descripcionsensor")}
    )
    assert_rows(
        sensors,
        [
            ("01", "GARITA", 2, 3),
            ("01", "garita", 1, 3),
            ("01", None, 1, 3),
            ("1", "SONDA", 1, 1),
        ],
    )
