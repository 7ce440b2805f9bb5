"""Tests for corrections, dimension lookups, row validation, the relational model and the end-to-end pipeline."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import audits, corrections, dimensions, integrity
from sensorlake.operators.outliers import OutlierConfig
from sensorlake.plans import ingest, migrate, model_tables, normalize
from sensorlake.plans.end_to_end import EndToEndPipeline
from sensorlake.queries.loading import run_end_to_end
from sensorlake.schemas import COLUMN_COMMENTS, TABLE_COMMENTS
from sensorlake.sources.csv_files import write_csv
from sensorlake.sources.dataset import Dataset
from tests.builders import (
    time_at,
    hourly_readings,
    model,
    make_raw_df,
    raw_row,
    reading,
    table,
    write_dataset,
)
from tests.comparison import assert_rows, collect_rows


def test_corrections_apply_in_order_and_require_full_match(spark):
    rules = [
        (2, "PUERTO", "Final", 2.0, 2.0),
        (1, "PORT%END", "puerto", 1.0, 1.0),
        (0, "FINAL", "nunca", 0.0, 0.0),
    ]
    names = ["port x\nend", "port x end 2", "Puerto", None]
    raw_df = make_raw_df(spark, *(raw_row(nombreestacion=name) for name in names))
    corrected_df = corrections.apply_corrections(
        raw_df, table(spark, "correcciones", rules)
    )
    assert_rows(
        corrected_df.select("nombreestacion", "latitud", "reglas_aplicadas"),
        [("Final", 2, 2), ("port x end 2", 5, 0), ("Final", 2, 1), (None, 5, 0)],
    )


def test_five_thousand_chained_rules_apply_in_order(spark):
    rules = [
        (i, f"N{i}\\", f"n{i + 1}\\", float(i), math.nan)
        for i in reversed(range(5_000))
    ]
    raw_df = make_raw_df(
        spark, *(raw_row(nombreestacion=name) for name in ("n0\\", "N4321\\", "otra"))
    )
    corrected_df = corrections.apply_corrections(
        raw_df, table(spark, "correcciones", rules)
    )
    assert_rows(
        corrected_df.select(
            "nombreestacion", "latitud", "longitud", "reglas_aplicadas"
        ),
        [
            ("n5000\\", 4_999, math.nan, 5_000),
            ("n5000\\", 4_999, math.nan, 679),
            ("otra", 5, -75, 0),
        ],
    )


def test_municipality_lookup_is_scoped_to_province_and_zone(spark):
    raw_df = make_raw_df(
        spark,
        raw_row(departamento="norte", municipio="Villa", zonahidrografica="río alto"),
        raw_row(departamento="SUR", zonahidrografica="COSTA"),
        raw_row(departamento="SUR"),
        raw_row(departamento="NORTE ", zonahidrografica="RIO ALTO"),
    )
    backfilled_df = dimensions.backfill_keys(raw_df, model(spark)).select(
        "departamento_id", "zona_id", "municipio_id"
    )
    assert_rows(backfilled_df, [(1, 1, 1), (2, 2, 2), (2, 1, None), (None, None, None)])


def test_backfill_preserves_existing_keys(spark):
    raw_df = make_raw_df(spark, raw_row(zonahidrografica="COSTA")).withColumn(
        "departamento_id", F.lit(2).cast("long")
    )
    backfilled_df = dimensions.backfill_keys(
        dimensions.backfill_keys(raw_df, model(spark)), model(spark)
    )
    assert_rows(
        backfilled_df.select("departamento_id", "zona_id", "municipio_id"), [(2, 2, 2)]
    )


def test_ambiguous_names_are_reported_or_raise_in_strict_mode(spark, warehouse):
    places = model(spark, departamentos=[(1, "Norte"), (2, "NORTE")])
    raw_df = make_raw_df(spark, raw_row(), raw_row())
    assert_rows(
        ingest.backfill_place_ids(raw_df, places, warehouse).select(
            "departamento_id", "zona_id"
        ),
        [(None, 1)] * 2,
    )
    assert_rows(
        warehouse.read(ingest.AMBIGUOUS_NAMES), [("departamentos", "NORTE", 2, 2)]
    )
    with pytest.raises(integrity.IntegrityError, match="NORTE"):
        ingest.backfill_place_ids(raw_df, places, warehouse, strict=True)


def test_load_readings_deduplicates_and_quarantines_invalid_rows(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        raw_row(valorobservado=21.0),
        raw_row(),
        raw_row(fechaobservacion="3/1/2024 12:00:00 AM", nombreestacion=None),
        raw_row(unidadmedida=None, fechaobservacion="?"),
        raw_row(fechaobservacion="?", valorobservado=math.nan),
        raw_row(valorobservado=math.inf, codigosensor="12345"),
        raw_row(codigosensor="12345"),
    )
    assert_rows(
        ingest.load_readings(raw_df, warehouse),
        [(1, *reading(time_at(), 20)), (2, *reading(time_at(), 21))],
    )
    reasons = [
        ("con_nulos",),
        ("fecha_invalida",),
        ("valor_invalido",),
        ("texto_largo",),
    ]
    assert_rows(warehouse.read(ingest.QUARANTINE).select("motivo"), reasons)


def test_duplicate_groups_exclude_null_values(spark):
    raw_df = make_raw_df(spark, *[raw_row()] * 3, *[raw_row(valorobservado=None)] * 2)
    assert_rows(
        audits.find_duplicate_groups(raw_df).select("valorobservado", "total"),
        [(20, 3)],
    )


def test_normalize_resolves_foreign_keys_adds_comments_and_is_deterministic(
    spark, warehouse
):
    rows = [
        raw_row(nombreestacion="ZETA", municipio="villa"),
        raw_row(nombreestacion="ZETA"),
        raw_row(nombreestacion="ALFA", valorobservado=1.0),
        raw_row(codigoestacion="B", departamento="Sur"),
        raw_row(latitud=None),
    ]
    empty_rules_df = table(spark, "correcciones", [])
    first_run = normalize.normalize(
        make_raw_df(spark, *rows), empty_rules_df, warehouse
    )
    assert_rows(first_run["municipios"], [(1, "VILLA", 1, 1), (2, "VILLA", 2, 1)])
    assert_rows(
        first_run["estaciones"], [("A", "ZETA", 1, 5, -75), ("B", "ALFA", 2, 5, -75)]
    )
    assert_rows(warehouse.read(ingest.QUARANTINE), [(*rows[-1], "con_nulos", 1)])
    duplicate_coordinates = ("estaciones", "unique", "latitud,longitud", "5.0,-75.0", 2)
    assert_rows(warehouse.read(model_tables.DUPLICATE_KEYS), [duplicate_coordinates])

    normalize.normalize(
        make_raw_df(spark, *reversed(rows)).repartition(3), empty_rules_df, warehouse
    )
    for name, rerun_df in normalize.read_model(warehouse).items():
        assert_rows(rerun_df, collect_rows(first_run[name]))
        assert warehouse.table(name).version().comment == TABLE_COMMENTS[name]
        assert all(
            field.metadata["comment"] == COLUMN_COMMENTS[field.name]
            for field in rerun_df.schema
        )


@pytest.mark.parametrize(
    ("towns", "rule"),
    [
        ([(1, "VILLA", 1, 1), (2, None, 2, 2)], "required"),
        ([(1, "VILLA", 1, 1), (2, "VILLA", 2, 2), (2, "OTRA", 2, 2)], "primary_key"),
        ([(1, "VILLA", 1, 1), (2, "VILLA", 2, 9)], "foreign_key"),
    ],
)
def test_dimension_constraint_violation_prevents_publishing_model(
    spark, warehouse, towns, rule
):
    invalid_model = model(spark, hourly_readings([1]), municipios=towns)
    with pytest.raises(integrity.IntegrityError, match=rule):
        model_tables.publish_model(invalid_model, warehouse)
    assert not any(warehouse.table(name).exists() for name in invalid_model)


@pytest.mark.parametrize(
    ("row", "rule"),
    [
        ((2, *reading(time_at(), None)), "required.*valor"),
        ((1, *reading(time_at(40), 2)), "primary_key"),
        ((2, *reading(time_at(), 2, "Z")), "estaciones.*foreign_key.*Z"),
    ],
)
def test_reading_constraint_violation_prevents_publishing_model(
    spark, warehouse, row, rule
):
    invalid_model = model(spark) | {
        "observaciones": table(
            spark, "observaciones", [(1, *reading(time_at(), 1)), row]
        )
    }
    with pytest.raises(integrity.IntegrityError, match=rule):
        model_tables.publish_model(invalid_model, warehouse)
    assert not any(warehouse.table(name).exists() for name in invalid_model)


def test_normalize_stays_within_spark_job_budget(spark, warehouse, sample_dir, measure):
    dataset = Dataset(spark, sample_dir)
    with measure() as metrics:
        normalize.normalize(
            dataset["datos_provisionales"], dataset["correcciones"], warehouse
        )
    assert metrics.jobs < 40


def test_pipeline_resumes_after_failure(spark, tmp_path, monkeypatch):
    rows = [
        raw_row(),
        raw_row(),
        raw_row(codigoestacion="B", valorobservado=127.0),
        raw_row(fechaobservacion="?"),
    ]
    input_dir = write_dataset(tmp_path / "delivery", {})
    output_dir = str(tmp_path / "output")
    write_csv(
        make_raw_df(spark, *rows, rows[-1]), f"{input_dir}/datos_provisionales.csv"
    )
    pipeline = EndToEndPipeline(spark, input_dir, output_dir, OutlierConfig(2024))

    def simulate_failure(*args, **kwargs):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(migrate, "validator_breaches", simulate_failure)
        pipeline.run()
    assert set(pipeline.stage_counts()) == {"model", "reports", "export"}
    paths_before_resume = sorted(Path(pipeline.relational.folder).rglob("*"))

    assert_rows(
        run_end_to_end(spark, input_dir, output_dir),
        [(date(2024, 3, 1), 2, 2, 73.5, 20, 127)],
    )
    assert sorted(Path(pipeline.relational.folder).rglob("*")) == paths_before_resume
    counts = pipeline.stage_counts()
    assert [
        counts["model"][name]
        for name in ("datos_provisionales", "cuarentena", "observaciones")
    ] == [5, 2, 2]
    assert counts["reports"] == {
        "station_locations": 2,
        "observation_locations": 2,
        "outlier_snapshot": 0,
    }
    assert counts["migration"][migrate.BREACHES] == 1

    with pytest.raises(ValueError, match="another input"):
        run_end_to_end(spark, input_dir, output_dir, year=2023)
    Path(input_dir, "datos_provisionales.csv", "late.csv").write_text("codigoestacion")
    with pytest.raises(ValueError, match="another input"):
        run_end_to_end(spark, input_dir, output_dir)
