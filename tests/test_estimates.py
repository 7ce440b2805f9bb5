"""Check that sketch estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import sketches
from sensorlake.queries import estimates
from tests.comparison import connect_duckdb, collect_rows


def query_exact_values(data_dir, sql, num_key_columns):
    with connect_duckdb(data_dir) as connection:
        return {
            row[:num_key_columns]: row[num_key_columns:]
            for row in connection.sql(sql).fetchall()
        }


def test_zone_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT zona_id, date_trunc('month', fecha)::DATE, list(valor) FROM observaciones
             JOIN estaciones e ON e.id = estacion_id JOIN municipios m ON m.id = municipio_id
             WHERE isfinite(valor) GROUP BY ALL"""
    exact_by_group = query_exact_values(data_dir, sql, 2)
    for zone, month, count, *quantiles in collect_rows(
        estimates.approx_zone_quantiles(spark, data_dir)
    ):
        values = np.array(exact_by_group.pop((zone, month))[0])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.05, 0.25, 0.5, 0.75, 0.95], quantiles):
            assert (values < estimate).sum() <= (probability + 0.002) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * count - 1
    assert not exact_by_group


def test_station_coverage_counts_distinct_stations_per_period(spark, data_dir):
    sql = """SELECT nivel, date_trunc(unit, fecha)::DATE, count(*), count(DISTINCT estacion_id)
             FROM observaciones, (VALUES ('dia', 'day'), ('mes', 'month'), ('anio', 'year')) levels(nivel, unit)
             GROUP BY ALL"""
    exact_by_period = query_exact_values(data_dir, sql, 2)
    for level, start, count, estimate in collect_rows(
        estimates.approx_station_coverage(spark, data_dir)
    ):
        assert exact_by_period.pop((level, start)) == (
            count,
            pytest.approx(estimate, rel=0.03),
        )
    assert not exact_by_period


def test_duplicate_rate_is_within_tolerance(spark, data_dir):
    sql = """SELECT upper(departamento), count(*),
                    count(DISTINCT (codigoestacion, codigosensor, fechaobservacion, valorobservado, unidadmedida))
             FROM datos_provisionales GROUP BY ALL"""
    exact_by_province = query_exact_values(data_dir, sql, 1)
    for province, count, estimate, duplicate_rate in collect_rows(
        estimates.approx_duplicate_rate(spark, data_dir)
    ):
        assert exact_by_province.pop((province,)) == (
            count,
            pytest.approx(estimate, rel=0.02),
        )
        assert 1 <= estimate <= count and duplicate_rate == pytest.approx(
            1 - estimate / count
        )
    assert not exact_by_province


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    sql = """SELECT codigosensor, valorobservado, count(*), sum(count(*)) OVER (PARTITION BY codigosensor)
             FROM datos_provisionales WHERE codigosensor IS NOT NULL AND isfinite(valorobservado) GROUP BY 1, 2"""
    exact_counts = query_exact_values(data_dir, sql, 2)
    for sensor, value, estimate, total in collect_rows(
        estimates.approx_frequent_values(spark, data_dir)
    ):
        count, expected_total = exact_counts.pop((sensor, value))
        assert (
            total == expected_total
            and count >= 0.0015 * total
            and abs(estimate - count) <= 0.0005 * total
        )
    assert all(count < 0.0025 * total for count, total in exact_counts.values())


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 400 == 0, -1.0)
        .when(row_id % 1_000 == 1, -2.0)
        .otherwise(row_id)
    )
    constants = {
        name: F.lit("x")
        for name in (
            "codigoestacion",
            "codigosensor",
            "fechaobservacion",
            "unidadmedida",
        )
    }
    raw_df = spark.range(1_000_000).withColumns(
        {**constants, "departamento": F.lit("x"), "valorobservado": value}
    )
    assert collect_rows(sketches.frequent_values(raw_df)) == [
        ("x", -1.0, pytest.approx(2_500, abs=500), 1_000_000)
    ]
    assert sketches.duplicate_rate(raw_df).first().distintas == pytest.approx(
        996_502, rel=0.02
    )
