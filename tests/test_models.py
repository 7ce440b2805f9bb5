"""Test fitted and trained models against NumPy, holdout days and injected faults."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import climates, level_shifts, trends
from sensorlake.plans import learning
from sensorlake.queries.patterns import fit_station_cycles
from sensorlake.queries.places import station_adjusted_trend
from sensorlake.queries.shared_sql import LOCATIONS_CTE, PLAUSIBLE_CTE, STATION_DAYS_CTE
from sensorlake.sources.dataset import Dataset
from tests.builders import time_at, model, reading
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_rows,
)

TEST_FROM = date(2024, 10, 1)


def query_pandas(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def rmse(predicted, actual):
    return np.sqrt(np.mean(np.asarray(predicted - actual) ** 2))


def simulate_network(spark, offset_fn, days=160, hours=(0, 6, 12, 18)):
    """Simulate twelve stations with shared weather, adding ``offset_fn(station, day, hour)`` to each reading."""
    rng = np.random.default_rng(4)
    weather = np.cumsum(rng.normal(0, 0.4, days))
    stations = [
        (f"N{index}", "x", 1, 5 + index // 4 / 10, -75 + index % 4 / 10)
        for index in range(12)
    ]

    def base_value(index, day, hour):
        return (
            10
            + index
            + weather[day]
            - 3 * math.cos(hour * math.pi / 12)
            + rng.normal(0, 0.3)
        )

    rows = [
        reading(
            time_at(day, hours=hour),
            base_value(index, day, hour) + offset_fn(index, day, hour),
            f"N{index}",
        )
        for index in range(len(stations))
        for day in range(days)
        for hour in hours
    ]
    return model(spark, rows, estaciones=stations)


def test_daily_cycles_match_numpy_least_squares(spark, data_dir):
    expected = []
    readings = query_pandas(
        data_dir,
        f"WITH {PLAUSIBLE_CTE} SELECT estacion_id, hour(fecha) AS hour, valor FROM plausible",
    )
    for station, rows in readings.groupby("estacion_id"):
        if len(rows) >= 30 and rows.hour.nunique() >= 3:
            phase = 2 * np.pi * rows.hour.to_numpy() / 24
            design = np.column_stack([np.ones(len(rows)), np.cos(phase), np.sin(phase)])
            coeffs = np.linalg.lstsq(design, rows.valor)[0]
            expected.append(
                (
                    station,
                    len(rows),
                    *coeffs,
                    np.hypot(*coeffs[1:]),
                    rmse(design @ coeffs, rows.valor),
                )
            )
    assert_rows(fit_station_cycles(spark, data_dir), expected)


def test_adjusted_trend_minimizes_squared_error(spark, data_dir):
    sql = f"""WITH {PLAUSIBLE_CTE}, {LOCATIONS_CTE}
              SELECT zona_id, estacion_id, date_trunc('month', fecha)::DATE::VARCHAR AS mes, avg(valor) AS valor
              FROM plausible JOIN locations USING (estacion_id) GROUP BY ALL"""
    result = {
        (zone, str(month)): rest
        for zone, month, *rest in collect_rows(station_adjusted_trend(spark, data_dir))
    }
    for zone, means in query_pandas(data_dir, sql).groupby("zona_id"):
        design = pd.get_dummies(means[["estacion_id", "mes"]]).to_numpy(float)
        expected_residuals = (
            means.valor - design @ np.linalg.lstsq(design, means.valor, rcond=1e-10)[0]
        )
        offsets = means.valor - [result[zone, month][2] for month in means.mes]
        residuals = offsets - offsets.groupby(means.estacion_id).transform("mean")
        assert list(residuals) == pytest.approx(list(expected_residuals), abs=1e-9)
        for month, values in means.groupby("mes").valor:
            assert result.pop((zone, month))[:2] == pytest.approx(
                [len(values), values.mean()]
            )
    assert not result


def test_adjusted_trend_preserves_mean_of_each_connected_component(spark):
    means = [(0, "A", 10), (40, "A", 11), (40, "B", 31), (70, "B", 32), (130, "C", 50)]
    same_zone = [(1, "VILLA", 1, 1), (2, "VILLA", 2, 1)]
    tables = model(
        spark,
        [reading(time_at(day), value, station) for day, station, value in means],
        municipios=same_zone,
    )
    adjusted_df = trends.station_adjusted_trend(tables).select(
        F.month("mes"), "promedio_simple", "promedio_ajustado"
    )
    assert_rows(adjusted_df, [(3, 10, 20), (4, 21, 21), (5, 32, 22), (7, 50, 50)])


def test_climate_clusters_are_compact_and_deterministic(
    spark, larger_sample_dir, warehouse
):
    readings_df = Dataset(spark, larger_sample_dir)["observaciones"]
    result_df = learning.cluster_station_climates(readings_df, 4, warehouse)
    stations = result_df.toPandas().sort_values("promedio")
    points = stations[["promedio", "amplitud"]].to_numpy()
    centroids = (
        stations.groupby("grupo")[["promedio", "amplitud"]]
        .mean()
        .loc[[0, 1, 2, 3]]
        .to_numpy()
    )
    assert stations[["centro_promedio", "centro_amplitud"]].to_numpy() == pytest.approx(
        centroids[stations.grupo]
    )
    nearest_cluster = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_cluster == stations.grupo).mean() >= 0.99
    baseline_sse = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 4)
    )
    assert ((points - centroids[stations.grupo]) ** 2).sum() <= baseline_sse
    assert warehouse.read(learning.CLIMATE_CENTRES).count() == 4
    assert_rows(
        learning.cluster_station_climates(readings_df.repartition(5), 4, warehouse),
        collect_rows(result_df),
    )


@pytest.mark.parametrize(
    ("means", "groups"),
    [([], 0), ([5.0] * 9, 1), ([1.0, 2.0], 2), ([5.0] * 30 + [6.0, 7.0, 40.0], 4)],
)
def test_cluster_count_matches_distinct_point_count(spark, means, groups):
    rows = [(str(index), mean, 1.0) for index, mean in enumerate(means)]
    points_df = spark.createDataFrame(
        rows, "estacion_id string, promedio double, amplitud double"
    )
    clustered_df = climates.cluster_climates(points_df)
    assert clustered_df.select("centro_promedio").distinct().count() == groups
    assert clustered_df.where("promedio = centro_promedio").count() == len(means)


def test_forecast_beats_persistence_baseline(spark, larger_sample_dir, warehouse):
    forecasts_df = learning.forecast_next_day(
        Dataset(spark, larger_sample_dir)["observaciones"], TEST_FROM, warehouse
    )
    sql = f"""WITH {STATION_DAYS_CTE}
              SELECT estacion_id, d.dia, d.promedio AS observado, y.promedio AS anterior
              FROM station_days d JOIN station_days y USING (estacion_id)
              WHERE d.dia = y.dia + 1 AND d.dia >= '{TEST_FROM}'"""
    assert_matches_sql(forecasts_df.drop("pronostico"), sql, larger_sample_dir)
    daily_pdf = forecasts_df.toPandas()
    errors = {
        method: rmse(daily_pdf[method], daily_pdf.observado)
        for method in ("pronostico", "anterior")
    }
    assert errors["pronostico"] < 0.9 * errors["anterior"]
    assert_rows(
        warehouse.read(learning.FORECAST_ERRORS).select("metodo", "rmse"),
        errors.items(),
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, sample_dir, warehouse):
    readings_df = Dataset(spark, sample_dir)["observaciones"]
    cutoff = date(2024, 11, 15)
    halved_df = readings_df.withColumn(
        "valor", F.col("valor") / F.when(F.to_date("fecha") >= cutoff, 2).otherwise(1)
    )
    original_df, perturbed_df = (
        learning.forecast_next_day(df, TEST_FROM, warehouse)
        .where(F.col("dia") <= cutoff)
        .drop("observado")
        for df in (readings_df, halved_df.repartition(3))
    )
    assert not original_df.where(F.col("dia") == cutoff).isEmpty()
    assert_rows(perturbed_df, collect_rows(original_df))
    assert sorted(collect_rows(perturbed_df.drop("anterior"))) == sorted(
        collect_rows(original_df.drop("anterior"))
    )


def test_imputation_beats_station_mean_on_holdout_days(
    spark, larger_sample_dir, warehouse
):
    imputed_df = learning.impute_missing_days(
        Dataset(spark, larger_sample_dir), warehouse
    )
    sql = f"""WITH {STATION_DAYS_CTE},
              marked AS (SELECT *, row_number() OVER (PARTITION BY estacion_id ORDER BY dia) % 5 = 0 AS held
                         FROM station_days),
              spans AS (SELECT estacion_id, min(dia) AS first, max(dia) AS last FROM station_days GROUP BY ALL)
              SELECT estacion_id, dia, promedio AS observado, coalesce(held, false) AS reservado
              FROM spans JOIN (SELECT DISTINCT dia FROM station_days) ON dia BETWEEN first AND last
              LEFT JOIN marked USING (estacion_id, dia)"""
    assert_matches_sql(imputed_df.drop("estimado"), sql, larger_sample_dir)
    daily_pdf = imputed_df.toPandas()
    holdout = daily_pdf[daily_pdf.reservado]
    baseline = holdout.estacion_id.map(
        daily_pdf[~daily_pdf.reservado].groupby("estacion_id").observado.mean()
    )
    model_rmse, baseline_rmse = (
        rmse(predicted, holdout.observado) for predicted in (holdout.estimado, baseline)
    )
    assert np.isfinite(daily_pdf.estimado).all() and model_rmse < 0.85 * baseline_rmse
    metrics_df = warehouse.read(learning.IMPUTATION_ERRORS).select("metodo", "rmse")
    assert_rows(
        metrics_df, [("estimado", model_rmse), ("media_estacion", baseline_rmse)]
    )
    assert (
        warehouse.read(learning.COMPLETED_SERIES).where("es_estimado").count()
        == daily_pdf.observado.isna().sum()
    )


def test_holdout_days_do_not_affect_imputed_values(spark, warehouse):
    estimates = []
    for shift in (0, 9):
        network = simulate_network(
            spark, lambda station, day, hour: shift * (day % 5 == 4), days=40
        )
        estimates.append(
            sorted(
                collect_rows(
                    learning.impute_missing_days(network, warehouse).drop("observado")
                )
            )
        )
    assert estimates[0] == estimates[1]


def test_homogenization_adjusts_only_stations_with_level_shifts(spark):
    def level_shift(station, day, hour=0):
        return {5: 3.0 * (day >= 50) - 1.5 * (day >= 110), 6: -2.0 * (day >= 80)}.get(
            station, 0.0
        )

    network = simulate_network(spark, level_shift)
    daily_pdf = level_shifts.homogenize_series(network).toPandas()
    indices = zip(
        daily_pdf.estacion_id.str[1:].astype(int),
        [(day - time_at().date()).days for day in daily_pdf.dia],
    )
    expected_adjustments = np.array(
        [
            level_shift(station, 159) - level_shift(station, day)
            for station, day in indices
        ]
    )
    assert len(daily_pdf) == 12 * 160
    assert np.abs(daily_pdf.ajuste - expected_adjustments).max() < 0.25
    assert set(daily_pdf.estacion_id[daily_pdf.saltos > 0]) == {"N5", "N6"}
    assert list(daily_pdf.homogeneizado) == pytest.approx(
        list(daily_pdf.observado + daily_pdf.ajuste)
    )
    detected_shift = (
        level_shifts.detect_level_shifts(network["observaciones"])
        .where("estacion_id = 'N6'")
        .first()
    )
    assert detected_shift.desde == time_at(80).date()


def test_homogenization_removes_twelve_level_shifts_from_one_series(spark):
    shifts = np.array([2, 3, -2, 2.5, 2, -3, 2, 2, -2, 3, 2, -2.5])
    network = simulate_network(
        spark,
        lambda station, day, _: (station == 5) * shifts[: day // 30].sum(),
        390,
        [0, 12],
    )
    daily_pdf = level_shifts.homogenize_series(network).toPandas().sort_values("dia")
    shifted_pdf = daily_pdf[daily_pdf.estacion_id == "N5"]
    assert (
        shifted_pdf.saltos.max() >= 12
        and not daily_pdf[daily_pdf.estacion_id != "N5"].saltos.any()
    )
    assert (
        np.abs(
            shifted_pdf.ajuste - [shifts[day // 30 :].sum() for day in range(390)]
        ).max()
        < 0.3
    )


def test_forecast_trains_on_thirty_rows_without_overfitting(spark, warehouse):
    rng = np.random.default_rng(0)
    start = (TEST_FROM - time_at().date()).days - 31
    df = model(
        spark, [reading(time_at(start + day), rng.normal(20, 2)) for day in range(120)]
    )["observaciones"]
    daily_pdf = learning.forecast_next_day(df, TEST_FROM, warehouse).toPandas()
    assert any(learning.load_model(learning.FORECAST_MODEL, warehouse).weights.values())
    assert rmse(daily_pdf.pronostico, daily_pdf.observado) < 0.9 * rmse(
        daily_pdf.anterior, daily_pdf.observado
    )


def test_detects_spikes_sentinels_and_stuck_values(spark, warehouse):
    network = simulate_network(spark, lambda *_: 0.0, days=30, hours=range(24))
    readings_pdf = (
        network["observaciones"]
        .toPandas()
        .sort_values("id", ignore_index=True)
        .round({"valor": 1})
    )
    fault_indices = {
        "spike": list(range(100, len(readings_pdf), 310)),
        "marker": list(range(200, len(readings_pdf), 310)),
        "stuck": [
            index
            for start in range(10, len(readings_pdf), 930)
            for index in range(start, start + 8)
        ],
    }
    readings_pdf.loc[fault_indices["spike"], "valor"] += 4.5
    readings_pdf.loc[fault_indices["marker"], "valor"] = np.resize(
        [0, -99.9, 127], len(fault_indices["marker"])
    )
    readings_pdf.loc[fault_indices["stuck"], "valor"] = (
        readings_pdf.valor[fault_indices["stuck"][::8]].to_numpy().repeat(8)
    )
    network["observaciones"] = spark.createDataFrame(
        readings_pdf, network["observaciones"].schema
    )
    scores = (
        learning.train_and_score_sensor_faults(network, warehouse)
        .orderBy("observacion_id")
        .toPandas()
    )

    assert (
        np.isfinite(scores.puntuacion).all()
        and scores.nlargest(10, "puntuacion").valor.isin([-99.9, 127]).all()
    )
    fault_types = np.select(
        [scores.causa == "atasco", scores.valor.isin([0, -99.9, 127])],
        ["stuck", "marker"],
        "spike",
    )
    for fault_type, injected in fault_indices.items():
        flagged = set(scores.index[scores.fallo & (fault_types == fault_type)])
        recall, precision = (
            len(flagged.intersection(injected)) / len(indices)
            for indices in (injected, flagged)
        )
        assert recall >= 0.9 and precision >= 0.85, (fault_type, recall, precision)


def test_flags_injected_faults_but_not_heat_wave(spark, warehouse):
    injected_faults = {
        (1, 20, 6): 5.0,
        (4, 33, 12): -6.0,
        (7, 5, 0): 200.0,
        (9, 50, 18): math.nan,
    }
    network = simulate_network(
        spark, lambda *key: injected_faults.get(key, 3.0 * (40 <= key[1] < 44)), days=60
    )
    scores_df = learning.train_and_score_sensor_faults(network, warehouse)
    assert (
        scores_df.count() == network["observaciones"].count()
        and scores_df.where("fallo IS NULL").isEmpty()
    )
    expected = [
        (f"N{station}", time_at(day, hours=hour))
        for station, day, hour in injected_faults
    ]
    assert_rows(scores_df.where("fallo").select("estacion_id", "fecha"), expected)
    assert learning.load_model(learning.FAULT_MODEL, warehouse).weights["vecinas"] > 0.5


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_models_return_finite_values_on_edge_case_input(
    spark, warehouse, request, folder
):
    dataset = Dataset(spark, request.getfixturevalue(folder))
    results = [
        learning.forecast_next_day(
            dataset["observaciones"], TEST_FROM, warehouse
        ).select("pronostico"),
        learning.impute_missing_days(dataset, warehouse).select("estimado"),
        learning.train_and_score_sensor_faults(dataset, warehouse).select("puntuacion"),
        level_shifts.homogenize_series(dataset).select("homogeneizado"),
    ]
    assert all(
        math.isfinite(value)
        for result_df in results
        for (value,) in collect_rows(result_df)
    )
