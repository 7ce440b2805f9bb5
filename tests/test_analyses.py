"""Test the coverage, outlier, fault, pattern, trend and series operators against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from sensorlake.operators import (
    coverage,
    faults,
    level_shifts,
    outliers,
    patterns,
    series,
    spatial,
    stations,
    trends,
)
from sensorlake.operators.clipping import clip_outliers
from sensorlake.operators.outliers import HIGH, LOW, WITHIN_FENCES, OutlierConfig
from tests.builders import (
    time_at,
    hourly_readings,
    make_measurements_df,
    model,
    make_raw_df,
    raw_row,
    reading,
    readings,
    table,
)
from tests.comparison import assert_rows

OUTLIER_TEST = OutlierConfig(2024)


def test_missing_days_have_no_readings_from_any_station(spark):
    all_days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    missing_days = all_days[:70] + all_days[115:119] + all_days[-1:]
    timestamps = [
        datetime(2024, day.month, day.day, 23, 59)
        for day in all_days
        if day not in missing_days
    ]
    rows = [reading(time, 1, "AB"[time.day % 2]) for time in timestamps]
    assert_rows(
        coverage.missing_days(readings(spark, rows), all_days[0], all_days[-1]),
        zip(missing_days),
        ordered=True,
    )
    with pytest.raises(ValueError, match="after its last day"):
        coverage.missing_days(readings(spark, rows), all_days[-1], all_days[0])


def test_hourly_coverage_percentages_round_half_up(spark):
    df = readings(
        spark,
        [reading(time_at(), 1)]
        + [reading(time_at(hours=1), 1, station) for station in "AB" * 15 + "A"],
    )
    expected = [(0, 1, 1, 3.13), (1, 31, 2, 96.88), (2, 0, 0, 0)]
    assert_rows(coverage.hourly_coverage(df, 2024).filter("hora < 3"), expected)
    assert_rows(
        coverage.hourly_coverage(df, 2023), [(hour, 0, 0, None) for hour in range(24)]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 10, 11, 12, 13, 14, 15, 16, 40], [(1, LOW, 5, 21), (40, HIGH, 5, 21)]),
        ([10] * 50 + [20] * 50 + [35], [(35, WITHIN_FENCES, -5, 35)]),
        ([1, 2, 3, 4, 7], []),
        ([5, 5, 5, 5, 6], [(6, HIGH, 5, 5)]),
        ([5, 5, 5, 5], []),
        ([5], []),
    ],
)
def test_outliers_are_strictly_outside_iqr_fences_or_have_high_z_score(
    spark, values, expected
):
    result = outliers.outliers(model(spark, hourly_readings(values)), OUTLIER_TEST)
    assert_rows(
        result.select("valor", "tipo_outlier", "limite_inferior", "limite_superior"),
        expected,
    )


def test_other_years_use_same_month_of_baseline_year(spark):
    rows = hourly_readings([5, 5, 5, 5]) + [
        reading(datetime(2025, 3, 1), 9),
        reading(datetime(2025, 4, 1), 9),
    ]
    result = outliers.outliers(model(spark, rows), OUTLIER_TEST).select(
        "fecha", "tipo_outlier", "z_score"
    )
    assert_rows(result, [(datetime(2025, 3, 1), HIGH, None)])


def test_outlier_episode_spans_month_boundary_but_ends_at_normal_reading(spark):
    rows = hourly_readings(
        [5] * 20 + [30, 5, 31, 33] + [32, -9, -8] + [5] * 20, time_at(30)
    )
    episodes = outliers.outlier_episodes(readings(spark, rows), OUTLIER_TEST)
    expected = [(23, HIGH, 3, 33), (26, LOW, 2, -9)]
    assert_rows(
        episodes.select("primera_id", "tipo_outlier", "lecturas", "valor_extremo"),
        expected,
    )


def test_clipping_removes_outliers_iteratively(spark, any_scale):
    rows = hourly_readings([9, 11] * 40 + [30, 1e3, 1e6]) + hourly_readings(
        [7], station="B"
    )
    clipped = clip_outliers(readings(spark, rows), OUTLIER_TEST)
    assert_rows(
        clipped,
        [
            ("A", 3, 3, 3, 80, 10, (80 / 79) ** 0.5, 9, 11),
            ("B", 3, 0, 0, 1, 7, None, 7, 7),
        ],
    )


def test_spikes_require_two_neighbours_close_in_time(spark):
    times_and_values = [
        (0, 30),
        (1, 10),
        (2, 10),
        (3, 16),
        (6, 10),
        (7, 15),
        (8, 10),
        (9, 30),
        (12.5, 10),
    ]
    df = readings(
        spark, [reading(time_at(hours=hour), value) for hour, value in times_and_values]
    )
    assert_rows(faults.detect_spikes(df).select("observacion_id", "salto"), [(4, 6)])


def test_sensor_agreement_joins_on_nearest_timestamp_across_midnight(spark):
    first_sensor_rows = [
        reading(time_at(minutes=minute), 10) for minute in (1, 60, 120, 200)
    ]
    times_and_values = [(-1, 9), (4, 0), (55, 8), (65, 0), (120, 6), (120, 8), (206, 0)]
    second_sensor_rows = [
        reading(time_at(minutes=minute), value, sensor="02")
        for minute, value in times_and_values
    ]
    assert_rows(
        faults.sensor_agreement(
            readings(spark, first_sensor_rows + second_sensor_rows)
        ),
        [("A", "01", "02", 3, 2, 2, 3)],
    )


def test_zone_mean_is_unweighted_and_moving_average_skips_gaps(spark):
    sunday = datetime(2024, 9, 1)
    times_and_values = [(0, 10), (0, 10), (0, 10), (1, 20), (23, 60)]
    result = patterns.cyclic_patterns(
        model(
            spark,
            [
                reading(sunday.replace(hour=hour), value)
                for hour, value in times_and_values
            ],
        )
    )
    expected = [(0, 0, 30, 15), (0, 1, 30, 30), (0, 23, 30, 40)]
    assert_rows(
        result.select("dia_semana", "hora", "promedio_general", "promedio_movil_hora"),
        expected,
        ordered=True,
    )


def test_constant_series_has_null_z_score_and_correlation(spark):
    constant_rows = [reading(time_at(day), 0.1, "C") for day in range(10)]
    tables = model(
        spark, constant_rows + [reading(time_at(day), day) for day in range(10)]
    )
    assert_rows(
        patterns.cyclic_patterns(tables)
        .filter("zona_nombre = 'COSTA'")
        .select("z_score"),
        [(None,)] * 7,
    )
    assert_rows(
        spatial.neighbour_correlation(tables).drop("distancia_km"),
        [("A", "C", 10, None, 4.4)],
    )


def test_level_shift_ties_resolve_to_earliest_split(spark):
    constant_rows = [
        reading(time_at(day), 5, station)
        for station, days in (("A", 40), ("B", 39))
        for day in range(days)
    ]
    assert_rows(
        level_shifts.detect_level_shifts(readings(spark, constant_rows)),
        [("A", time_at(15).date(), 15, 25, 0)],
    )


def test_missing_day_ends_warm_spell(spark):
    warm_days = {10: 30, 11: 32, 12: 31, 20: 30, 21: 30, 23: 30}
    rows = [
        reading(time_at(day), warm_days.get(day, 10)) for day in range(80) if day != 22
    ]
    assert_rows(
        patterns.find_warm_spells(readings(spark, rows)),
        [("A", time_at(10).date(), time_at(12).date(), 3, 10, 32)],
    )


def test_monthly_trend_skips_empty_months_and_compares_unrounded_means(spark):
    means = {3: 20, 5: 22, 6: 22, 7: 21, 9: 21.0001}
    rows = [
        reading(datetime(2024, month, 1), mean) for month, mean in means.items()
    ] + [reading(time_at(), 99, "C")]
    trend = trends.monthly_trend(model(spark, rows), 2024, "norte", "río alto")
    expected = [
        ("March    ", 20, None, "→"),
        ("May      ", 22, 2, "↑"),
        ("June     ", 22, 0, "→"),
        ("July     ", 21, -1, "↓"),
        ("September", 21, 0.0001, "↑"),
    ]
    assert_rows(
        trend.select(
            "nombre_mes", "temperatura_promedio", "variacion_mensual", "tendencia"
        ),
        expected,
        True,
    )


def test_latest_readings_break_ties_by_id_and_name_lookup_requires_known_station(spark):
    df = make_measurements_df(
        spark,
        [
            reading(time_at(1), 1),
            reading(time_at(1), None),
            reading(time_at(), 3),
            reading(time_at(2), 4, "B"),
        ],
    )
    assert_rows(
        series.latest_readings(df, "A", 2).select("valor"),
        [(None,), (1,)],
        ordered=True,
    )
    stations_df = table(spark, "estaciones_doc", [("A", "ALFA", None, None, None)])
    result = series.latest_readings_with_station_name(df, stations_df, "A", count=1)
    assert_rows(result, [("A", 1, time_at(1), "ALFA", None, "°C")])
    assert series.latest_readings_with_station_name(df, stations_df, "B").isEmpty()


def test_periods_are_half_open_and_means_round_half_to_even(spark):
    rows = [
        reading(time_at(), 20),
        reading(time_at(hours=1), 20.25),
        reading(time_at(hours=2), None),
        reading(time_at(1), 99),
    ]
    df = make_measurements_df(spark, [*rows, reading(time_at(), 1, "B")])
    assert_rows(
        series.period_summary(df, time_at(), time_at(1), "A"),
        [("A", 20.12, 20, 20.25, 3)],
    )
    assert_rows(
        series.daily_average(df, time_at(), time_at(1), "A"),
        [("A", "2024-03-01", 20.12, 3)],
    )
    assert series.period_summary(df, time_at(5), time_at(6), "A").isEmpty()


def test_only_short_gaps_are_interpolated(spark):
    df = readings(
        spark,
        [
            reading(time_at(minutes=30), 10),
            reading(time_at(hours=4), 18),
            reading(time_at(hours=9), 0),
        ],
    )
    filled_rows = [
        (time_at(hours=hour), 10 + 2 * hour, 0 < hour < 4) for hour in range(5)
    ]
    assert_rows(
        series.hourly_series(df).select("hora", "valor", "interpolado"),
        [*filled_rows, (time_at(hours=9), 0, False)],
    )


def test_rolling_day_window_excludes_start_and_includes_ties(spark):
    rows = [
        reading(time_at(), 1),
        reading(time_at(microseconds=1), 2),
        reading(time_at(1), 3),
        reading(time_at(1), 7),
    ]
    rolling_stats = series.rolling_day_stats(readings(spark, rows)).select(
        "valor", "lecturas", "promedio", "minimo", "maximo"
    )
    assert_rows(
        rolling_stats,
        [(1, 1, 1, 1, 1), (2, 2, 1.5, 1, 2), (3, 3, 4, 2, 7), (7, 3, 4, 2, 7)],
    )


@pytest.mark.parametrize("copies", [0, 400])
def test_rolling_day_stats_handle_skewed_days_and_timestamps(spark, at_scale, copies):
    points = [(time_at(minutes=5 * step), step * 37 % 41) for step in range(500)] + [
        (time_at(hours=3), 9)
    ] * copies
    expected = []
    for time, _ in points:
        values = [
            value
            for other_time, value in points
            if time - timedelta(days=1) < other_time <= time
        ]
        expected.append(
            (time, len(values), sum(values) / len(values), min(values), max(values))
        )
    rolling_stats = series.rolling_day_stats(
        readings(spark, [reading(*point) for point in points])
    )
    assert_rows(
        rolling_stats.select("fecha", "lecturas", "promedio", "minimo", "maximo"),
        expected,
    )


def test_reverting_to_previous_station_name_starts_new_version(spark):
    names = [
        (1, "alfa "),
        (5, "ALFA"),
        (5, "ALFA"),
        (5, "AAA"),
        (6, "BETA"),
        (9, "ALFA"),
    ]
    rows = [
        raw_row(nombreestacion=name, fechaobservacion=f"3/{day}/2024 1:00:00 AM")
        for day, name in names
    ]
    history = stations.station_history(make_raw_df(spark, *rows)).select(
        "version", "nombre", "hasta", "dias"
    )
    assert_rows(
        history,
        [
            (1, "ALFA", date(2024, 3, 6), 2),
            (2, "BETA", date(2024, 3, 9), 1),
            (3, "ALFA", None, 1),
        ],
    )


def test_misspelt_municipalities_match_within_two_character_edits(spark):
    spellings = ["villa", " VÍLLA", "V🌡LL", "VILLAXY", "VLILA", "VI", "VILLA" * 500]
    raw_df = make_raw_df(spark, *(raw_row(municipio=name) for name in spellings))
    matched = stations.match_unknown_municipalities(raw_df, model(spark))
    expected = zip(spellings[1:], [1, 1, 1, 1, None, None], [0, 2, 2, 2, None, None])
    assert_rows(matched.select("municipio", "municipio_id", "distancia"), expected)
