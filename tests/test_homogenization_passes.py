"""Check that later homogenization passes compare only the stations whose result can change."""

from pyspark.sql import functions as F

from sensorlake.operators import level_shifts
from tests.comparison import assert_rows
from tests.generated import generate_readings, generate_stations


def test_later_passes_compare_only_stations_near_level_shift(spark, monkeypatch):
    original_pair_differences = level_shifts._pair_differences
    station_counts = []

    def spy_pair_differences(daily_df, pairs_df):
        station_counts.append(pairs_df.select("estacion_id").distinct().count())
        return original_pair_differences(daily_df, pairs_df)

    monkeypatch.setattr(level_shifts, "_pair_differences", spy_pair_differences)
    shifted_value = F.expr(
        "valor / 100 + IF(estacion_id = 'S20' AND id >= 40 * 30, 3, 0)"
    )
    readings_df = generate_readings(spark, 40, 60, hours_apart=24).withColumn(
        "valor", shifted_value
    )
    homogenized_df = level_shifts.homogenize_series(
        {"observaciones": readings_df, "estaciones": generate_stations(spark, 40)}
    )
    adjusted_df = (
        homogenized_df.filter("ajuste != 0")
        .groupBy("estacion_id", F.round("ajuste", 1), "saltos")
        .count()
    )
    assert_rows(adjusted_df, [("S20", 3.0, 1, 30)])
    assert station_counts == [40, 7]
