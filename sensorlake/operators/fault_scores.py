"""Score readings for faults against the station's expected value and the sensor's own time series."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.functions.times import day_of, from_hours, interval, to_hours
from sensorlake.operators.neighbours import nearest_stations
from sensorlake.operators.ordered import SlicedSeries
from sensorlake.operators.readings import SERIES_KEY, plausible, summarise, summary_mean
from sensorlake.operators.regression import LinearModel, fit_residual_model
from sensorlake.operators.skew import (
    Load,
    repartition_for_aggregation,
    lookup_join,
    salted_join,
)
from sensorlake.operators.spatial import join_neighbour_days
from sensorlake.schemas import TEMPERATURE_RANGE, Model
from sensorlake.session import run_concurrently
from sensorlake.sources.scratch import materialize

FEATURES = ("temporada", "ultimas_horas", "ultimo_dia", "vecinas")

_NEIGHBOURS = 5

# Clip anomalies to this many degrees during training so that faults are not learned as normal behaviour.
_MAX_NORMAL_ANOMALY = 5.0

# For normally distributed errors, the standard deviation is this multiple of the median absolute error.
_MAD_TO_STDDEV = 1.4826
_MIN_DEVIATION = 0.2
_MEAN_ABS_DEV_TO_STDDEV = math.sqrt(math.pi / 2)

# Readings further apart than this are treated as independent.
_MAX_GAP = timedelta(hours=12)
# A run of equal values reaches the score threshold when its sensor has this probability of producing it by chance.
_PROBABILITY_AT_THRESHOLD = 1e-4
# Higher than the score of any in-range value.
_OUT_OF_RANGE_SCORE = 1_000.0


def build_hourly_features(model: Model) -> DataFrame:
    """Return one row per station-hour with its hour-of-day baseline (``usual``), ``anomaly`` and `FEATURES`.

    The features are the station's mean anomaly over that month, the previous three hours and the
    previous day, plus its nearest stations' same-day deviation from their own monthly mean anomaly.
    A window with no readings falls back to the next longer one.
    """
    hourly, neighbours = run_concurrently(
        model["estaciones"].sparkSession,
        lambda: materialize(_hourly_anomalies(model["observaciones"])),
        lambda: materialize(nearest_stations(model["estaciones"], _NEIGHBOURS)),
    )
    day_keys = ["estacion_id", "dia"]
    daily = hourly.groupBy(*day_keys).agg(
        F.avg(F.col("anomaly") - F.col("temporada")).alias("weather")
    )
    neighbour_days = join_neighbour_days(neighbours, daily, "weather").groupBy(
        *day_keys
    )
    features = salted_join(
        hourly, neighbour_days.agg(F.avg("vecina").alias("vecinas")), day_keys, "left"
    )
    return materialize(features.fillna(0.0, list(FEATURES)))


def _hourly_anomalies(readings: DataFrame) -> DataFrame:
    def station_window(*columns: Column) -> WindowSpec:
        return Window.partitionBy("estacion_id", *columns)

    def trailing_mean_anomaly(*lookback_hours: int) -> Column:
        windows = [
            station_window().orderBy("hour").rangeBetween(-hours, -1)
            for hours in lookback_hours
        ]
        return F.coalesce(
            *(F.avg("anomaly").over(window) for window in windows), "temporada"
        )

    max_anomaly = F.lit(_MAX_NORMAL_ANOMALY)
    valid_readings = plausible(readings).withColumn("hour", to_hours(F.col("fecha")))
    hour = F.col("hour")
    hourly_means = summarise(
        repartition_for_aggregation(valid_readings, ["estacion_id", "hour"]), hour=hour
    ).select(
        "estacion_id",
        "hour",
        day_of(from_hours(hour)).alias("dia"),
        summary_mean().alias("mean"),
    )
    return (
        Load.of(valid_readings, ["estacion_id"])
        .deal(hourly_means, "estacion_id")
        .withColumn("usual", F.median("mean").over(station_window(F.col("hour") % 24)))
        .withColumn(
            "anomaly",
            F.greatest(
                F.least(F.col("mean") - F.col("usual"), max_anomaly), -max_anomaly
            ),
        )
        .withColumn(
            "temporada", F.avg("anomaly").over(station_window(F.trunc("dia", "month")))
        )
        .withColumns(
            {
                "ultimas_horas": trailing_mean_anomaly(3, 24),
                "ultimo_dia": trailing_mean_anomaly(24),
            }
        )
    )


def fit_anomaly_model(features: DataFrame) -> LinearModel:
    """Fit a linear model that predicts a station-hour's anomaly from its features. No fault labels are required."""
    return fit_residual_model(features, FEATURES, F.col("anomaly"))


def score_readings(
    readings: DataFrame, features: DataFrame, model: LinearModel, threshold: float = 6.0
) -> DataFrame:
    """Score each reading for faults.

    Adds the expected value (``esperado``), score (``puntuacion``), fault flag (``fallo``) and cause (``causa``).
    The score is never null. It is the maximum of four components, and the cause is the first above ``threshold``:

    - ``imposible``: the value is outside the valid air temperature range. This takes precedence over the others.
    - ``atasco``: how unlikely its run of equal values is, given the sensor's repeat probability.
    - ``pico``: how far its error spikes from those of both adjacent readings, in units of the sensor's typical step.
    - ``nivel``: its distance from the expected value, in robust standard deviations of the station's errors.
    """
    df = readings.select("id", *SERIES_KEY, "fecha", "valor")
    enriched = materialize(
        _with_sequence_features(materialize(_with_expected_values(df, features, model)))
    )
    in_range = F.col("valor").between(*TEMPERATURE_RANGE)
    step_in = F.col("step_in")
    step_out = F.col("step_out")
    log_prob_ratio = (
        (F.col("racha") - 1)
        * F.log("repeat_chance")
        / math.log(_PROBABILITY_AT_THRESHOLD)
    )
    scores = {
        "imposible": F.when(~in_range, _OUT_OF_RANGE_SCORE),
        "atasco": F.least(
            threshold * F.sqrt(log_prob_ratio), F.lit(_OUT_OF_RANGE_SCORE / 2)
        ),
        "pico": F.when(
            step_in * step_out < 0,
            F.least(F.abs(step_in), F.abs(step_out)) / F.col("usual_step"),
        ),
        "nivel": F.abs("error") / F.col("deviation"),
    }
    cause = F.coalesce(
        *(F.when(score > threshold, name) for name, score in scores.items())
    )
    return lookup_join(
        enriched, _sensor_baseline_stats(enriched), SERIES_KEY, derived_from=readings
    ).select(
        F.col("id").alias("observacion_id"),
        *df.columns[1:],
        "esperado",
        F.greatest(*scores.values()).alias("puntuacion"),
        cause.isNotNull().alias("fallo"),
        cause.alias("causa"),
    )


def _with_expected_values(
    readings: DataFrame, features: DataFrame, model: LinearModel
) -> DataFrame:
    """Add ``esperado``, the ``error`` of in-range values, and the robust ``deviation`` of the station's errors.

    For hours with no in-range values, the expected value falls back to the station's hour-of-day baseline.
    """
    median_abs_error = F.median(F.abs(F.col("mean") - F.col("esperado"))).over(
        Window.partitionBy("estacion_id")
    )
    robust_stddev = F.greatest(_MAD_TO_STDDEV * median_abs_error, F.lit(_MIN_DEVIATION))
    by_station = Load.of(features, ["estacion_id"]).deal(features, "estacion_id")
    expected = by_station.withColumn("esperado", model.predict(F.col("usual"))).select(
        "estacion_id", "hour", "esperado", robust_stddev.alias("deviation")
    )
    baselines = features.select(
        "estacion_id", (F.col("hour") % 24).alias("clock"), "usual"
    ).distinct()
    enriched = readings.withColumn("hour", to_hours(F.col("fecha"))).withColumn(
        "clock", F.col("hour") % 24
    )
    enriched = lookup_join(
        enriched, baselines, ["estacion_id", "clock"], "left", derived_from=readings
    )
    error = F.when(
        F.col("valor").between(*TEMPERATURE_RANGE), F.col("valor") - F.col("esperado")
    )
    return salted_join(enriched, expected, ["estacion_id", "hour"], "left").select(
        *readings.columns,
        F.coalesce("esperado", "usual").alias("esperado"),
        error.alias("error"),
        "deviation",
    )


def _with_sequence_features(readings: DataFrame) -> DataFrame:
    """Add the change in error from the previous reading (``step_in``) and to the next one (``step_out``).

    The same shuffle also computes ``racha``, the length of the reading's run of equal values.
    """

    def adjacent_error(side: str) -> Column:
        return F.when(
            F.abs(F.col(f"{side}.fecha") - F.col("fecha")) <= interval(_MAX_GAP),
            F.col(f"{side}.error"),
        )

    steps = {
        "step_in": F.col("error") - adjacent_error("previous"),
        "step_out": adjacent_error("next") - F.col("error"),
    }
    series = SlicedSeries.of(readings, SERIES_KEY, ["fecha", "id"]).with_adjacent(
        F.struct("fecha", "error")
    )
    enriched = series.with_columns(**steps).with_run(_MAX_GAP).rows()
    return enriched.withColumn("racha", F.col("racha.lecturas")).drop(
        "previous", "next"
    )


def _sensor_baseline_stats(readings: DataFrame) -> DataFrame:
    """Compute each sensor's typical step size (``usual_step``) and repeat probability (``repeat_chance``).

    Each run counts once regardless of length, so stuck runs barely inflate the probability.
    """
    clipped_step = F.when(
        F.col("step_in").isNotNull(),
        F.least(F.abs("step_in"), F.lit(_MAX_NORMAL_ANOMALY)),
    )
    row_weight = 1 / F.col("racha")
    repeat_runs = F.sum(F.when(F.col("racha") > 1, row_weight).otherwise(0))
    return readings.groupBy(*SERIES_KEY).agg(
        F.round(
            F.greatest(
                _MEAN_ABS_DEV_TO_STDDEV * F.avg(clipped_step), F.lit(_MIN_DEVIATION)
            ),
            6,
        ).alias("usual_step"),
        F.round((repeat_runs + 1) / (F.sum(row_weight) + 2), 9).alias("repeat_chance"),
    )
