"""Quality control flags and daily statistics.

Four checks run in sequence, each on the readings that passed the previous checks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import day_of, interval, month_of
from sensorlake.operators.faults import STUCK_GAP, STUCK_READINGS, STUCK_SPAN
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.ordered import SlicedSeries
from sensorlake.operators.outliers import (
    OutlierConfig,
    classify_by_fences,
    with_fence_limits,
)
from sensorlake.operators.quantiles import aggregate_with_quantiles
from sensorlake.operators.readings import SERIES_KEY, plausible
from sensorlake.operators.skew import repartition_for_aggregation, lookup_join
from sensorlake.schemas import TEMPERATURE_RANGE
from sensorlake.sources.scratch import materialize

OUT_OF_RANGE = "fuera_de_rango"
SUPERSEDED = "sustituida"
STUCK = "atascada"
OUTLYING = "atipica"
VALID = "valida"

# Maps each flag to its count column in the daily table.
_FLAG_COUNT_COLUMNS = {
    OUT_OF_RANGE: OUT_OF_RANGE,
    **{flag: f"{flag}s" for flag in (SUPERSEDED, STUCK, OUTLYING, VALID)},
}


def flag_readings(
    readings: DataFrame, iqr_multiplier: float = OutlierConfig.fence
) -> DataFrame:
    """Return all readings with an added ``marca`` column holding the first quality flag that applies.

    - `OUT_OF_RANGE`: the value is not a plausible air temperature.
    - `SUPERSEDED`: the sensor has another reading with the same timestamp and a higher id.
    - `STUCK`: the reading is part of a stuck sensor run (see `find_stuck_sensor_runs`).
    - `OUTLYING`: the value is outside the IQR fences for its station and calendar month.
    - `VALID`: the reading passed all checks.
    """
    is_unflagged = F.col("marca").isNull()

    def with_flag(df: DataFrame, condition: Column, flag: str) -> DataFrame:
        return df.select(*readings.columns, F.when(condition, flag).alias("marca"))

    out_of_range_df = readings.filter(
        ~F.col("valor").between(*TEMPERATURE_RANGE) | F.col("valor").isNull()
    )
    checked_df = materialize(_flag_by_sequence(plausible(readings)))

    month_keys = ["estacion_id", "mes"]
    unflagged_df = checked_df.filter(is_unflagged).withColumn(
        "mes", month_of(F.col("fecha"))
    )
    fences_df = with_fence_limits(
        aggregate_with_quantiles(
            unflagged_df, month_keys, "valor", {"q1": 0.25, "q3": 0.75}
        ),
        iqr_multiplier,
    )
    classified_df = with_flag(
        lookup_join(unflagged_df, fences_df, month_keys, derived_from=readings),
        classify_by_fences().isNotNull(),
        OUTLYING,
    )
    return union_by_name(
        [
            with_flag(out_of_range_df, F.lit(True), OUT_OF_RANGE),
            checked_df.filter(~is_unflagged),
            classified_df.fillna(VALID, "marca"),
        ]
    )


def _flag_by_sequence(readings: DataFrame) -> DataFrame:
    """Add a ``marca`` column set to `SUPERSEDED`, `STUCK` or null. Both checks share a single shuffle."""
    series = (
        SlicedSeries.of(readings, SERIES_KEY, ["fecha", "id"])
        .with_adjacent(F.col("fecha"))
        .with_columns(superseded=F.col("next").eqNullSafe(F.col("fecha")))
        .with_run(STUCK_GAP, apart=["superseded"])
    )
    run = F.col("racha")
    is_stuck = (run["lecturas"] >= STUCK_READINGS) & (
        run["hasta"] - run["desde"] >= interval(STUCK_SPAN)
    )
    flag = F.when(F.col("superseded"), SUPERSEDED).when(is_stuck, STUCK)
    return series.rows().select(*readings.columns, flag.alias("marca"))


def daily_quality_stats(flagged_df: DataFrame) -> DataFrame:
    """Compute flag counts per station and day, plus the hours covered, mean, min and max of the valid readings.

    The daily mean averages the hourly means, so each hour has equal weight regardless of its reading count.
    """
    valid_value = F.when(F.col("marca") == VALID, F.col("valor"))
    partitioned_df = repartition_for_aggregation(
        flagged_df.withColumn("dia", day_of(F.col("fecha"))), ["estacion_id", "dia"]
    )
    hourly_df = partitioned_df.groupBy("estacion_id", "dia", F.hour("fecha")).agg(
        *(
            F.count_if(F.col("marca") == flag).alias(name)
            for flag, name in _FLAG_COUNT_COLUMNS.items()
        ),
        F.avg(valid_value).alias("promedio"),
        F.min(valid_value).alias("minimo"),
        F.max(valid_value).alias("maximo"),
    )
    return hourly_df.groupBy("estacion_id", "dia").agg(
        *(F.sum(name).alias(name) for name in _FLAG_COUNT_COLUMNS.values()),
        F.count("promedio").alias("horas"),
        F.avg("promedio").alias("promedio"),
        F.min("minimo").alias("minimo"),
        F.max("maximo").alias("maximo"),
    )
