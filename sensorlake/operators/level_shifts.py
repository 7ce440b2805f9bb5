"""Detect and correct persistent level shifts in station series, such as those from a relocation or a new sensor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.functions.numbers import FLOAT_TOLERANCE
from sensorlake.operators.grouping import first_per_group, union_by_name
from sensorlake.operators.neighbours import nearest_stations
from sensorlake.operators.prefilter import possible_matches
from sensorlake.operators.readings import station_days
from sensorlake.operators.skew import lookup_join
from sensorlake.operators.spatial import daily_anomalies, join_neighbour_days
from sensorlake.schemas import Model
from sensorlake.session import run_concurrently
from sensorlake.sources.scratch import materialize
from sensorlake.sources.tables import empty_dataframe

# A shift between two stations could come from either one. Two neighbours must agree to attribute it.
_MIN_WITNESSES = 2
# Minimum number of overlapping days for a neighbour to be used in estimating a segment's level.
_MIN_COMMON_DAYS = 8
# Window size in days at each end of a segment, used to detect a step locally.
_EDGE_DAYS = 15

_PAIR = ("estacion_id", "vecina_id")
# Per-station state accumulated across iterations: breakpoint dates and the corrections to add to earlier days.
_FOUND = "estacion_id string, cuts array<date>, corrections array<struct<stretch: date, size: double>>"


def find_best_splits(
    residuals: DataFrame,
    min_days: int = 40,
    min_segment_days: int = 15,
    taken: Column | bool = False,
) -> DataFrame:
    """Split each station's daily ``residuo`` into the two segments that minimize the squared error.

    Returns the second segment's start date (``desde``), both segment lengths, the difference in means
    (``salto``) and its t statistic (``puntuacion``). Ties go to the earliest split. Running sums give
    the error of every split in one pass. Days where ``taken`` is true are excluded as split points.
    """
    station_window = Window.partitionBy("estacion_id")
    preceding_window = station_window.orderBy("dia").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_days = F.col("days")
    n_before = F.col("dias_antes")
    n_after = F.col("dias_despues")
    shift = (F.col("total") - F.col("earlier")) / n_after - F.col("earlier") / n_before
    gain = F.col("gain")
    pooled_variance = F.greatest(
        (F.col("variance") * n_days - gain) / (n_days - 2), F.lit(FLOAT_TOLERANCE)
    )
    splits = (
        residuals.select(
            "estacion_id",
            F.col("dia").alias("desde"),
            F.lit(taken).alias("taken"),
            F.count("*").over(preceding_window).alias("dias_antes"),
            F.sum("residuo").over(preceding_window).alias("earlier"),
            F.count("*").over(station_window).alias("days"),
            F.sum("residuo").over(station_window).alias("total"),
            F.var_pop("residuo").over(station_window).alias("variance"),
        )
        .withColumn("dias_despues", n_days - n_before)
        .filter(
            (n_days >= min_days)
            & (F.least(n_before, n_after) >= min_segment_days)
            & ~F.col("taken")
        )
        .withColumns(
            {"salto": shift, "gain": shift * shift * n_before * n_after / n_days}
        )
        .withColumn("best", F.max(gain).over(station_window))
        .filter(gain >= F.col("best") - FLOAT_TOLERANCE)
    )
    return first_per_group(splits, ["estacion_id"], "desde").select(
        "estacion_id",
        "desde",
        n_before,
        n_after,
        "salto",
        F.sqrt(gain / pooled_variance).alias("puntuacion"),
    )


def detect_level_shifts(readings: DataFrame) -> DataFrame:
    """Find each station's most likely level shift relative to the network-wide mean anomaly."""
    days = materialize(daily_anomalies(readings))
    network_means = days.groupBy("dia").agg(F.avg("anomalia").alias("network"))
    joined = lookup_join(days, network_means, ["dia"], derived_from=days)
    return find_best_splits(
        joined.withColumn("residuo", F.col("anomalia") - F.col("network"))
    ).drop("puntuacion")


def homogenize_series(
    model: Model, neighbours: int = 6, min_shift: float = 0.8, min_score: float = 6.0
) -> DataFrame:
    """Return each station's daily mean (``observado``), its level-shift adjustment (``ajuste``) and their sum.

    Differencing nearby stations cancels out the weather, so any remaining step is artificial. Each
    iteration splits every station's series at its most significant step and aligns earlier segments
    with the last one, leaving recent days as measured. The next iteration compares the corrected series,
    revealing steps that were masked by a larger one. The loop ends when no step is confirmed, which is
    guaranteed because no breakpoint is used twice. ``saltos`` counts the shifts detected after each day.

    A station is re-evaluated only if its own series or a neighbour's changed in the previous iteration, since
    nothing else can affect its result. Daily means are materialized once and adjusted on read.
    """
    means = station_days(model["observaciones"]).select(
        "estacion_id", "dia", F.col("promedio").alias("observado")
    )
    days, pairs = run_concurrently(
        means.sparkSession,
        lambda: materialize(means),
        lambda: materialize(
            nearest_stations(model["estaciones"], neighbours).select(*_PAIR)
        ),
    )
    adjusted = F.col("observado") + F.col("ajuste")
    found, pending = (
        empty_dataframe(means.sparkSession, StructType.fromDDL(_FOUND)),
        pairs,
    )
    while True:
        station_ids = union_by_name(
            pending.select(F.col(side).alias("estacion_id")) for side in _PAIR
        )
        current_series = _apply_adjustments(
            possible_matches(days, station_ids, ["estacion_id"]), found
        )
        differences = materialize(
            _pair_differences(current_series.withColumn("value", adjusted), pending)
        )
        steps = materialize(_find_confirmed_steps(differences, min_shift, min_score))
        if steps.isEmpty():
            break
        found, pending = materialize(_append_steps(found, steps)), materialize(
            _filter_affected_pairs(pairs, steps)
        )
    shift_count = (
        F.dense_rank().over(
            Window.partitionBy("estacion_id").orderBy(F.desc("stretch"))
        )
        - 1
    )
    corrected = _apply_adjustments(days, found)
    return corrected.select(
        *means.columns,
        "ajuste",
        adjusted.alias("homogeneizado"),
        shift_count.alias("saltos"),
    )


def _apply_adjustments(days: DataFrame, found: DataFrame) -> DataFrame:
    """Add each day's adjustment (``ajuste``) and segment start date (``stretch``) from the steps in ``found``."""
    later_steps = F.filter("corrections", lambda step: step["stretch"] > F.col("dia"))
    correction = F.aggregate(
        later_steps, F.lit(0.0), lambda acc, step: acc + step["size"]
    )
    segment_start = F.array_max(
        F.filter("cuts", lambda break_date: break_date <= F.col("dia"))
    )
    return days.join(found, "estacion_id", "left").select(
        *days.columns,
        F.coalesce(correction, F.lit(0.0)).alias("ajuste"),
        segment_start.alias("stretch"),
    )


def _append_steps(found: DataFrame, steps: DataFrame) -> DataFrame:
    """Append one iteration's `_find_confirmed_steps` output to the accumulated state in ``found``."""
    updates = steps.select(
        "estacion_id",
        F.array("desde").alias("new_cuts"),
        F.col("steps").alias("new_corrections"),
    )
    merged = (
        F.coalesce(F.concat(name, f"new_{name}"), name, f"new_{name}").alias(name)
        for name in found.columns[1:]
    )
    return found.join(updates, "estacion_id", "full").select("estacion_id", *merged)


def _filter_affected_pairs(pairs: DataFrame, steps: DataFrame) -> DataFrame:
    """Keep all pairs for stations that appear in ``steps`` or have a neighbour that does."""
    shifted = steps.select("estacion_id")
    with_shifted_neighbour = pairs.join(
        shifted.toDF("vecina_id"), "vecina_id", "left_semi"
    ).select("estacion_id")
    return pairs.join(shifted.union(with_shifted_neighbour), "estacion_id", "left_semi")


def _segment_start_after_split() -> Column:
    """Return each day's segment start date after adding a breakpoint at ``desde``; null for the first segment."""
    return F.greatest("stretch", F.when(F.col("dia") >= F.col("desde"), F.col("desde")))


def _pair_differences(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the mean-centred difference (``residuo``) for each station-neighbour pair and overlapping day."""
    difference = F.col("value") - F.col("vecina")
    mean_difference = F.avg(difference).over(Window.partitionBy(*_PAIR))
    common_days = join_neighbour_days(pairs, days, "value").join(
        days, ["estacion_id", "dia"]
    )
    return common_days.select(
        *_PAIR, "dia", "stretch", (difference - mean_difference).alias("residuo")
    )


def _find_candidate_breakpoints(composite: DataFrame) -> DataFrame:
    """Find each station's best split, excluding existing breakpoints, and snap it to the sharpest nearby edge.

    Other shifts in the series can move the best split a few days away from the true breakpoint.
    """
    is_break = F.col("dia").eqNullSafe(F.col("stretch"))
    day_window = Window.partitionBy("estacion_id").orderBy("dia")
    before = day_window.rowsBetween(-_EDGE_DAYS, -1)
    after = day_window.rowsBetween(0, _EDGE_DAYS - 1)
    is_full = F.count("*").over(before) + F.count("*").over(after) == 2 * _EDGE_DAYS
    edges = composite.withColumn(
        "edge",
        F.when(is_full, F.avg("residuo").over(after) - F.avg("residuo").over(before)),
    )
    candidates = edges.join(find_best_splits(composite, taken=is_break), "estacion_id")
    candidates = candidates.filter(
        ~is_break & (F.abs(F.datediff("dia", "desde")) < _EDGE_DAYS)
    )
    sharpest_edges = first_per_group(
        candidates, ["estacion_id"], (F.col("edge") * F.signum("salto")).desc(), "dia"
    )
    return sharpest_edges.select(
        "estacion_id", F.col("dia").alias("desde"), "salto", "puntuacion"
    )


def _find_confirmed_steps(
    differences: DataFrame, min_shift: float, min_score: float
) -> DataFrame:
    """Return stations with a new step at ``desde`` confirmed by a majority of the neighbours whose data spans it.

    The step is located from the mean across neighbours, and its size is the median of the per-neighbour
    estimates (``seen``). It must be significant either over the whole series or over the surrounding days,
    where other shifts cannot mask it. All of a station's ``steps`` are re-estimated, since the new step
    biased the earlier estimates.
    """
    composite = differences.groupBy("estacion_id", "dia", "stretch").agg(
        F.avg("residuo").alias("residuo")
    )
    candidates = _find_candidate_breakpoints(composite)

    by_segment = Window.partitionBy(*_PAIR, "stretch").orderBy("dia")
    edges = {
        "head": F.lag("dia", _EDGE_DAYS).over(by_segment),
        "tail": F.lead("dia", _EDGE_DAYS).over(by_segment),
    }
    segments = (
        differences.join(candidates, "estacion_id")
        .withColumn("stretch", _segment_start_after_split())
        .withColumns(
            {
                edge: F.when(offset_day.isNull(), F.col("residuo"))
                for edge, offset_day in edges.items()
            }
        )
        .groupBy(*_PAIR, "desde", "salto", "puntuacion", "stretch")
        .agg(
            F.avg("residuo").alias("level"),
            F.count("*").alias("common_days"),
            *(F.avg(edge).alias(edge) for edge in edges),
            *(
                (F.var_samp(edge) / F.count(edge)).alias(f"{edge}_noise")
                for edge in edges
            ),
        )
        .filter(F.col("common_days") >= _MIN_COMMON_DAYS)
    )

    def lag_segment(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy(*_PAIR).orderBy("stretch"))

    def is_step(size_column: str, score: Column) -> Column:
        support_count = F.count_if(
            F.col(size_column) * F.signum("salto") >= min_shift / 2
        )
        has_quorum = (support_count >= _MIN_WITNESSES) & (
            2 * support_count > F.count("*")
        )
        return (
            has_quorum
            & (F.abs(F.median(size_column)) >= min_shift)
            & (F.median(score) >= min_score)
        )

    significant = is_step("seen", F.col("puntuacion")) | is_step(
        "seen_nearby", F.abs("seen_nearby") / F.col("noise")
    )
    confirmed = (F.col("stretch") == F.col("desde")) & F.col("clear")
    return (
        segments.withColumn("seen", F.col("level") - lag_segment("level"))
        .withColumn("seen_nearby", F.col("head") - lag_segment("tail"))
        .withColumn(
            "noise",
            F.sqrt(F.col("head_noise") + lag_segment("tail_noise") + FLOAT_TOLERANCE),
        )
        .filter(F.col("seen").isNotNull())
        .groupBy("estacion_id", "desde", "stretch")
        .agg(F.median("seen").alias("size"), significant.alias("clear"))
        .groupBy("estacion_id", "desde")
        .agg(
            F.collect_list(F.struct("stretch", "size")).alias("steps"),
            F.some(confirmed).alias("confirmed"),
        )
        .filter("confirmed")
    )
