"""Outlier detection using IQR fences and z-scores, computed per station and month across all sensors."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import exceeds, round_half_up
from sensorlake.functions.times import in_year
from sensorlake.operators.grouping import union_by_name, top_per_group
from sensorlake.operators.locations import with_location
from sensorlake.operators.ordered import find_reading_runs
from sensorlake.operators.prefilter import possible_matches
from sensorlake.operators.quantiles import (
    aggregate_counted_values,
    aggregate_with_quantiles,
)
from sensorlake.operators.readings import SERIES_KEY, filter_finite, filter_by_year
from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import Model
from sensorlake.sources.timeseries import MONTH_COLUMN

LOW = "Outlier bajo"
HIGH = "Outlier alto"
WITHIN_FENCES = "Normal"

STATION_MONTH = ("estacion_id", "mes")

# Dimension tables that provide the station and sensor names.
PARENTS = ("estaciones", "sensores")

_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class OutlierConfig:
    """Outlier detection settings: the baseline ``year``, the IQR multiplier ``fence`` and the z-score threshold."""

    year: int
    fence: float = 1.5
    z_limit: float = 3.0


def with_month_number(readings: DataFrame) -> DataFrame:
    """Filter to finite readings and add the month number (1-12) as ``mes``."""
    return filter_finite(readings).withColumn("mes", F.month("fecha"))


def filter_by_month_numbers(
    readings: DataFrame, months: Iterable[int | str]
) -> DataFrame:
    """Filter readings to the given months of any year, with partition pruning if the table is partitioned by month."""
    return readings.filter(
        F.month(MONTH_COLUMN if MONTH_COLUMN in readings.columns else "fecha").isin(
            sorted(map(int, months))
        )
    )


def station_month_stats(readings: DataFrame, year: int) -> DataFrame:
    """Compute the mean, sample standard deviation, min, max and exact quartiles per station and month of ``year``."""
    return aggregate_with_quantiles(
        with_month_number(filter_by_year(readings, year)).select(
            *STATION_MONTH, "valor"
        ),
        STATION_MONTH,
        "valor",
        _QUARTILES,
        F.avg("valor").alias("promedio"),
        F.stddev_samp("valor").alias("desviacion_estandar"),
        F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"),
    )


def value_counts(readings: DataFrame, year: int) -> DataFrame:
    """Count the occurrences of each finite ``valor`` per station and month of ``year``, as ``lecturas``."""
    grouped = with_month_number(filter_by_year(readings, year)).groupBy(
        *STATION_MONTH, "valor"
    )
    return grouped.agg(F.count("*").alias("lecturas"))


def merge_value_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two `value_counts` results by summing their counts."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*STATION_MONTH, "valor")
        .agg(F.sum("lecturas").alias("lecturas"))
    )


def month_stats_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute `station_month_stats` from the output of `value_counts`."""
    value = F.col("valor")
    weight = F.col("lecturas")
    total_count = F.sum("lecturas")
    mean = F.sum(weight * value) / total_count
    # Derive the weighted sum of squared deviations from two covariances. Summing raw squares would lose
    # a small variance to rounding error.
    sum_squared_deviations = F.count("*") * (
        F.covar_pop(weight * value, value) - mean * F.covar_pop(weight, value)
    )
    return aggregate_counted_values(
        counts_df,
        STATION_MONTH,
        "valor",
        "lecturas",
        _QUARTILES,
        mean.alias("promedio"),
        F.sqrt(F.try_divide(F.abs(sum_squared_deviations), total_count - 1)).alias(
            "desviacion_estandar"
        ),
        F.min(value).alias("minimo"),
        F.max(value).alias("maximo"),
    )


def with_fence_limits(quartiles_df: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Add ``limite_inferior`` and ``limite_superior``, ``iqr_multiplier`` IQRs below ``q1`` and above ``q3``."""
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    return quartiles_df.withColumns(
        {
            "limite_inferior": F.col("q1") - margin,
            "limite_superior": F.col("q3") + margin,
        }
    )


def monthly_fences(readings: DataFrame, test: OutlierConfig) -> DataFrame:
    """Compute `station_month_stats` for the baseline year and add the IQR fences."""
    return with_fence_limits(station_month_stats(readings, test.year), test.fence)


def classify_by_fences() -> Column:
    """Classify a reading joined to its fences as `LOW` or `HIGH`, or null if it is within them."""
    value = F.col("valor")
    return F.when(exceeds(F.col("limite_inferior"), value), LOW).when(
        exceeds(value, F.col("limite_superior")), HIGH
    )


def _with_fences(
    readings: DataFrame, fences_df: DataFrame, derived_from: DataFrame | None = None
) -> DataFrame:
    source_df = readings if derived_from is None else derived_from
    return lookup_join(
        with_month_number(readings), fences_df, STATION_MONTH, derived_from=source_df
    )


def _select_outliers(df: DataFrame, test: OutlierConfig) -> DataFrame:
    abs_deviation = F.abs(F.col("valor") - F.col("promedio"))
    z_score = F.when(
        F.col("minimo") < F.col("maximo"),
        F.try_divide(abs_deviation, "desviacion_estandar"),
    )
    outlier_type = F.coalesce(
        classify_by_fences(), F.when(exceeds(z_score, test.z_limit), WITHIN_FENCES)
    )
    scored_df = df.withColumns({"z_score": z_score, "tipo_outlier": outlier_type})
    return scored_df.filter(F.col("tipo_outlier").isNotNull()).withColumnRenamed(
        "id", "observacion_id"
    )


def find_candidate_outliers(
    readings: DataFrame, counts_df: DataFrame, stats_df: DataFrame, test: OutlierConfig
) -> DataFrame:
    """Return all outliers according to ``stats_df``, plus some false positives, without shuffling the readings.

    Classification depends only on station, month and value, so it runs on the `value_counts` instead of the readings.
    The counts do not cover other years; those readings are kept if their station and month have statistics.
    """
    value = F.col("valor")
    fences_df = with_fence_limits(stats_df, test.fence)
    outliers_df = _select_outliers(
        lookup_join(counts_df, fences_df, STATION_MONTH), test
    )
    filter_keys_df = union_by_name(
        [
            outliers_df.select(*STATION_MONTH, value.alias("counted")),
            stats_df.select(*STATION_MONTH),
        ]
    )
    keyed_df = with_month_number(readings).withColumn(
        "counted", F.when(in_year(F.col("fecha"), test.year), value)
    )
    return possible_matches(keyed_df, filter_keys_df, filter_keys_df.columns).drop(
        "mes", "counted"
    )


def _name_lookup(model: Model, table: str, entity: str) -> DataFrame:
    return model[table].select(
        F.col("id").alias(f"{entity}_id"), F.col("nombre").alias(f"{entity}_nombre")
    )


def classify_outliers(
    model: Model,
    test: OutlierConfig,
    stats_df: DataFrame | None = None,
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Return readings outside their fences or with a high z-score, enriched with names and baseline statistics.

    Readings flagged only by z-score are labelled `WITHIN_FENCES`. Readings from any year are compared with the same
    month (``mes``) of the baseline year, and are dropped if their station has no statistics for that month. Unknown
    stations and sensors get null names.

    The `station_month_stats` are computed from the model's readings unless ``stats_df`` is given. If it was computed
    from more readings than the model contains, pass those readings as ``derived_from`` (see `lookup_join`).
    """
    readings = model["observaciones"]
    fences_df = (
        monthly_fences(readings, test)
        if stats_df is None
        else with_fence_limits(stats_df, test.fence)
    )
    named_fences_df = fences_df.join(
        _name_lookup(model, "estaciones", "estacion"), "estacion_id", "left"
    )
    outliers_df = _select_outliers(
        _with_fences(readings, named_fences_df, derived_from), test
    )
    return lookup_join(
        outliers_df, _name_lookup(model, "sensores", "sensor"), ["sensor_id"], "left"
    ).select(
        "observacion_id",
        "estacion_id",
        "estacion_nombre",
        "sensor_id",
        "sensor_nombre",
        "fecha",
        "valor",
        "unidad_medida",
        "tipo_outlier",
        *(
            round_half_up(F.col(name), 3).alias(name)
            for name in ("limite_inferior", "promedio", "limite_superior")
        ),
        F.col("q1").alias("percentil_25"),
        F.col("q3").alias("percentil_75"),
        "desviacion_estandar",
        "z_score",
        "mes",
    )


def with_current_names(outliers_df: DataFrame, model: Model) -> DataFrame:
    """Refresh the station and sensor names in stored `classify_outliers` results from the current model."""
    refreshed_df = outliers_df.drop("estacion_nombre", "sensor_nombre")
    for table, entity in zip(PARENTS, ("estacion", "sensor")):
        refreshed_df = lookup_join(
            refreshed_df, _name_lookup(model, table, entity), [f"{entity}_id"], "left"
        )
    return refreshed_df.select(*outliers_df.columns)


def diff_classifications(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return readings whose classification changed, with the old (``tipo_antes``) and new (``tipo_despues``) type."""
    join_keys = ["observacion_id", "estacion_id", "fecha", "valor"]
    return (
        before_df.select(*join_keys, F.col("tipo_outlier").alias("tipo_antes"))
        .join(
            after_df.select(*join_keys, F.col("tipo_outlier").alias("tipo_despues")),
            join_keys,
            "full",
        )
        .filter(~F.col("tipo_antes").eqNullSafe(F.col("tipo_despues")))
    )


def filter_known_series(outliers_df: DataFrame) -> DataFrame:
    """Filter `classify_outliers` results to known stations and sensors, and drop ``mes`` for reporting."""
    return outliers_df.dropna(subset=["estacion_nombre", "sensor_nombre"]).drop("mes")


def outliers(model: Model, test: OutlierConfig) -> DataFrame:
    """Build the outlier report for a model without storing it."""
    return filter_known_series(classify_outliers(model, test))


def outlier_frequency(snapshot_df: DataFrame) -> DataFrame:
    """Count outliers by type and exact value, most frequent first."""
    counts_df = snapshot_df.groupBy("tipo_outlier", "valor").agg(
        F.count("*").alias("total")
    )
    return counts_df.orderBy(F.desc("total"), "tipo_outlier", "valor")


def fence_counts(readings: DataFrame, test: OutlierConfig) -> DataFrame:
    """Aggregate readings and IQR outliers per station and month.

    Returns the count (``lecturas``), sum (``suma``), outlier count (``atipicas``) and sum excluding outliers
    (``suma_limpia``).
    """
    return (
        _with_fences(
            filter_by_year(readings, test.year), monthly_fences(readings, test)
        )
        .withColumn("tipo_outlier", classify_by_fences())
        .groupBy(*STATION_MONTH)
        .agg(
            F.count("*").alias("lecturas"),
            F.sum("valor").alias("suma"),
            F.count("tipo_outlier").alias("atipicas"),
            F.sum(F.when(F.col("tipo_outlier").isNull(), F.col("valor"))).alias(
                "suma_limpia"
            ),
        )
    )


def outlier_episodes(
    readings: DataFrame,
    test: OutlierConfig,
    max_gap: timedelta = timedelta(hours=6),
    min_readings: int = 2,
) -> DataFrame:
    """Find each sensor's runs of consecutive readings outside the same fence, with each run's most extreme value."""

    def with_label(df: DataFrame) -> DataFrame:
        return _with_fences(df, monthly_fences(readings, test)).withColumn(
            "label", classify_by_fences()
        )

    return find_reading_runs(
        filter_finite(filter_by_year(readings, test.year)),
        SERIES_KEY,
        with_label,
        max_gap,
        min_readings,
    ).select(
        "primera_id",
        *SERIES_KEY,
        F.col("label").alias("tipo_outlier"),
        "desde",
        "hasta",
        "lecturas",
        F.when(F.col("label") == LOW, F.col("minimo"))
        .otherwise(F.col("maximo"))
        .alias("valor_extremo"),
    )


def station_outlier_ranking(
    model: Model, test: OutlierConfig, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` stations in each zone, ranked by the fraction of readings outside their fences."""
    rates_df = (
        fence_counts(model["observaciones"], test)
        .groupBy("estacion_id")
        .agg(F.sum("lecturas").alias("lecturas"), F.sum("atipicas").alias("atipicas"))
        .filter(F.col("atipicas") > 0)
        .withColumn("proporcion", F.col("atipicas") / F.col("lecturas"))
    )
    order_by = [F.desc("proporcion"), "estacion_id"]
    return top_per_group(
        with_location(rates_df, model, "zona"), ["zona_id"], order_by, top_n, "puesto"
    ).select(
        "zona_id",
        "zona_nombre",
        "puesto",
        "estacion_id",
        "estacion_nombre",
        "lecturas",
        "atipicas",
        "proporcion",
    )
