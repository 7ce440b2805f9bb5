"""Coverage queries for the stored readings: gaps, reporting frequency and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import coverage
from sensorlake.plans.exports import save_report
from sensorlake.queries import DEFAULT_YEAR
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def missing_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """List the days of a year with no readings from any station, and save the list as CSV."""
    days = coverage.missing_days(
        Dataset(spark, data_dir)["observaciones"], date(year, 1, 1), date(year, 12, 31)
    )
    return save_report(
        days, Warehouse(spark, out_dir).path("dias_sin_lecturas")
    ).orderBy(*days.columns)


_CALENDAR_CTE = (
    "calendar AS (SELECT DATE '2024-01-01' + range::INT AS dia FROM range(366))"
)

MISSING_DAYS_SQL = f"""
WITH {_CALENDAR_CTE}
SELECT dia AS fecha_sin_observaciones FROM calendar EXCEPT SELECT fecha::DATE FROM observaciones
"""


def hourly_coverage(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the distribution of a year's readings and reporting stations by hour of day."""
    return coverage.hourly_coverage(Dataset(spark, data_dir)["observaciones"], year)


HOURLY_COVERAGE_SQL = """
SELECT range::INT AS hora, count(id) AS numero_observaciones, count(DISTINCT estacion_id) AS numero_estaciones,
       round(10000 * count(id) / nullif(sum(count(id)) OVER (), 0)) / 100 AS porcentaje_del_total
FROM range(24) LEFT JOIN observaciones ON hour(fecha) = range AND year(fecha) = 2024 GROUP BY range
"""


def station_gap_runs(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """List each station's outages in a year, as runs of consecutive days with no readings."""
    dataset = Dataset(spark, data_dir)
    return coverage.station_gap_runs(
        dataset["observaciones"],
        dataset["estaciones"],
        date(year, 1, 1),
        date(year, 12, 31),
    )


STATION_GAP_RUNS_SQL = f"""
WITH {_CALENDAR_CTE},
missing AS (
    SELECT id AS estacion_id, dia FROM estaciones, calendar
    EXCEPT SELECT estacion_id, fecha::DATE FROM observaciones)
SELECT estacion_id, min(dia) AS desde, max(dia) AS hasta, count(*)::INT AS dias
FROM (SELECT *, dia - row_number() OVER (PARTITION BY estacion_id ORDER BY dia)::INT AS run FROM missing)
GROUP BY estacion_id, run
"""


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sensor's most common reporting interval and compute the completeness of its series."""
    return coverage.station_completeness(Dataset(spark, data_dir)["observaciones"])


STATION_COMPLETENESS_SQL = """
WITH gaps AS (
    SELECT *, date_diff('second', lag(t) OVER (PARTITION BY estacion_id, sensor_id ORDER BY t), t) AS gap
    FROM (SELECT DISTINCT estacion_id, sensor_id, date_trunc('second', fecha) AS t FROM observaciones))
SELECT estacion_id, sensor_id, count(*) AS instantes, min(t) AS primera, max(t) AS ultima,
       first(gap ORDER BY times DESC, gap) AS intervalo_s, max(gap) AS mayor_hueco_s,
       date_diff('second', primera, ultima) // intervalo_s + 1 AS esperados, instantes / esperados AS completitud
FROM (SELECT *, count(gap) OVER (PARTITION BY estacion_id, sensor_id, gap) AS times FROM gaps)
GROUP BY estacion_id, sensor_id
"""


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of event-time order each station's readings were loaded."""
    return coverage.late_arrival_audit(Dataset(spark, data_dir)["observaciones"])


LATE_ARRIVAL_AUDIT_SQL = """
WITH delays AS (
    SELECT estacion_id, greatest(0, date_diff('second', fecha, max(fecha) OVER earlier)) AS delay
    FROM observaciones
    WINDOW earlier AS (PARTITION BY estacion_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT estacion_id, count(*) AS lecturas, count(*) FILTER (delay > 0) AS tardias,
       count(*) FILTER (delay > 86400) AS mas_de_un_dia, count(*) FILTER (delay > 604800) AS mas_de_una_semana,
       max(delay) AS retraso_maximo_s
FROM delays GROUP BY ALL
"""
