"""Queries for weekly and daily cycles, warm spells and level shifts."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import level_shifts, patterns
from sensorlake.queries.shared_sql import LOCATIONS_CTE, STATION_DAYS_CTE
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature and reading count per zone, weekday and hour."""
    return patterns.weekday_hour_profile(Dataset(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {LOCATIONS_CTE}
SELECT zona_id, zona_nombre, dayofweek(fecha)::INT AS dia_semana, hour(fecha)::INT AS hora,
       avg(valor) AS temperatura_promedio, count(*) AS num_observaciones
FROM observaciones JOIN locations USING (estacion_id) WHERE isfinite(valor) GROUP BY ALL
"""


def cyclic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weekday-hour mean with its zone's mean and add moving averages over weekdays and hours."""
    return patterns.cyclic_patterns(Dataset(spark, data_dir))


CYCLIC_PATTERNS_SQL = f"""
SELECT * EXCLUDE (zona_id, t), avg(t) OVER z AS promedio_general, t - promedio_general AS diferencia_promedio,
       if(stddev_samp(t) OVER z >= 1e-9, diferencia_promedio / stddev_samp(t) OVER z, NULL) AS z_score,
       list_avg([lag(t) OVER d, t, lead(t) OVER d]) AS promedio_movil_dia,
       list_avg([lag(t) OVER h, t, lead(t) OVER h]) AS promedio_movil_hora
FROM (SELECT *, temperatura_promedio AS t FROM ({WEEKDAY_HOUR_PROFILE_SQL}))
WINDOW z AS (PARTITION BY zona_id), d AS (PARTITION BY zona_id, hora ORDER BY dia_semana),
       h AS (PARTITION BY zona_id, dia_semana ORDER BY hora)
"""


def fit_station_cycles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store each station's daily temperature cycle, which gives an expected value for any hour."""
    cycles_df = patterns.fit_station_cycles(Dataset(spark, data_dir)["observaciones"])
    return Warehouse(spark, out_dir).table("ciclos_diarios").replace(cycles_df)


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days whose mean exceeds the station's 90th percentile."""
    return patterns.find_warm_spells(Dataset(spark, data_dir)["observaciones"])


WARM_SPELLS_SQL = f"""
WITH {STATION_DAYS_CTE},
thresholds AS (SELECT estacion_id, quantile_cont(promedio, 0.9) AS umbral FROM station_days GROUP BY ALL),
warm AS (
    SELECT *, dia - row_number() OVER (PARTITION BY estacion_id ORDER BY dia)::INT AS run
    FROM station_days JOIN thresholds USING (estacion_id) WHERE promedio - umbral > 1e-9)
SELECT estacion_id, min(dia) AS desde, max(dia) AS hasta, count(*)::INT AS dias, umbral,
       max(promedio) AS promedio_maximo
FROM warm GROUP BY estacion_id, umbral, run HAVING dias >= 3
"""


def detect_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely date of a level shift for each station, relative to the rest of the network."""
    return level_shifts.detect_level_shifts(Dataset(spark, data_dir)["observaciones"])


DETECT_LEVEL_SHIFTS_SQL = f"""
WITH {STATION_DAYS_CTE},
anomalies AS (SELECT *, promedio - avg(promedio) OVER (PARTITION BY estacion_id) AS a FROM station_days),
splits AS (
    SELECT estacion_id, dia AS desde, count(*) OVER earlier AS dias_antes, count(*) OVER later AS dias_despues,
           avg(r) OVER later - avg(r) OVER earlier AS salto,
           dias_antes * var_pop(r) OVER earlier + dias_despues * var_pop(r) OVER later AS squares
    FROM (SELECT *, a - avg(a) OVER (PARTITION BY dia) AS r FROM anomalies)
    WINDOW earlier AS (PARTITION BY estacion_id ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY estacion_id ORDER BY dia ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT DISTINCT ON (estacion_id) * EXCLUDE (squares) FROM splits
WHERE least(dias_antes, dias_despues) >= 15 AND dias_antes + dias_despues >= 40
QUALIFY squares <= min(squares) OVER (PARTITION BY estacion_id) + 1e-9 ORDER BY desde
"""


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove artificial level shifts from each station's daily series by iterative comparison with its neighbours."""
    return level_shifts.homogenize_series(Dataset(spark, data_dir))
