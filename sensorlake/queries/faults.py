"""Queries that detect conflicting readings, stuck sensors, spikes and disagreement between a station's sensors."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import faults
from sensorlake.operators.quality_control import daily_quality_stats, flag_readings
from sensorlake.queries.shared_sql import PLAUSIBLE_CTE
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY estacion_id, sensor_id ORDER BY fecha, id)"


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where a sensor reports conflicting values, which deduplication does not remove."""
    return faults.find_conflicting_readings(Dataset(spark, data_dir)["observaciones"])


CONFLICTING_READINGS_SQL = """
SELECT estacion_id, sensor_id, fecha, count(*) AS lecturas, count(DISTINCT valor) AS valores,
       min(valor) AS minimo, max(valor) AS maximo, arg_max(valor, id) AS ultimo_valor
FROM observaciones WHERE isfinite(valor) GROUP BY ALL HAVING valores > 1
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three hours in which a sensor reported a constant value."""
    return faults.find_stuck_sensor_runs(Dataset(spark, data_dir)["observaciones"])


STUCK_SENSOR_RUNS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(valor = lag(valor) OVER w AND fecha <= lag(fecha) OVER w + INTERVAL 6 HOUR, false) AS continues
    FROM observaciones WHERE isfinite(valor) {_SERIES_WINDOW})
SELECT first(id ORDER BY fecha, id) AS primera_id, estacion_id, sensor_id, valor,
       min(fecha) AS desde, max(fecha) AS hasta, count(*) AS lecturas
FROM (SELECT *, sum((NOT continues)::INT) OVER w AS run FROM marked {_SERIES_WINDOW})
GROUP BY estacion_id, sensor_id, valor, run HAVING lecturas >= 3 AND hasta >= desde + INTERVAL 3 HOUR
"""


def spike_readings(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Find readings more than ``threshold`` above or below both the previous and the next reading."""
    return faults.detect_spikes(Dataset(spark, data_dir)["observaciones"], threshold)


SPIKE_READINGS_SQL = f"""
SELECT id AS observacion_id, estacion_id, sensor_id, fecha, valor, lag(valor) OVER w AS valor_anterior,
       lead(valor) OVER w AS valor_siguiente, valor - (valor_anterior + valor_siguiente) / 2 AS salto
FROM observaciones WHERE isfinite(valor) {_SERIES_WINDOW}
QUALIFY lag(fecha) OVER w >= fecha - INTERVAL 3 HOUR AND lead(fecha) OVER w <= fecha + INTERVAL 3 HOUR
    AND abs(valor - valor_anterior) - 5 > 1e-9 AND abs(valor - valor_siguiente) - 5 > 1e-9
    AND sign(valor - valor_anterior) = sign(valor - valor_siguiente)
"""


def sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sensors of a station agree well enough to be pooled."""
    return faults.sensor_agreement(Dataset(spark, data_dir)["observaciones"])


SENSOR_AGREEMENT_SQL = f"""
WITH {PLAUSIBLE_CTE},
instants AS (SELECT estacion_id, sensor_id, epoch_us(fecha) AS t, avg(valor) AS valor FROM plausible GROUP BY ALL),
paired AS (
    SELECT a.estacion_id, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
           first(a.valor - b.valor ORDER BY abs(a.t - b.t), b.t) AS difference
    FROM instants a JOIN instants b
      ON a.estacion_id = b.estacion_id AND a.sensor_id < b.sensor_id AND abs(a.t - b.t) <= 300000000
    GROUP BY 1, 2, 3, a.t)
SELECT estacion_id, sensor_a, sensor_b, count(*) AS pares, avg(difference) AS sesgo,
       avg(abs(difference)) AS error_medio, max(abs(difference)) AS error_maximo
FROM paired GROUP BY ALL
"""


def run_quality_control(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag each reading as out of range, superseded, stuck, outlier or valid, and aggregate by station and day.

    Writes the flagged readings to ``lecturas_marcadas`` and the daily statistics to ``dias_controlados``.
    """
    warehouse = Warehouse(spark, out_dir)
    flagged_df = flag_readings(Dataset(spark, data_dir)["observaciones"])
    stored_df = warehouse.table("lecturas_marcadas").replace(flagged_df)
    return warehouse.table("dias_controlados").replace(daily_quality_stats(stored_df))


RUN_QUALITY_CONTROL_SQL = f"""
WITH {PLAUSIBLE_CTE},
latest AS (SELECT * FROM plausible QUALIFY id = max(id) OVER (PARTITION BY estacion_id, sensor_id, fecha)),
marked AS (
    SELECT *, coalesce(valor = lag(valor) OVER w AND fecha <= lag(fecha) OVER w + INTERVAL 6 HOUR, false) AS continues
    FROM latest {_SERIES_WINDOW}),
moving AS (
    SELECT * FROM (SELECT *, sum((NOT continues)::INT) OVER w AS run FROM marked {_SERIES_WINDOW})
    WINDOW r AS (PARTITION BY estacion_id, sensor_id, run)
    QUALIFY count(*) OVER r < 3 OR max(fecha) OVER r < min(fecha) OVER r + INTERVAL 3 HOUR),
valid AS (
    SELECT id, quantile_cont(valor, 0.25) OVER m AS q1, quantile_cont(valor, 0.75) OVER m AS q3 FROM moving
    WINDOW m AS (PARTITION BY estacion_id, date_trunc('month', fecha))
    QUALIFY greatest(q1 - valor, valor - q3) - 1.5 * (q3 - q1) <= 1e-9),
hours AS (
    SELECT o.estacion_id, date_trunc('hour', o.fecha) AS hour, count(*) AS n, count(plausible.id) AS in_range,
           count(latest.id) AS current, count(moving.id) AS unstuck, count(valid.id) AS passed,
           list(o.valor) FILTER (valid.id IS NOT NULL) AS good
    FROM observaciones o LEFT JOIN plausible ON plausible.id = o.id LEFT JOIN latest ON latest.id = o.id
    LEFT JOIN moving ON moving.id = o.id LEFT JOIN valid ON valid.id = o.id GROUP BY ALL)
SELECT estacion_id, hour::DATE AS dia, sum(n - in_range)::BIGINT AS fuera_de_rango,
       sum(in_range - current)::BIGINT AS sustituidas, sum(current - unstuck)::BIGINT AS atascadas,
       sum(unstuck - passed)::BIGINT AS atipicas, sum(passed)::BIGINT AS validas, count(good) AS horas,
       avg(list_avg(good)) AS promedio, min(list_min(good)) AS minimo, max(list_max(good)) AS maximo
FROM hours GROUP BY ALL
"""
