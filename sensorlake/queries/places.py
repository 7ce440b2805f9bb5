"""Queries for station and reading locations, and temperature trends by location."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import trends
from sensorlake.operators.outliers import OutlierConfig
from sensorlake.plans import model_catalog
from sensorlake.plans.model_tables import copy_model
from sensorlake.plans.normalize import READING_VIEW, STATION_VIEW, create_view
from sensorlake.queries import DEFAULT_YEAR
from sensorlake.queries.shared_sql import (
    LOCATIONS_CTE,
    PLAUSIBLE_CTE,
    round_half_up_sql,
    judged,
)
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations joined to their municipality, zone and province; also creates the ``station_locations`` view."""
    return create_view(Dataset(spark, data_dir), STATION_VIEW)


STATION_LOCATIONS_SQL = f"WITH {LOCATIONS_CTE} SELECT * FROM locations"


def observation_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings joined to their station and location; also creates the ``observation_locations`` view."""
    return create_view(Dataset(spark, data_dir), READING_VIEW)


OBSERVATION_LOCATIONS_SQL = f"""
WITH {LOCATIONS_CTE} SELECT id AS observacion_id, locations.* FROM observaciones JOIN locations USING (estacion_id)
"""


def publish_model_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the model's tables and views to the catalog, then query the station inventory from a new session.

    If ``data_dir`` and ``out_dir`` are the same directory, the model is published in place. The catalog
    entries then reflect every subsequent load.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.is_at(data_dir):
        copy_model(data, warehouse)
    model_catalog.store_views(warehouse)
    reader_session = spark.newSession()
    model_catalog.attach(reader_session, warehouse.folder)
    return reader_session.sql(_STATION_INVENTORY_SQL)


_STATION_INVENTORY_SQL = """
WITH counts AS (SELECT estacion_id, count(*) AS lecturas FROM v_ubicacion_observacion GROUP BY estacion_id),
spans AS (
    SELECT estacion_id, count(DISTINCT sensor_id) AS sensores, min(fecha) AS primera, max(fecha) AS ultima
    FROM observaciones GROUP BY estacion_id)
SELECT estacion_id, estacion_nombre, municipio_nombre, zona_nombre, departamento_nombre,
       coalesce(lecturas, 0) AS lecturas, coalesce(sensores, 0) AS sensores, primera, ultima
FROM v_ubicacion_estacion LEFT JOIN counts USING (estacion_id) LEFT JOIN spans USING (estacion_id)
"""

PUBLISH_MODEL_CATALOG_SQL = f"""
WITH {LOCATIONS_CTE}
SELECT estacion_id, estacion_nombre, municipio_nombre, zona_nombre, departamento_nombre, count(id) AS lecturas,
       count(DISTINCT sensor_id) AS sensores, min(fecha) AS primera, max(fecha) AS ultima
FROM locations LEFT JOIN observaciones USING (estacion_id) GROUP BY ALL
"""


def monthly_trend(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    province: str = "VALDORÍA",
    zone: str = "RÍO TALVÉ",
) -> DataFrame:
    """Compute the monthly mean temperature and month-over-month change for one zone within one province."""
    return trends.monthly_trend(Dataset(spark, data_dir), year, province, zone)


MONTHLY_TREND_SQL = f"""
WITH {LOCATIONS_CTE}
SELECT zona_nombre, 2024 AS anio, month(fecha)::INT AS mes, rpad(monthname(min(fecha)), 9, ' ') AS nombre_mes,
       {round_half_up_sql("avg(valor)", 3)} AS temperatura_promedio,
       count(*) AS num_observaciones, count(DISTINCT estacion_id) AS num_estaciones,
       lag(avg(valor)) OVER (PARTITION BY zona_nombre ORDER BY mes) AS temperatura_mes_anterior,
       avg(valor) - temperatura_mes_anterior AS variacion_mensual,
       if(variacion_mensual > 1e-9, '↑', if(variacion_mensual < -1e-9, '↓', '→')) AS tendencia
FROM observaciones JOIN locations USING (estacion_id)
WHERE isfinite(valor) AND year(fecha) = 2024
  AND upper(departamento_nombre) = 'VALDORÍA' AND upper(zona_nombre) = 'RÍO TALVÉ'
GROUP BY zona_nombre, mes
"""


def clean_monthly_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the monthly trend per province and zone excluding outliers, alongside the raw mean."""
    return trends.clean_monthly_trend(Dataset(spark, data_dir), OutlierConfig(year))


CLEAN_MONTHLY_TREND_SQL = f"""
WITH {judged()}, {LOCATIONS_CTE}
SELECT departamento_id, zona_id, mes, count(*) AS lecturas, count(side) AS descartadas,
       avg(valor) AS promedio_bruto, avg(valor) FILTER (side IS NULL) AS promedio_limpio,
       promedio_limpio - lag(promedio_limpio) OVER (PARTITION BY departamento_id, zona_id ORDER BY mes)
           AS variacion_mensual
FROM judged JOIN locations USING (estacion_id) WHERE year(fecha) = 2024 GROUP BY 1, 2, 3
"""


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperatures to the municipality, zone, province and network levels."""
    return trends.location_rollup(Dataset(spark, data_dir))


LOCATION_ROLLUP_SQL = f"""
WITH {PLAUSIBLE_CTE}, {LOCATIONS_CTE},
levels AS (
    SELECT unnest(['municipio', 'zona', 'departamento', 'red']) AS nivel,
           unnest([municipio_id, zona_id, departamento_id, NULL]) AS lugar_id,
           unnest([municipio_nombre, zona_nombre, departamento_nombre, NULL]) AS lugar_nombre, estacion_id
    FROM locations)
SELECT nivel, lugar_id, lugar_nombre, date_trunc('month', fecha)::DATE AS mes, count(*) AS lecturas,
       count(DISTINCT estacion_id) AS estaciones, avg(valor) AS promedio, min(valor) AS minimo, max(valor) AS maximo
FROM plausible JOIN levels USING (estacion_id) GROUP BY ALL
"""


def zone_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily maximum and minimum temperatures, with the station and timestamp of each."""
    return trends.zone_daily_extremes(Dataset(spark, data_dir))


ZONE_DAILY_EXTREMES_SQL = f"""
WITH {PLAUSIBLE_CTE}, {LOCATIONS_CTE},
zoned AS (SELECT *, fecha::DATE AS dia FROM plausible JOIN locations USING (estacion_id)),
swings AS (
    SELECT zona_id, dia, avg(swing) AS amplitud_media
    FROM (SELECT zona_id, dia, estacion_id, max(valor) - min(valor) AS swing FROM zoned GROUP BY ALL) GROUP BY ALL)
SELECT zona_id, dia,
       max(valor) AS maximo, first(estacion_id ORDER BY valor DESC, fecha, estacion_id) AS estacion_maximo,
       first(fecha ORDER BY valor DESC, fecha) AS fecha_maximo,
       min(valor) AS minimo, first(estacion_id ORDER BY valor, fecha, estacion_id) AS estacion_minimo,
       first(fecha ORDER BY valor, fecha) AS fecha_minimo, amplitud_media
FROM zoned JOIN swings USING (zona_id, dia) GROUP BY ALL
"""


def station_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly series, adjusted for bias from changes in the set of reporting stations."""
    return trends.station_adjusted_trend(Dataset(spark, data_dir))
