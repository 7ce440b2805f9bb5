"""Spatial queries: nearest stations, neighbour comparisons and gridded temperatures."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import neighbours, spatial
from sensorlake.operators.spatial import NEIGHBOUR_RADIUS_KM
from sensorlake.queries.shared_sql import PLAUSIBLE_CTE, STATION_DAYS_CTE
from sensorlake.sources.dataset import Dataset

_HAVERSINE_EXPR = """2 * 6371 * asin(sqrt(least(1, sin(radians(a.latitud - b.latitud) / 2) ^ 2
    + cos(radians(a.latitud)) * cos(radians(b.latitud)) * sin(radians(a.longitud - b.longitud) / 2) ^ 2)))"""

_GEOLOCATED_STATIONS_CTE = "placed AS (SELECT * FROM estaciones WHERE abs(latitud) <= 90 AND abs(longitud) <= 180)"

_DISTANCES_CTE = f"""{_GEOLOCATED_STATIONS_CTE},
distances AS (
    SELECT a.id AS estacion_id, b.id AS vecina_id, {_HAVERSINE_EXPR} AS distancia_km
    FROM placed a JOIN placed b ON a.id <> b.id)"""


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each station's nearest neighbours, for use as fallback or reference stations."""
    return neighbours.nearest_stations(Dataset(spark, data_dir)["estaciones"], count)


NEAREST_STATIONS_SQL = f"""
WITH {_DISTANCES_CTE}
SELECT estacion_id,
       row_number() OVER (PARTITION BY estacion_id ORDER BY round(distancia_km, 6), vecina_id)::INT AS puesto,
       vecina_id, distancia_km
FROM distances QUALIFY puesto <= 3
"""


def neighbour_check(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Flag station-days that deviate from nearby stations, to distinguish sensor faults from real weather."""
    return spatial.neighbour_check(Dataset(spark, data_dir), radius_km)


NEIGHBOUR_CHECK_SQL = f"""
WITH {STATION_DAYS_CTE}, {_DISTANCES_CTE},
anomalies AS (SELECT *, promedio - avg(promedio) OVER (PARTITION BY estacion_id) AS anomalia FROM station_days)
SELECT a.estacion_id, a.dia, a.anomalia, count(*) AS vecinas, median(b.anomalia) AS anomalia_vecinas,
       a.anomalia - anomalia_vecinas AS diferencia, abs(diferencia) - 3 > 1e-9 AS sospechoso
FROM anomalies a JOIN distances USING (estacion_id) JOIN anomalies b ON b.estacion_id = vecina_id AND b.dia = a.dia
WHERE distancia_km <= 30 GROUP BY 1, 2, 3 HAVING vecinas >= 3
"""


def neighbour_correlation(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute the correlation of daily mean temperatures for each pair of nearby stations."""
    return spatial.neighbour_correlation(Dataset(spark, data_dir), radius_km)


NEIGHBOUR_CORRELATION_SQL = f"""
WITH {STATION_DAYS_CTE}, {_DISTANCES_CTE}
SELECT a.estacion_id AS estacion_a, vecina_id AS estacion_b, distancia_km, count(*) AS dias,
       if(least(stddev_samp(a.promedio), stddev_samp(b.promedio)) >= 1e-9, corr(a.promedio, b.promedio), NULL)
           AS correlacion,
       avg(a.promedio - b.promedio) AS diferencia_media
FROM station_days a JOIN distances USING (estacion_id)
JOIN station_days b ON b.estacion_id = vecina_id AND b.dia = a.dia
WHERE distancia_km <= 30 AND a.estacion_id < vecina_id GROUP BY 1, 2, 3 HAVING dias >= 10
"""


def temperature_grid(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Interpolate monthly station mean temperatures onto a 0.1-degree grid."""
    return spatial.temperature_grid(Dataset(spark, data_dir), radius_km)


TEMPERATURE_GRID_SQL = f"""
WITH {PLAUSIBLE_CTE}, {_GEOLOCATED_STATIONS_CTE},
means AS (
    SELECT estacion_id, date_trunc('month', fecha)::DATE AS mes, avg(valor) AS mean FROM plausible GROUP BY ALL),
grid AS (
    SELECT id, fila::INT AS fila, range::INT AS columna, fila / 10 AS latitud, range / 10 AS longitud
    FROM (SELECT id, round(latitud * 10) + unnest(range(-4, 5)) AS fila FROM placed), range(-1800, 1800)
    WHERE abs(fila) <= 900),
reach AS (SELECT id AS estacion_id, fila, columna, {_HAVERSINE_EXPR} AS km FROM placed a JOIN grid b USING (id))
SELECT fila, columna, mes, count(*) AS estaciones, weighted_avg(mean, 1 / greatest(km, 1) ^ 2) AS temperatura
FROM reach JOIN means USING (estacion_id) WHERE km <= 30 GROUP BY 1, 2, 3
"""
