"""Queries that track stations across name changes, relocations and misspellings in a raw export."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import stations
from sensorlake.queries.shared_sql import RAW_TIMESTAMP_EXPR
from sensorlake.sources.dataset import Dataset


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each station's name and location."""
    return stations.station_history(Dataset(spark, data_dir)["datos_provisionales"])


STATION_HISTORY_SQL = f"""
WITH tallies AS (
    SELECT codigoestacion AS estacion_id, ({RAW_TIMESTAMP_EXPR})::DATE AS dia, upper(trim(nombreestacion, ' ')) AS nombre,
           latitud, longitud, count(*) AS n
    FROM datos_provisionales WHERE isfinite(latitud) AND isfinite(longitud) GROUP BY ALL),
states AS (
    SELECT DISTINCT ON (estacion_id, dia) *, (nombre, latitud, longitud) AS state FROM tallies
    WHERE estacion_id || nombre || dia IS NOT NULL ORDER BY n DESC, nombre, latitud, longitud),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY estacion_id ORDER BY dia) AS changed FROM states)
SELECT estacion_id, version, nombre, latitud, longitud, min(dia) AS desde,
       lead(desde) OVER (PARTITION BY estacion_id ORDER BY version) AS hasta, count(*) AS dias
FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY estacion_id ORDER BY dia)::INT AS version FROM changes)
GROUP BY 1, 2, 3, 4, 5
"""


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that belong to the same physical station, across code changes, moves and corrupt codes."""
    return stations.station_identity_groups(
        Dataset(spark, data_dir)["datos_provisionales"]
    )


STATION_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE codes AS (
    SELECT codigoestacion AS code, count(*) AS filas FROM datos_provisionales WHERE code IS NOT NULL GROUP BY ALL),
seen AS (
    SELECT DISTINCT codigoestacion AS code, latitud, longitud FROM datos_provisionales
    WHERE code IS NOT NULL AND abs(latitud) <= 90 AND abs(longitud) <= 180),
reachable AS (
    SELECT code, code AS other FROM codes
    UNION
    SELECT r.code, b.code FROM reachable r JOIN seen a ON a.code = r.other JOIN seen b USING (latitud, longitud))
SELECT code AS codigoestacion, min(other) AS grupo, count(*) AS codigos, filas
FROM reachable JOIN codes USING (code) GROUP BY ALL
"""


def match_unknown_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each raw municipality name that the name lookup cannot resolve."""
    dataset = Dataset(spark, data_dir)
    return stations.match_unknown_municipalities(
        dataset["datos_provisionales"], dataset
    )


# DuckDB computes edit distance in bytes, which matches the character distance for names that normalize to ASCII.
MATCH_UNKNOWN_MUNICIPALITIES_SQL = """
WITH names AS (
    SELECT NULL AS id, departamento, municipio, count(*) AS filas FROM datos_provisionales GROUP BY ALL
    UNION ALL
    SELECT m.id, d.nombre, m.nombre, NULL FROM municipios m JOIN departamentos d ON d.id = departamento_id),
folded AS (
    SELECT *, [lower(departamento), lower(municipio)] AS lowered,
           translate(upper(trim(departamento, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS province,
           translate(upper(trim(municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS town
    FROM names WHERE departamento || municipio IS NOT NULL)
SELECT DISTINCT ON (r.departamento, r.municipio) r.departamento, r.municipio, r.filas, s.id AS municipio_id,
       s.municipio AS municipio_nombre, levenshtein(r.town, s.town)::INT AS distancia
FROM folded r LEFT JOIN folded s ON s.id IS NOT NULL AND s.province = r.province AND levenshtein(r.town, s.town) <= 2
WHERE r.id IS NULL AND r.lowered NOT IN (SELECT lowered FROM folded WHERE id IS NOT NULL)
ORDER BY distancia, s.id
"""
