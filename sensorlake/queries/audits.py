"""Data quality audits: raw export profiling, load reconciliation and cross-store reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from sensorlake.operators import audits
from sensorlake.queries.shared_sql import RAW_TIMESTAMP_EXPR
from sensorlake.schemas import RAW_EXPORT_SCHEMA
from sensorlake.sources.dataset import Dataset


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups of duplicate rows in the raw export, most frequent first."""
    return audits.find_duplicate_groups(Dataset(spark, data_dir)["datos_provisionales"])


DUPLICATE_GROUPS_SQL = f"""
SELECT {", ".join(audits.DEDUP_KEY)}, count(*) AS total
FROM datos_provisionales WHERE valorobservado IS NOT NULL GROUP BY ALL HAVING total > 1
"""


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw export: null and distinct counts, and min/max lengths and values."""
    return audits.profile_columns(Dataset(spark, data_dir)["datos_provisionales"])


def _column_profile_sql(field: StructField) -> str:
    name = field.name
    is_string = field.dataType == StringType()
    length_expr = f"length({name})" if is_string else "NULL"
    numeric_expr = "NULL" if is_string else f"if(isfinite({name}), {name}, NULL)"
    return f"""
SELECT '{name}' AS columna, count(*) AS filas, count(*) - count({name}) AS nulos,
       count(DISTINCT {name}) AS distintos, min({length_expr})::INT AS largo_minimo, max({length_expr})::INT AS largo_maximo,
       min({numeric_expr})::DOUBLE AS minimo, max({numeric_expr})::DOUBLE AS maximo
FROM datos_provisionales"""


PROFILE_STAGING_SQL = " UNION ALL ".join(map(_column_profile_sql, RAW_EXPORT_SCHEMA))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's raw rows by load outcome: rejected (by reason), dropped as a duplicate, or loaded."""
    return audits.load_reconciliation(Dataset(spark, data_dir)["datos_provisionales"])


LOAD_RECONCILIATION_SQL = f"""
WITH classed AS (
    SELECT *, {RAW_TIMESTAMP_EXPR} AS fecha, CASE
        WHEN codigoestacion || codigosensor || valorobservado || unidadmedida || fechaobservacion IS NULL THEN 1
        WHEN fecha IS NULL THEN 2
        WHEN NOT isfinite(valorobservado) THEN 3
        WHEN length(codigoestacion) > 10 OR length(codigosensor) > 4 OR length(unidadmedida) > 4 THEN 4
        ELSE 0 END AS fault
    FROM datos_provisionales)
SELECT codigoestacion, count(*) AS filas, count(*) FILTER (fault = 1) AS con_nulos,
       count(*) FILTER (fault = 2) AS fecha_invalida, count(*) FILTER (fault = 3) AS valor_invalido,
       count(*) FILTER (fault = 4) AS texto_largo,
       count(*) FILTER (fault = 0)
           - count(DISTINCT (codigosensor, valorobservado, unidadmedida, fecha)) FILTER (fault = 0) AS duplicadas,
       count(DISTINCT (codigosensor, valorobservado, unidadmedida, fecha)) FILTER (fault = 0) AS cargadas
FROM classed GROUP BY codigoestacion
"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the relational readings with the document time series, per station and month."""
    return audits.reconcile_stores(Dataset(spark, data_dir))


RECONCILE_STORES_SQL = """
WITH relational AS (SELECT estacion_id, fecha, valor, count(*) AS r FROM observaciones GROUP BY ALL),
documents AS (
    SELECT e.id AS estacion_id, fecha, valor, count(*) AS d
    FROM mediciones m LEFT JOIN estaciones_doc s ON s._id = m.estacion_id
    LEFT JOIN estaciones e ON e.latitud = s.latitud AND e.longitud = s.longitud GROUP BY ALL)
SELECT estacion_id, date_trunc('month', fecha)::DATE AS mes,
       coalesce(sum(r), 0)::BIGINT AS en_relacional, coalesce(sum(d), 0)::BIGINT AS en_documentos,
       sum(least(coalesce(r, 0), coalesce(d, 0)))::BIGINT AS comunes,
       en_relacional - comunes AS solo_relacional, en_documentos - comunes AS solo_documentos,
       solo_relacional + solo_documentos = 0 AS iguales
FROM relational FULL JOIN documents USING (estacion_id, fecha, valor) GROUP BY 1, 2
"""
