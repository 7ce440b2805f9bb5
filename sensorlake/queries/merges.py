"""Queries that merge the raw export into warehouse tables as a new delivery.

The data directory is never modified. Tables missing from ``out_dir`` are initialized with a copy from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.outliers import PARENTS, OutlierConfig
from sensorlake.operators.skew import lookup_join
from sensorlake.plans import incremental, merges, model_catalog
from sensorlake.plans.model_tables import initialize_model
from sensorlake.queries import DEFAULT_YEAR
from sensorlake.queries.shared_sql import (
    ACCEPTED_CTE,
    CORRECTED_CTE,
    LOADABLE_CTE,
    LOCATIONS_CTE,
    RAW_TIMESTAMP_EXPR,
    judged,
)
from sensorlake.schemas import RELATIONAL_SCHEMAS
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.scratch import spill_to_parquet
from sensorlake.sources.warehouse import Warehouse


def _previous_id(existing_df: DataFrame) -> Column:
    """Return the id for rows already in ``existing_df``, else null. New ids exceed all existing ids."""
    return F.when(
        F.col("id") <= existing_df.select(F.max("id")).scalar(), F.col("id")
    ).alias("id_previo")


def merge_new_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "entrega",
) -> DataFrame:
    """Insert a delivery's new readings and return the merged table; ``id_previo`` is null for inserted rows.

    Use a unique ``delivery`` name to avoid overwriting the rejected rows of earlier deliveries.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    initialize_model(data, warehouse, "observaciones", *PARENTS)
    existing_df = warehouse.read("observaciones")
    parent_tables = {name: warehouse.read(name) for name in PARENTS}
    merged_df = merges.merge_readings(
        data["datos_provisionales"], parent_tables, warehouse, delivery
    )
    return merged_df.select("id", _previous_id(existing_df), *merged_df.columns[1:])


# Selects every column except the id, which is arbitrary for new readings.
MERGED_READINGS_SQL = f"""
WITH {LOADABLE_CTE}
SELECT * RENAME (id AS id_previo) FROM observaciones
UNION ALL
SELECT NULL, * FROM (SELECT * FROM loadable EXCEPT SELECT * EXCLUDE (id) FROM observaciones)
WHERE estacion_id IN (SELECT id FROM estaciones) AND sensor_id IN (SELECT id FROM sensores)
"""


def run_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "entrega",
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load a delivery, refresh the outlier snapshot and return the snapshot's row counts before and after.

    Only station-months with new readings are reclassified, and both counts come from the snapshot alone.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    initialize_model(data, warehouse, "observaciones", *PARENTS)
    raw_df = data["datos_provisionales"]
    fingerprint = data.fingerprint("observaciones", *PARENTS)
    before_df, after_df = incremental.load_delivery(
        raw_df, warehouse, OutlierConfig(year), delivery, fingerprint
    )
    combined_df = union_by_name(
        [
            before_df.withColumn("total_antes", F.lit(1)),
            after_df.withColumn("total_despues", F.lit(1)),
        ]
    )
    return combined_df.groupBy("tipo_outlier", "valor").agg(
        *(F.count(name).alias(name) for name in combined_df.columns[-2:])
    )


RUN_INCREMENTAL_LOAD_SQL = f"""
WITH merged AS ({MERGED_READINGS_SQL}), {judged("earlier")}, {judged("later", "merged")},
verdicts AS (
    SELECT estacion_id, sensor_id, verdict, valor, false AS is_later FROM earlier
    UNION ALL SELECT estacion_id, sensor_id, verdict, valor, true FROM later)
SELECT verdict AS tipo_outlier, valor, count(*) FILTER (NOT is_later) AS total_antes,
       count(*) FILTER (is_later) AS total_despues
FROM verdicts
WHERE verdict IS NOT NULL AND estacion_id IN (SELECT id FROM estaciones) AND sensor_id IN (SELECT id FROM sensores)
GROUP BY ALL
"""


def load_delivery_into_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "entrega",
) -> DataFrame:
    """Load a delivery's new places, stations, sensors and readings into the model and count readings per station.

    The model's views are published first and reflect later loads, so they supply both the before and after counts.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    initialize_model(data, warehouse, *RELATIONAL_SCHEMAS)
    model_catalog.store_views(warehouse)
    database = warehouse.catalog().register()

    def count_readings_per_station(alias: str) -> DataFrame:
        return (
            spark.table(f"{database}.v_ubicacion_observacion")
            .groupBy("estacion_id")
            .agg(F.count("*").alias(alias))
        )

    counts_before_df = spill_to_parquet(count_readings_per_station("lecturas_antes"))
    incremental.load_into_model(
        data["datos_provisionales"], data["correcciones"], warehouse, delivery
    )
    return (
        spark.table(f"{database}.v_ubicacion_estacion")
        .drop("municipio_id", "zona_id", "departamento_id")
        .join(counts_before_df, "estacion_id", "left")
        .join(count_readings_per_station("lecturas_despues"), "estacion_id", "left")
        .fillna(0)
    )


LOAD_DELIVERY_INTO_MODEL_SQL = f"""
WITH RECURSIVE {ACCEPTED_CTE}, {LOCATIONS_CTE},
new_stations AS (
    SELECT DISTINCT ON (codigoestacion) codigoestacion, nombreestacion, upper(municipio) AS town,
           upper(zonahidrografica) AS zone, upper(departamento) AS province, latitud, longitud, count(*) AS n
    FROM accepted WHERE codigoestacion NOT IN (SELECT id FROM estaciones) GROUP BY ALL
    ORDER BY n DESC, nombreestacion, town, zone, province, latitud, longitud),
old_towns AS (
    SELECT DISTINCT ON (town, province) upper(m.nombre) AS town, upper(d.nombre) AS province,
           m.nombre AS municipio_nombre, z.nombre AS zona_nombre, d.nombre AS departamento_nombre
    FROM municipios m JOIN departamentos d ON d.id = departamento_id LEFT JOIN zonas z ON z.id = zona_id ORDER BY m.id),
towns AS (
    FROM old_towns WHERE zona_nombre IS NOT NULL
    UNION ALL
    SELECT town, province, town, coalesce((SELECT arg_min(nombre, id) FROM zonas WHERE upper(nombre) = zone), zone),
           coalesce((SELECT arg_min(nombre, id) FROM departamentos WHERE upper(nombre) = province), province)
    FROM (SELECT town, province, min(zone) AS zone FROM new_stations GROUP BY ALL)
    ANTI JOIN old_towns USING (town, province)),
stations AS (
    SELECT * EXCLUDE (municipio_id, zona_id, departamento_id) FROM locations
    UNION ALL
    SELECT codigoestacion, nombreestacion, municipio_nombre, zona_nombre, departamento_nombre
    FROM new_stations JOIN towns USING (town, province)),
readings AS (
    SELECT estacion_id, false AS is_new FROM observaciones
    UNION ALL
    SELECT codigoestacion, true FROM (
        SELECT codigoestacion, codigosensor, valorobservado, unidadmedida, fecha FROM accepted
        EXCEPT SELECT * EXCLUDE (id) FROM observaciones))
SELECT stations.*, count(*) FILTER (NOT is_new) AS lecturas_antes, count(is_new) AS lecturas_despues
FROM stations LEFT JOIN readings USING (estacion_id) GROUP BY ALL
"""


def merge_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert a delivery's new places and return the merged dimensions; ``id_previo`` is null for inserted rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    initialize_model(data, warehouse, *merges.PLACE_TABLES)
    existing_tables = {name: warehouse.read(name) for name in merges.PLACE_TABLES}
    merged_tables = merges.merge_places(data["datos_provisionales"], warehouse)
    for parent, table in (("departamento", "departamentos"), ("zona", "zonas")):
        lookup_df = merged_tables[table].toDF(f"{parent}_id", f"{parent}_nombre")
        merged_tables["municipios"] = lookup_join(
            merged_tables["municipios"], lookup_df, [f"{parent}_id"], "left"
        )
    places_df = union_by_name(
        df.select(
            F.lit(name).alias("dimension"), _previous_id(existing_tables[name]), "*"
        )
        for name, df in merged_tables.items()
    )
    return places_df.select(
        "dimension", "id", "id_previo", "nombre", "departamento_nombre", "zona_nombre"
    )


def _extend_dimension_sql(table: str, column: str) -> str:
    return f"""
all_{table} AS (
    SELECT id, id AS id_previo, nombre FROM {table}
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY {column}), NULL, {column}
    FROM (SELECT {column} FROM spellings EXCEPT SELECT upper(trim(nombre, ' ')) FROM {table})),
named_{table} AS (
    SELECT upper(trim(nombre, ' ')) AS {column}, min(id) AS id, arg_min(nombre, id) AS nombre
    FROM all_{table} GROUP BY ALL)"""


MERGE_PLACES_SQL = f"""
WITH spellings AS (
    SELECT upper(COLUMNS(*)), count(*) AS n
    FROM (SELECT trim(COLUMNS(['departamento', 'zonahidrografica', 'municipio']), ' ') FROM datos_provisionales)
    WHERE length(COLUMNS(*)) BETWEEN 3 AND 100 GROUP BY ALL),
{_extend_dimension_sql("departamentos", "departamento")}, {_extend_dimension_sql("zonas", "zonahidrografica")},
old_towns AS (
    SELECT m.id, m.id AS id_previo, m.nombre, d.nombre AS departamento_nombre, z.nombre AS zona_nombre
    FROM municipios m LEFT JOIN departamentos d ON d.id = departamento_id LEFT JOIN zonas z ON z.id = zona_id),
new_towns AS (
    SELECT DISTINCT ON (municipio, departamento) * FROM spellings ANTI JOIN old_towns
      ON municipio = upper(trim(nombre, ' ')) AND departamento = upper(trim(departamento_nombre, ' '))
    ORDER BY n DESC, zonahidrografica)
SELECT 'municipios' AS dimension, * FROM old_towns
UNION ALL
SELECT 'municipios', (SELECT coalesce(max(id), 0) FROM municipios) + row_number() OVER (ORDER BY municipio, d.id),
       NULL, municipio, d.nombre, z.nombre
FROM new_towns JOIN named_departamentos d USING (departamento) JOIN named_zonas z USING (zonahidrografica)
UNION ALL SELECT 'departamentos', *, NULL, NULL FROM all_departamentos
UNION ALL SELECT 'zonas', *, NULL, NULL FROM all_zonas
"""


def upsert_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert stations from a delivery: insert new stations and update renamed or relocated ones."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    initialize_model(data, warehouse, "departamentos", "municipios", "estaciones")
    place_tables = Dataset(spark, warehouse.folder)
    return merges.upsert_stations(
        data["datos_provisionales"], data["correcciones"], place_tables, warehouse
    )


UPSERT_STATIONS_SQL = f"""
WITH RECURSIVE {CORRECTED_CTE},
towns AS (
    SELECT lower(m.nombre) AS town, lower(d.nombre) AS province, min(m.id) AS municipio_id
    FROM municipios m JOIN departamentos d ON d.id = departamento_id GROUP BY ALL HAVING count(*) = 1),
delivered AS (
    SELECT DISTINCT ON (id) codigoestacion AS id, nombreestacion AS nombre, municipio_id, latitud, longitud
    FROM (SELECT *, {RAW_TIMESTAMP_EXPR} AS fecha FROM corrected)
    JOIN towns ON town = lower(municipio) AND province = lower(departamento)
    WHERE length(id) <= 10 AND length(nombre) BETWEEN 1 AND 100 AND fecha IS NOT NULL
      AND abs(latitud) <= 90 AND abs(longitud) <= 180
    ORDER BY fecha DESC, nombre, municipio_id, latitud, longitud),
changed AS (SELECT * FROM (SELECT * FROM delivered EXCEPT SELECT * FROM estaciones))
SELECT *, if(id IN (SELECT id FROM estaciones), 'updated', 'inserted') AS accion FROM changed
UNION ALL SELECT *, 'unchanged' FROM estaciones ANTI JOIN changed USING (id)
"""


def merge_daily_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the stored station-day summaries without double-counting readings."""
    data = Dataset(spark, data_dir)
    return merges.merge_daily_summaries(
        data["observaciones"], data["datos_provisionales"], Warehouse(spark, out_dir)
    )


MERGE_DAILY_SUMMARIES_SQL = f"""
WITH {LOADABLE_CTE},
together AS (
    SELECT * EXCLUDE (id), false AS is_new FROM observaciones
    UNION ALL SELECT *, true FROM (SELECT * FROM loadable EXCEPT SELECT * EXCLUDE (id) FROM observaciones))
SELECT estacion_id, fecha::DATE AS dia, count(*) AS lecturas, avg(valor) AS promedio,
       min(valor) AS minimo, max(valor) AS maximo, count(*) FILTER (is_new) AS nuevas
FROM together WHERE valor BETWEEN -50 AND 100 GROUP BY ALL
"""
