"""Queries that clean a raw export and build the relational model from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import day_of
from sensorlake.operators import corrections, dimensions
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.locations import station_locations
from sensorlake.operators.outliers import OutlierConfig
from sensorlake.operators.readings import summarise
from sensorlake.operators.skew import lookup_join
from sensorlake.plans import ingest
from sensorlake.plans import normalize as normalizing
from sensorlake.plans.end_to_end import EndToEndPipeline
from sensorlake.queries import DEFAULT_YEAR
from sensorlake.queries.shared_sql import ACCEPTED_CTE, CORRECTED_CTE, LOADABLE_CTE
from sensorlake.schemas import RELATIONAL_SCHEMAS
from sensorlake.session import run_concurrently
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct station names and coordinates in the raw export by applying the pattern rules in order."""
    dataset = Dataset(spark, data_dir)
    return corrections.apply_corrections(
        dataset["datos_provisionales"], dataset["correcciones"]
    )


APPLY_CORRECTIONS_SQL = f"WITH RECURSIVE {CORRECTED_CTE} SELECT * FROM corrected"


def extract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the distinct provinces, zones and municipalities, as spelled in the raw export."""
    dimension_dfs = dimensions.extract_places(
        Dataset(spark, data_dir)["datos_provisionales"]
    )
    return union_by_name(
        df.select(F.lit(name).alias("dimension"), "*")
        for name, df in dimension_dfs.items()
    )


EXTRACT_DIMENSION_SQL = """
WITH provinces AS (
    SELECT row_number() OVER (ORDER BY departamento) AS id, departamento AS nombre
    FROM datos_provisionales WHERE departamento IS NOT NULL GROUP BY departamento),
zones AS (
    SELECT row_number() OVER (ORDER BY zonahidrografica) AS id, zonahidrografica AS nombre
    FROM datos_provisionales WHERE zonahidrografica IS NOT NULL GROUP BY zonahidrografica),
towns AS (
    SELECT DISTINCT municipio AS nombre, p.id AS departamento_id, z.id AS zona_id FROM datos_provisionales
    JOIN provinces p ON p.nombre = departamento JOIN zones z ON z.nombre = zonahidrografica
    WHERE municipio IS NOT NULL)
SELECT 'departamentos' AS dimension, * FROM provinces
UNION ALL BY NAME SELECT 'zonas' AS dimension, * FROM zones
UNION ALL BY NAME SELECT 'municipios' AS dimension,
    row_number() OVER (ORDER BY zona_id, nombre, departamento_id) AS id, * FROM towns
"""


def extract_natural_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stations and sensors from the corrected export, with the variant count per natural key."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset["datos_provisionales"]
    station_attributes = {
        "nombre": F.col("nombreestacion"),
        "municipio": F.upper("municipio"),
        "latitud": F.col("latitud"),
        "longitud": F.col("longitud"),
    }
    corrected_df = corrections.apply_corrections(raw_df, dataset["correcciones"])
    stations_df, sensors_df = run_concurrently(
        spark,
        lambda: dimensions.extract_natural_dimension(
            corrected_df, "codigoestacion", station_attributes
        ),
        lambda: dimensions.extract_natural_dimension(
            raw_df, "codigosensor", {"nombre": F.col("descripcionsensor")}
        ),
    )
    dimension_dfs = {"estaciones": stations_df, "sensores": sensors_df}
    return union_by_name(
        df.select(F.lit(name).alias("dimension"), "*")
        for name, df in dimension_dfs.items()
    )


EXTRACT_NATURAL_DIMENSION_SQL = f"""
WITH RECURSIVE {CORRECTED_CTE},
variants AS (
    SELECT 'estaciones' AS dimension, codigoestacion AS id, nombreestacion AS nombre,
           upper(municipio) AS municipio, latitud, longitud, count(*) AS filas FROM corrected GROUP BY ALL
    UNION ALL
    SELECT 'sensores', codigosensor, descripcionsensor, NULL, NULL, NULL, count(*) FROM corrected GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY dimension, id) AS variantes FROM variants WHERE id IS NOT NULL
"""


def backfill_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the province id of each raw row using a case-insensitive name lookup."""
    dataset = Dataset(spark, data_dir)
    return dimensions.backfill_key(
        dataset["datos_provisionales"], dataset, dimensions.PROVINCE
    )


BACKFILL_KEY_SQL = """
SELECT *, (SELECT if(count(*) = 1, min(id), NULL) FROM departamentos
           WHERE lower(nombre) = lower(departamento)) AS departamento_id
FROM datos_provisionales
"""


def backfill_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Backfill the province, zone and municipality ids of each raw row.

    Ambiguous names get a null id and are reported; with ``strict`` they fail the job.
    """
    dataset = Dataset(spark, data_dir)
    return ingest.backfill_place_ids(
        dataset["datos_provisionales"], dataset, Warehouse(spark, out_dir), strict
    )


BACKFILL_KEYS_SQL = f"""
WITH zoned AS (
    SELECT *, (SELECT if(count(*) = 1, min(id), NULL) FROM zonas
               WHERE lower(nombre) = lower(zonahidrografica)) AS zona_id
    FROM ({BACKFILL_KEY_SQL}))
SELECT *, (SELECT if(count(*) = 1, min(id), NULL) FROM municipios m
           WHERE lower(nombre) = lower(municipio)
             AND (m.departamento_id, m.zona_id) = (zoned.departamento_id, zoned.zona_id)) AS municipio_id
FROM zoned
"""


def backfill_scoped_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw spelling of a place to a municipality id, scoped by province and zone."""
    dataset = Dataset(spark, data_dir)
    place_counts_df = (
        dataset["datos_provisionales"]
        .groupBy(*dimensions.PLACE_COLUMNS)
        .agg(F.count("*").alias("filas"))
    )
    return dimensions.backfill_keys(place_counts_df, dataset)


BACKFILL_SCOPED_KEY_SQL = f"""
SELECT departamento, zonahidrografica, municipio, count(*) AS filas, departamento_id, zona_id, municipio_id
FROM ({BACKFILL_KEYS_SQL}) GROUP BY ALL
"""


def build_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw export as deduplicated readings with deterministic ids, and quarantine rejected rows."""
    return ingest.load_readings(
        Dataset(spark, data_dir)["datos_provisionales"], Warehouse(spark, out_dir)
    )


BUILD_FACT_SQL = f"""
WITH {LOADABLE_CTE}
SELECT row_number() OVER (ORDER BY estacion_id, fecha, sensor_id, valor, unidad_medida) AS id, * FROM loadable
"""


def normalize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw export as six normalized tables and return the readings joined to their dimensions."""
    dataset = Dataset(spark, data_dir)
    model = normalizing.normalize(
        dataset["datos_provisionales"],
        dataset["correcciones"],
        Warehouse(spark, out_dir),
    )
    coordinates_df = model["estaciones"].select(
        F.col("id").alias("estacion_id"), "latitud", "longitud"
    )
    stations_df = station_locations(model).join(coordinates_df, "estacion_id")
    readings_df = lookup_join(
        model["observaciones"],
        stations_df,
        ["estacion_id"],
        derived_from=model["estaciones"],
    )
    return lookup_join(
        readings_df, model["sensores"].toDF("sensor_id", "sensor_nombre"), ["sensor_id"]
    ).select(
        F.col("id").alias("observacion_id"),
        *RELATIONAL_SCHEMAS["observaciones"].names[1:],
        *(
            f"{entity}_nombre"
            for entity in ("estacion", "municipio", "zona", "departamento")
        ),
        "latitud",
        "longitud",
        "sensor_nombre",
    )


NORMALIZE_SQL = f"""
WITH RECURSIVE {ACCEPTED_CTE},
station_variants AS (
    SELECT codigoestacion AS estacion_id, nombreestacion AS estacion_nombre, upper(municipio) AS municipio_nombre,
           upper(zonahidrografica) AS zona_nombre, upper(departamento) AS departamento_nombre,
           latitud, longitud, count(*) AS n
    FROM accepted GROUP BY ALL),
stations AS (
    SELECT DISTINCT ON (estacion_id) * EXCLUDE (n) FROM station_variants
    ORDER BY n DESC, estacion_nombre, municipio_nombre, zona_nombre, departamento_nombre, latitud, longitud),
sensors AS (
    SELECT DISTINCT ON (codigosensor) codigosensor AS sensor_id, descripcionsensor AS sensor_nombre
    FROM accepted GROUP BY 1, 2 ORDER BY count(*) DESC, descripcionsensor),
readings AS (
    SELECT DISTINCT codigoestacion AS estacion_id, codigosensor AS sensor_id, valorobservado AS valor,
           unidadmedida AS unidad_medida, fecha FROM accepted)
SELECT row_number() OVER (ORDER BY fecha::DATE, estacion_id, fecha, sensor_id, valor, unidad_medida)
       AS observacion_id, *
FROM readings JOIN stations USING (estacion_id) JOIN sensors USING (sensor_id)
"""


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    single_line: bool = False,
) -> DataFrame:
    """Load the raw export through the relational and document models, and aggregate the time series by day.

    A rerun with the same ``out_dir`` skips completed stages and rejects a different input.
    For a CSV export with no embedded newlines, ``single_line`` lets Spark split one file across tasks.
    """
    store = EndToEndPipeline(
        spark, data_dir, out_dir, OutlierConfig(year), single_line
    ).run()
    return (
        summarise(store.read(), dia=day_of(F.col("fecha")))
        .groupBy("dia")
        .agg(
            F.sum("lecturas").alias("total_mediciones"),
            F.count("estacion_id").alias("num_estaciones"),
            (F.sum("suma") / F.sum("lecturas")).alias("temperatura_promedio"),
            F.min("minimo").alias("temperatura_minima"),
            F.max("maximo").alias("temperatura_maxima"),
        )
    )


RUN_END_TO_END_SQL = f"""
WITH RECURSIVE {ACCEPTED_CTE}
SELECT fecha::DATE AS dia, count(*) AS total_mediciones, count(DISTINCT codigoestacion) AS num_estaciones,
       avg(valorobservado) AS temperatura_promedio, min(valorobservado) AS temperatura_minima,
       max(valorobservado) AS temperatura_maxima
FROM (SELECT DISTINCT codigoestacion, codigosensor, valorobservado, unidadmedida, fecha FROM accepted)
GROUP BY ALL
"""
