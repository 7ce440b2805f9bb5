"""Queries for step-by-step or full migration to the document model, and validation of incoming documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import migration, validation
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.integrity import violates_any_rule
from sensorlake.plans import migrate
from sensorlake.plans.collections import insert_documents, open_collection
from sensorlake.plans.repair import repair_time_series
from sensorlake.queries.shared_sql import (
    PARSED_DATES_CTE,
    LOCATIONS_CTE,
    document_id_sql,
)
from sensorlake.schemas import DIMENSIONS, TIME_SERIES_SCHEMA, Model
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def _exported_dimensions(dataset: Model) -> dict[str, DataFrame]:
    return {name: migration.to_export_format(dataset[name]) for name in DIMENSIONS}


def _export_with_ids(dataset: Model, collection: str) -> DataFrame:
    return migration.assign_document_ids(
        migration.to_export_format(dataset[collection]), collection
    )


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station an opaque, deterministic document id derived from its code."""
    return _export_with_ids(Dataset(spark, data_dir), "estaciones")


ASSIGN_DOCUMENT_IDS_SQL = f"""
SELECT {document_id_sql("estaciones", "id")} AS _id, * RENAME (id AS codigo, municipio_id AS municipio_codigo)
FROM estaciones
"""


def remap_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station's municipality code to the municipality's document id."""
    dataset = Dataset(spark, data_dir)
    return migration.remap_reference(
        _export_with_ids(dataset, "estaciones"),
        _export_with_ids(dataset, "municipios"),
        "municipio_id",
    )


REMAP_REFERENCE_SQL = f"""
SELECT e.*, {document_id_sql("municipios", "m.id")} AS municipio_id
FROM ({ASSIGN_DOCUMENT_IDS_SQL}) e LEFT JOIN municipios m ON m.id = e.municipio_codigo
"""


def remap_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each imported reading's station and sensor codes to document ids, or null for unknown codes."""
    dataset = Dataset(spark, data_dir)
    parent_dfs = {
        name: _export_with_ids(dataset, name) for name in ("estaciones", "sensores")
    }
    return migration.remap_references(
        dataset["observaciones_doc"], "observaciones", parent_dfs
    )


REMAP_FACT_REFERENCES_SQL = f"""
SELECT o.*, {document_id_sql("estaciones", "e.id")} AS estacion_id, {document_id_sql("sensores", "s.id")} AS sensor_id
FROM observaciones_doc o
LEFT JOIN estaciones e ON e.id = o.estacion_codigo LEFT JOIN sensores s ON s.id = o.sensor_codigo
"""


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the legacy code columns from imported readings after remapping their references."""
    return migration.drop_fields(remap_fact_references(spark, data_dir))


DROP_FIELDS_SQL = f"SELECT * EXCLUDE (codigo, estacion_codigo, sensor_codigo) FROM ({REMAP_FACT_REFERENCES_SQL})"


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings of imported readings as UTC timestamps, flagging missing or invalid values."""
    return migration.coerce_dates(Dataset(spark, data_dir)["observaciones_doc"])


COERCE_DATES_SQL = f"""
WITH {PARSED_DATES_CTE}
SELECT *, if(fecha_texto IS NULL, 'missing', if(fecha IS NULL, 'invalid', 'ok')) AS estado FROM dated
"""


def migrate_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five dimension tables as documents and return each document with its legacy code and parents."""
    collections = migrate.migrate_dimensions(
        _exported_dimensions(Dataset(spark, data_dir)), Warehouse(spark, out_dir)
    )
    documents_df = union_by_name(
        migration.with_parent_names(collections[name], collections)
        for name in DIMENSIONS
    )
    parent_cols = [
        f"{parent}_{suffix}"
        for parent in ("departamento", "zona", "municipio")
        for suffix in ("id", "nombre")
    ]
    return (
        collections[migrate.CODE_MAP]
        .join(documents_df, "_id")
        .select("coleccion", "codigo", "_id", "nombre", *parent_cols)
    )


_DIMENSION_DOCUMENTS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS coleccion, id::VARCHAR AS codigo, {document_id_sql(name, 'id')} AS _id, * EXCLUDE (id) FROM {name}"
    for name in DIMENSIONS
)

MIGRATE_DIMENSIONS_SQL = f"""
SELECT coleccion, codigo, _id, c.nombre,
       {document_id_sql("departamentos", "d.id")} AS departamento_id, d.nombre AS departamento_nombre,
       {document_id_sql("zonas", "z.id")} AS zona_id, z.nombre AS zona_nombre,
       {document_id_sql("municipios", "m.id")} AS municipio_id, m.nombre AS municipio_nombre
FROM ({_DIMENSION_DOCUMENTS_SQL}) c LEFT JOIN departamentos d ON d.id = c.departamento_id
LEFT JOIN zonas z ON z.id = c.zona_id LEFT JOIN municipios m ON m.id = c.municipio_id
"""


def migrate_to_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the dimensions and the imported readings, and return the stored time series.

    Each reading is enriched with the names of the documents it references. ``valido`` indicates whether
    it passes its collection's validator.
    """
    dataset = Dataset(spark, data_dir)
    exported_dfs = {
        **_exported_dimensions(dataset),
        "observaciones": dataset["observaciones_doc"],
    }
    collections = migrate.migrate_to_documents(exported_dfs, Warehouse(spark, out_dir))
    return migration.with_parent_names(
        collections["observaciones"], collections, ancestors=True
    ).select(
        *TIME_SERIES_SCHEMA.names,
        *(
            f"{entity}_nombre"
            for entity in ("estacion", "municipio", "zona", "departamento", "sensor")
        ),
        (~violates_any_rule(validation.get_validation_rules("observaciones"))).alias(
            "valido"
        ),
    )


# Selects every column except the opaque _id.
MIGRATED_READINGS_SQL = f"""
WITH {PARSED_DATES_CTE}, {LOCATIONS_CTE}
SELECT {document_id_sql("estaciones", "l.estacion_id")} AS estacion_id, {document_id_sql("sensores", "s.id")} AS sensor_id,
       valor, unidad_medida, fecha, estacion_nombre, municipio_nombre, zona_nombre, departamento_nombre,
       s.nombre AS sensor_nombre,
       coalesce(l.estacion_id IS NOT NULL AND s.id IS NOT NULL
                AND valor BETWEEN -50 AND 100 AND length(unidad_medida) >= 2, false) AS valido
FROM dated LEFT JOIN locations l ON l.estacion_id = estacion_codigo LEFT JOIN sensores s ON s.id = sensor_codigo
WHERE fecha IS NOT NULL
"""


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored stations and readings that fail the current validation rules, with the failing fields."""
    dataset = Dataset(spark, data_dir)
    return validation.validator_breaches(
        {
            "estaciones": dataset["estaciones_doc"],
            "observaciones": dataset["mediciones"],
        }
    )


CHECK_DOCUMENTS_SQL = """
SELECT 'estaciones' AS coleccion, _id, concat_ws(',',
    if(abs(latitud) <= 90, NULL, 'latitud'), if(abs(longitud) <= 180, NULL, 'longitud'),
    if(municipio_id IS NULL, 'municipio_id', NULL), if(length(nombre) >= 3, NULL, 'nombre')) AS campos
FROM estaciones_doc WHERE campos <> ''
UNION ALL
SELECT 'observaciones', _id, concat_ws(',',
    if(estacion_id IS NULL, 'estacion_id', NULL), if(sensor_id IS NULL, 'sensor_id', NULL),
    if(length(unidad_medida) >= 2, NULL, 'unidad_medida'), if(valor BETWEEN -50 AND 100, NULL, 'valor')) AS campos
FROM mediciones WHERE campos <> ''
"""

# One row per expected field of each well-formed document; `tipo` is null if the field is missing.
DOCUMENT_FIELDS_CTE = r"""
offered AS (
    SELECT *, CASE WHEN json_valid(documento) THEN documento::JSON END AS json FROM documentos_entrantes
    WHERE coleccion IN ('departamentos', 'zonas', 'municipios', 'estaciones', 'sensores', 'observaciones')),
expected AS (
    SELECT entrega_id, coleccion, json, unnest(['_id'] || CASE coleccion
        WHEN 'observaciones' THEN ['valor', 'unidad_medida', 'fecha', 'estacion_id', 'sensor_id']
        WHEN 'estaciones' THEN ['nombre', 'latitud', 'longitud', 'municipio_id']
        WHEN 'municipios' THEN ['nombre', 'zona_id', 'departamento_id']
        ELSE ['nombre'] END) AS campo
    FROM offered WHERE json_type(json) = 'OBJECT'),
fields AS (
    SELECT entrega_id, coleccion, campo, json_extract(json, campo) AS content,
        coalesce(content ->> '$."$oid"', content ->> '$."$date"', content ->> '$') AS text,
        CASE json_type(content)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'bool' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'number'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'OBJECT' THEN CASE
                WHEN regexp_full_match(content, '\{"\$oid":"[0-9a-f]{24}"\}') THEN 'objectId'
                WHEN regexp_full_match(content,
                        '\{"\$date":"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z"\}')
                     AND try_cast(text AS TIMESTAMP) IS NOT NULL THEN 'date'
                ELSE 'object' END
        END AS tipo
    FROM expected),
typed_fields AS (
    SELECT *, CASE
        WHEN campo = '_id' THEN tipo = 'objectId'
        WHEN campo = 'fecha' THEN tipo = 'date'
        WHEN campo IN ('nombre', 'unidad_medida') THEN tipo = 'string'
        WHEN campo IN ('valor', 'latitud', 'longitud') THEN tipo = 'number'
        ELSE tipo IN ('objectId', 'string') END AS well_typed,
        coalesce(well_typed AND CASE campo
            WHEN 'nombre' THEN length(text) >= 3
            WHEN 'unidad_medida' THEN length(text) >= 2
            WHEN 'valor' THEN try_cast(text AS DOUBLE) BETWEEN -50 AND 100
            WHEN 'latitud' THEN abs(try_cast(text AS DOUBLE)) <= 90
            WHEN 'longitud' THEN abs(try_cast(text AS DOUBLE)) <= 180
            ELSE true END, false) AS passes
    FROM fields)"""


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in incoming documents whose type does not match the collection's schema."""
    return validation.find_mistyped_fields(
        Dataset(spark, data_dir)["documentos_entrantes"]
    )


CHECK_TYPES_SQL = f"""
WITH {DOCUMENT_FIELDS_CTE} SELECT entrega_id, coleccion, campo, tipo FROM typed_fields WHERE NOT well_typed
"""


def enforce_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid incoming documents, reject the rest, and return the validation result for each."""
    return migrate.enforce_rules(
        Dataset(spark, data_dir)["documentos_entrantes"], Warehouse(spark, out_dir)
    )


ENFORCE_RULES_SQL = f"""
WITH {DOCUMENT_FIELDS_CTE},
checked AS (
    SELECT entrega_id, min(text) FILTER (campo = '_id') AS _id,
           string_agg(campo, ',' ORDER BY campo) FILTER (NOT passes) AS campos
    FROM typed_fields GROUP BY entrega_id)
SELECT o.entrega_id, coleccion, CASE
    WHEN c.entrega_id IS NULL THEN 'malformed'
    WHEN campos IS NOT NULL THEN 'invalid'
    WHEN o.entrega_id > min(o.entrega_id) OVER (PARTITION BY coleccion, _id, campos) THEN 'duplicate_id'
    ELSE 'accepted' END AS resultado, campos
FROM offered o LEFT JOIN checked c ON c.entrega_id = o.entrega_id
"""


def _initialize_collections(dataset: Dataset, warehouse: Warehouse) -> None:
    """Seed the station and time series collections from the dataset if they do not exist in the warehouse."""
    for name, source_table in (
        ("estaciones", "estaciones_doc"),
        ("observaciones", "mediciones"),
    ):
        if not (collection := open_collection(warehouse, name)).table.exists():
            collection.replace(dataset[source_table])


def insert_into_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert valid incoming documents into the migrated collections and return all stations and readings.

    Validation is enforced on every collection in ``out_dir``. The stations and the time series are seeded
    from ``data_dir``. ``entrega_id`` is null for documents that were migrated rather than inserted.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _initialize_collections(dataset, warehouse)
    collections = insert_documents(dataset["documentos_entrantes"], warehouse)
    return union_by_name(
        collections[name].select(
            F.lit(name).alias("coleccion"),
            "_id",
            "entrega_id",
            *validation.FIELDS[name][1:],
        )
        for name in ("estaciones", "observaciones")
    )


INSERT_INTO_COLLECTIONS_SQL = f"""
WITH {DOCUMENT_FIELDS_CTE},
valid AS (
    SELECT coleccion, entrega_id, map(list(campo), list(text)) AS field FROM typed_fields
    WHERE coleccion IN ('estaciones', 'observaciones') GROUP BY coleccion, entrega_id HAVING bool_and(passes))
SELECT DISTINCT ON (coleccion, _id) * FROM (
    SELECT coleccion, field['_id'] AS _id, entrega_id, field['nombre'] AS nombre, field['municipio_id'] AS municipio_id,
           field['latitud']::DOUBLE AS latitud, field['longitud']::DOUBLE AS longitud,
           field['estacion_id'] AS estacion_id, field['sensor_id'] AS sensor_id, field['valor']::DOUBLE AS valor,
           field['unidad_medida'] AS unidad_medida, field['fecha']::TIMESTAMP AS fecha
    FROM valid
    UNION ALL BY NAME SELECT 'estaciones' AS coleccion, * FROM estaciones_doc
    UNION ALL BY NAME SELECT 'observaciones' AS coleccion, * FROM mediciones)
ORDER BY entrega_id NULLS FIRST
"""


def repair_timeseries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored time series with the relational readings and return the full repaired series.

    Documents that match a reading keep their id, also returned as ``id_previo``. Extra documents are deleted,
    and missing readings are inserted with their ``observacion_id``. The time series and the station documents in
    ``out_dir`` are seeded from ``data_dir``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _initialize_collections(dataset, warehouse)
    repaired_df = repair_time_series(dataset, warehouse)
    previous_id = F.when(F.col("observacion_id").isNull(), F.col("_id")).alias(
        "id_previo"
    )
    return repaired_df.select(
        "_id", previous_id, "observacion_id", *validation.FIELDS["observaciones"][1:]
    )


REPAIR_TIMESERIES_SQL = f"""
WITH owners AS (
    SELECT _id AS estacion_id, min(id) AS code
    FROM estaciones_doc JOIN estaciones USING (latitud, longitud) GROUP BY 1),
documents AS (
    SELECT *, row_number() OVER (PARTITION BY code, fecha, valor ORDER BY _id) AS place
    FROM mediciones LEFT JOIN owners USING (estacion_id)),
readings AS (
    SELECT id, estacion_id AS code, sensor_id AS sensor_code, valor, unidad_medida, fecha,
           row_number() OVER (PARTITION BY estacion_id, fecha, valor ORDER BY id) AS place
    FROM observaciones),
sensors AS (
    SELECT DISTINCT ON (sensor_code) sensor_code, sensor_id FROM documents JOIN readings USING (code, fecha, valor)
    WHERE sensor_id IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, sensor_id),
kept AS (
    FROM documents WHERE code IS NULL UNION ALL FROM documents SEMI JOIN readings USING (code, fecha, valor, place))
SELECT _id, _id AS id_previo, NULL::BIGINT AS observacion_id, estacion_id, sensor_id, valor, unidad_medida, fecha
FROM kept
UNION ALL
SELECT {document_id_sql("reparacion", "id || ':0'")}, NULL, id, estacion_id, sensor_id, valor, unidad_medida, fecha
FROM (FROM readings ANTI JOIN documents USING (code, fecha, valor, place))
JOIN (SELECT code, min(estacion_id) AS estacion_id FROM owners GROUP BY code) USING (code)
LEFT JOIN sensors USING (sensor_code)
"""
