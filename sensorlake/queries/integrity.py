"""Data quality reports of rows that violate relational constraints or document validation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.integrity import (
    Length,
    Range,
    Required,
    find_orphan_keys,
    find_duplicate_keys,
    find_rule_violations,
)
from sensorlake.operators.screening import MAX_LENGTHS, NAME_COLUMNS
from sensorlake.operators.validation import MIN_NAME_LENGTH, MIN_UNIT_LENGTH
from sensorlake.schemas import LATITUDE_RANGE, LONGITUDE_RANGE, TEMPERATURE_RANGE
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.scratch import materialize

# Tables without database-enforced constraints, mapped to the column that identifies a row in reports.
_REQUIRED_CHECK_KEYS = {
    "datos_provisionales": "codigoestacion",
    "mediciones": "_id",
    "estaciones_doc": "_id",
}


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the raw export and the stored documents, per column and station code or id."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        find_rule_violations(
            dataset[table], [Required(column) for column in dataset[table].columns], key
        ).select(F.lit(table).alias("tabla"), "columna", "clave", "filas")
        for table, key in _REQUIRED_CHECK_KEYS.items()
    )


CHECK_REQUIRED_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, columna, clave, count(*) AS filas
        FROM (UNPIVOT (SELECT {key} AS clave, COLUMNS(*) IS NULL FROM {table})
              ON COLUMNS(* EXCLUDE (clave)) INTO NAME columna VALUE missing)
        WHERE missing GROUP BY ALL""" for table, key in _REQUIRED_CHECK_KEYS.items()
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary and unique key violations that loading the raw export and imported readings would cause."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset["datos_provisionales"]
    attributes_df = materialize(
        raw_df.drop("fechaobservacion", "valorobservado", "unidadmedida").distinct()
    )
    stations_df = attributes_df.select(
        "codigoestacion", "nombreestacion", "municipio", "latitud", "longitud"
    ).distinct()
    sensors_df = attributes_df.select("codigosensor", "descripcionsensor").distinct()
    municipalities_df = attributes_df.select(
        "municipio", "departamento", "zonahidrografica"
    ).distinct()

    def report_duplicates(
        rule_name: str, df: DataFrame, key_col: str | None, *extra_key_cols: str
    ) -> DataFrame:
        duplicates_df = find_duplicate_keys(
            df, [key_col, *extra_key_cols] if key_col else extra_key_cols
        )
        key_value = (F.col(key_col) if key_col else F.lit(None)).cast("string")
        return duplicates_df.select(
            F.lit(rule_name).alias("regla"),
            key_value.alias("clave"),
            *extra_key_cols,
            "filas",
        )

    reports = [
        report_duplicates("estacion_id", stations_df, "codigoestacion"),
        report_duplicates(
            "estacion_ubicacion", stations_df, None, "latitud", "longitud"
        ),
        report_duplicates("sensor_id", sensors_df, "codigosensor"),
        report_duplicates("sensor_nombre", sensors_df, "descripcionsensor"),
        report_duplicates(
            "municipio_nombre", municipalities_df, "municipio", "departamento"
        ),
        report_duplicates("observacion_id", dataset["observaciones_doc"], "codigo"),
    ]
    return union_by_name(reports).select(
        "regla",
        "clave",
        "departamento",
        "latitud",
        "longitud",
        F.col("filas").alias("total"),
    )


CHECK_UNIQUE_SQL = """
WITH stations AS (
    SELECT DISTINCT codigoestacion, nombreestacion, municipio, latitud, longitud FROM datos_provisionales),
sensors AS (SELECT DISTINCT codigosensor, descripcionsensor FROM datos_provisionales),
towns AS (SELECT DISTINCT municipio, departamento, zonahidrografica FROM datos_provisionales),
uses(regla, clave, departamento, latitud, longitud) AS (
    SELECT 'estacion_id', codigoestacion, NULL, NULL, NULL FROM stations
    UNION ALL SELECT 'estacion_ubicacion', NULL, NULL, latitud, longitud FROM stations
    UNION ALL SELECT 'sensor_id', codigosensor, NULL, NULL, NULL FROM sensors
    UNION ALL SELECT 'sensor_nombre', descripcionsensor, NULL, NULL, NULL FROM sensors
    UNION ALL SELECT 'municipio_nombre', municipio, departamento, NULL, NULL FROM towns
              WHERE departamento IS NOT NULL
    UNION ALL SELECT 'observacion_id', codigo::VARCHAR, NULL, NULL, NULL FROM observaciones_doc)
SELECT *, count(*) AS total FROM uses WHERE clave IS NOT NULL OR latitud + longitud IS NOT NULL
GROUP BY ALL HAVING total > 1
"""

# Foreign keys to check, as (child table, foreign key column, parent table, parent key).
_FOREIGN_KEYS = (
    ("observaciones", "estacion_id", "estaciones", "id"),
    ("observaciones", "sensor_id", "sensores", "id"),
    ("observaciones_doc", "estacion_codigo", "estaciones", "id"),
    ("observaciones_doc", "sensor_codigo", "sensores", "id"),
    ("datos_provisionales", "codigoestacion", "estaciones", "id"),
    ("datos_provisionales", "codigosensor", "sensores", "id"),
    ("estaciones", "municipio_id", "municipios", "id"),
    ("municipios", "zona_id", "zonas", "id"),
    ("municipios", "departamento_id", "departamentos", "id"),
    ("mediciones", "estacion_id", "estaciones_doc", "_id"),
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the relational model, the incoming data and the time series."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        find_orphan_keys(dataset[table], column, dataset[parent], key).select(
            F.lit(table).alias("tabla"), "*"
        )
        for table, column, parent, key in _FOREIGN_KEYS
    )


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, '{column}' AS columna, {column}::VARCHAR AS valor, count(*) AS filas
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent})
        GROUP BY {column}"""
    for table, column, parent, key in _FOREIGN_KEYS
)


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw strings that are too long for the relational model or too short for the document validators."""
    min_lengths = {
        "unidadmedida": MIN_UNIT_LENGTH,
        **dict.fromkeys(NAME_COLUMNS, MIN_NAME_LENGTH),
    }
    rules = [
        Length(column, min_lengths.get(column, 0), max_length)
        for column, max_length in MAX_LENGTHS.items()
    ]
    violations_df = find_rule_violations(
        Dataset(spark, data_dir)["datos_provisionales"], rules
    )
    return violations_df.select(
        "columna", "valor", "regla", F.length("valor").alias("caracteres"), "filas"
    )


CHECK_LENGTH_SQL = """
WITH bounds(columna, shortest, longest) AS (VALUES
    ('codigoestacion', 0, 10), ('codigosensor', 0, 4), ('unidadmedida', 2, 4), ('nombreestacion', 3, 100),
    ('departamento', 3, 100), ('municipio', 3, 100), ('zonahidrografica', 3, 100), ('descripcionsensor', 3, 100)),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (valorobservado, latitud, longitud) FROM datos_provisionales)
    ON COLUMNS(*) INTO NAME columna VALUE valor)
SELECT columna, valor, if(length(valor) < shortest, 'too_short', 'too_long') AS regla,
       length(valor)::INT AS caracteres, count(*) AS filas
FROM cells JOIN bounds USING (columna) WHERE length(valor) NOT BETWEEN shortest AND longest GROUP BY ALL
"""


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range temperatures and coordinates in the raw export and the relational and document stores."""
    dataset = Dataset(spark, data_dir)
    readings_check = ("estacion_id", [Range("valor", *TEMPERATURE_RANGE)])
    raw_rules = [
        Range("valorobservado", *TEMPERATURE_RANGE),
        Range("latitud", *LATITUDE_RANGE),
        Range("longitud", *LONGITUDE_RANGE),
    ]
    checks = {
        "datos_provisionales": ("codigoestacion", raw_rules),
        "observaciones": readings_check,
        "mediciones": readings_check,
    }
    return union_by_name(
        find_rule_violations(dataset[table], rules, station_col, "double").select(
            F.lit(table).alias("tabla"),
            "columna",
            F.col("clave").alias("estacion"),
            "valor",
            "regla",
            "filas",
        )
        for table, (station_col, rules) in checks.items()
    )


CHECK_RANGE_SQL = """
WITH cells(tabla, columna, estacion, valor, lowest, highest) AS (
    SELECT 'observaciones', 'valor', estacion_id, valor, -50, 100 FROM observaciones
    UNION ALL SELECT 'mediciones', 'valor', estacion_id, valor, -50, 100 FROM mediciones
    UNION ALL SELECT 'datos_provisionales', unnest(['valorobservado', 'latitud', 'longitud']), codigoestacion,
        unnest([valorobservado, latitud, longitud]), unnest([-50, -90, -180]), unnest([100, 90, 180])
    FROM datos_provisionales)
SELECT tabla, columna, estacion, valor,
       if(isnan(valor), 'not_a_number', if(valor < lowest, 'too_low', 'too_high')) AS regla, count(*) AS filas
FROM cells WHERE isnan(valor) OR valor NOT BETWEEN lowest AND highest GROUP BY ALL
"""
