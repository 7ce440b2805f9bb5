"""Explicit schemas for the raw export, the relational model and the document model.

Schemas are never inferred: inference would turn the station code ``0042`` into the number 42.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# DataFrames keyed by table name, such as a plain dict or a `Dataset`.
Model = Mapping[str, DataFrame]

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_EXPORT_SCHEMA = _schema(
    codigoestacion=_TEXT,
    codigosensor=_TEXT,
    fechaobservacion=_TEXT,
    valorobservado=_NUMBER,
    nombreestacion=_TEXT,
    departamento=_TEXT,
    municipio=_TEXT,
    zonahidrografica=_TEXT,
    latitud=_NUMBER,
    longitud=_NUMBER,
    descripcionsensor=_TEXT,
    unidadmedida=_TEXT,
)

CORRECTIONS_SCHEMA = _schema(
    orden=_INTEGER, patron=_TEXT, nombre=_TEXT, latitud=_NUMBER, longitud=_NUMBER
)

# The relational model, with parent tables before child tables.
RELATIONAL_SCHEMAS = {
    "departamentos": _schema(id=_INTEGER, nombre=_TEXT),
    "zonas": _schema(id=_INTEGER, nombre=_TEXT),
    "municipios": _schema(
        id=_INTEGER, nombre=_TEXT, departamento_id=_INTEGER, zona_id=_INTEGER
    ),
    "estaciones": _schema(
        id=_TEXT, nombre=_TEXT, municipio_id=_INTEGER, latitud=_NUMBER, longitud=_NUMBER
    ),
    "sensores": _schema(id=_TEXT, nombre=_TEXT),
    "observaciones": _schema(
        id=_INTEGER,
        estacion_id=_TEXT,
        sensor_id=_TEXT,
        valor=_NUMBER,
        unidad_medida=_TEXT,
        fecha=_TIME,
    ),
}

DIMENSIONS = ("departamentos", "zonas", "municipios", "estaciones", "sensores")

# The table that each foreign key column references.
PARENT_TABLES = {
    "departamento_id": "departamentos",
    "zona_id": "zonas",
    "municipio_id": "municipios",
    "estacion_id": "estaciones",
    "sensor_id": "sensores",
}

# Maximum string lengths in the relational model, in characters.
STATION_CODE_LENGTH = 10
SENSOR_CODE_LENGTH = 4
UNIT_LENGTH = 4
NAME_LENGTH = 100

# Valid ranges (inclusive), in degrees Celsius, degrees north and degrees east.
TEMPERATURE_RANGE = (-50.0, 100.0)
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)

TABLE_COMMENTS = {
    "departamentos": "Provinces in which the network has stations",
    "zonas": "River-basin zones; they cut across provinces",
    "municipios": "Municipalities, each in one province and one zone",
    "estaciones": "Weather stations under the codes of the raw export",
    "sensores": "Sensor types, shared by all stations",
    "observaciones": "Air-temperature readings without exact duplicates",
}

COLUMN_COMMENTS = {
    "id": "Primary key",
    "nombre": "Display name",
    "departamento_id": "Province, a key of departamentos",
    "zona_id": "River-basin zone, a key of zonas",
    "municipio_id": "Municipality, a key of municipios",
    "latitud": "Degrees north",
    "longitud": "Degrees east",
    "estacion_id": "Reporting station, a key of estaciones",
    "sensor_id": "Sensor type, a key of sensores",
    "valor": "Temperature as reported",
    "unidad_medida": "Unit as reported",
    "fecha": "Wall-clock time of the reading",
    "mes": "First day of the reading's month; a filter on it skips the other months",
}


def foreign_keys(table: str) -> dict[str, str]:
    """Map each foreign key column of a model table to its parent table."""
    return {
        column: PARENT_TABLES[column]
        for column in RELATIONAL_SCHEMAS[table].names
        if column in PARENT_TABLES
    }


def to_document_field(column: str) -> str:
    """Return the exported document field name for a relational column. Keys become ``codigo`` or ``*_codigo``."""
    if column == "id":
        return "codigo"
    return column.removesuffix("_id") + "_codigo" if column in PARENT_TABLES else column


# Schemas of the documents exported from the relational model: key columns are renamed and timestamps are strings.
EXPORTED_SCHEMAS = {
    table: _schema(
        **{
            to_document_field(f.name): _TEXT if f.dataType == _TIME else f.dataType
            for f in schema
        }
    )
    for table, schema in RELATIONAL_SCHEMAS.items()
}

STATION_DOCUMENT_SCHEMA = _schema(
    _id=_TEXT, nombre=_TEXT, municipio_id=_TEXT, latitud=_NUMBER, longitud=_NUMBER
)

TIME_SERIES_SCHEMA = _schema(
    _id=_TEXT,
    estacion_id=_TEXT,
    sensor_id=_TEXT,
    valor=_NUMBER,
    unidad_medida=_TEXT,
    fecha=_TIME,
)

INCOMING_DOCUMENT_SCHEMA = _schema(
    entrega_id=_INTEGER, coleccion=_TEXT, documento=_TEXT
)

# Every table that a data directory can contain.
INPUT_SCHEMAS = {
    "datos_provisionales": RAW_EXPORT_SCHEMA,
    "correcciones": CORRECTIONS_SCHEMA,
    **RELATIONAL_SCHEMAS,
    "observaciones_doc": EXPORTED_SCHEMAS["observaciones"],
    "estaciones_doc": STATION_DOCUMENT_SCHEMA,
    "mediciones": TIME_SERIES_SCHEMA,
    "documentos_entrantes": INCOMING_DOCUMENT_SCHEMA,
}
