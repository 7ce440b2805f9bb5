"""Builders for small test inputs. All stations, locations and readings are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlake.schemas import INPUT_SCHEMAS

START = datetime(2024, 3, 1)


def time_at(days: float = 0, **offset: float) -> datetime:
    """Return a timestamp offset from midnight on 1 March 2024."""
    return START + timedelta(days, **offset)


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)


def reading(
    timestamp: datetime,
    value: float | None,
    station: str | None = "A",
    sensor: str = "01",
) -> tuple:
    """Build a reading row without an ID."""
    return station, sensor, None if value is None else float(value), "°C", timestamp


def hourly_readings(
    values: Iterable[float], start: datetime = START, **series_keys: str
) -> list[tuple]:
    """Build one reading per value, at hourly intervals from ``start``."""
    return [
        reading(start + timedelta(hours=index), value, **series_keys)
        for index, value in enumerate(values)
    ]


def with_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of relational readings, assigning IDs in input order."""
    return table(spark, "observaciones", with_ids(rows))


def object_id(number: int) -> str:
    """Format an integer as a 24-character hexadecimal ObjectId."""
    return f"{number:024x}"


def make_measurements_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of reading documents, assigning ObjectIds in input order."""
    return table(
        spark,
        "mediciones",
        [(object_id(row_id), *row) for row_id, *row in with_ids(rows)],
    )


PLACES = {
    "departamentos": [(1, "NORTE"), (2, "SUR")],
    "zonas": [(1, "RÍO ALTO"), (2, "COSTA")],
    "municipios": [(1, "VILLA", 1, 1), (2, "VILLA", 2, 2)],
    "estaciones": [
        ("A", "ALFA", 1, 5.0, -75.0),
        ("B", "BETA", 1, 5.1, -75.0),
        ("C", "GAMMA", 2, 5.0, -75.1),
    ],
    "sensores": [("01", "GARITA"), ("02", "SONDA")],
}


def model(
    spark: SparkSession, rows: Iterable[tuple] = (), **overrides: list[tuple]
) -> dict[str, DataFrame]:
    """Build a model with the given readings. By default, stations A and B are in zone 1 and C is in zone 2."""
    dimensions = {
        name: table(spark, name, dimension_rows)
        for name, dimension_rows in {**PLACES, **overrides}.items()
    }
    return {**dimensions, "observaciones": readings(spark, rows)}


def raw_row(**overrides: object) -> tuple:
    """Build a raw export row from valid defaults and the given column overrides."""
    defaults = {
        "codigoestacion": "A",
        "codigosensor": "01",
        "fechaobservacion": "03/01/2024 12:00:00 AM",
        "valorobservado": 20.0,
        "nombreestacion": "ALFA",
        "departamento": "NORTE",
        "municipio": "VILLA",
        "zonahidrografica": "RÍO ALTO",
        "latitud": 5.0,
        "longitud": -75.0,
        "descripcionsensor": "GARITA",
        "unidadmedida": "°C",
    }
    return tuple({**defaults, **overrides}.values())


def make_raw_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame of raw export rows."""
    return table(spark, "datos_provisionales", rows)


def reading_document(number: int = 1, **overrides: object) -> str:
    """Build a reading's JSON document from valid defaults and the given field overrides."""
    defaults = {
        "_id": {"$oid": object_id(number)},
        "valor": 20.5,
        "unidad_medida": "°C",
        "fecha": {"$date": "2024-03-01T00:00:00Z"},
        "estacion_id": {"$oid": object_id(100)},
        "sensor_id": "01",
    }
    return json.dumps({**defaults, **overrides})
