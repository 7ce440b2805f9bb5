"""Validate raw export rows and convert the valid ones to readings."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.evaluation import evaluate_once
from sensorlake.functions.numbers import is_finite
from sensorlake.functions.times import parse_export_time
from sensorlake.operators.ordered import assign_sequential_ids
from sensorlake.operators.readings import READING_KEY
from sensorlake.schemas import (
    NAME_LENGTH,
    RAW_EXPORT_SCHEMA,
    SENSOR_CODE_LENGTH,
    STATION_CODE_LENGTH,
    UNIT_LENGTH,
)
from sensorlake.sources.scratch import spill_by_flag

# The raw columns that make up a reading. The others describe its station and sensor.
READING_COLUMNS = (
    "codigoestacion",
    "codigosensor",
    "valorobservado",
    "unidadmedida",
    "fechaobservacion",
)

NAME_COLUMNS = (
    "nombreestacion",
    "departamento",
    "municipio",
    "zonahidrografica",
    "descripcionsensor",
)
_NUMBER_COLUMNS = ("valorobservado", "latitud", "longitud")

MAX_LENGTHS = {
    "codigoestacion": STATION_CODE_LENGTH,
    "codigosensor": SENSOR_CODE_LENGTH,
    "unidadmedida": UNIT_LENGTH,
    **dict.fromkeys(NAME_COLUMNS, NAME_LENGTH),
}

# In priority order: a row that fails several checks gets the first matching reason.
REJECTION_REASONS = ("con_nulos", "fecha_invalida", "valor_invalido", "texto_largo")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def with_parsed_timestamp(raw: DataFrame) -> DataFrame:
    """Parse ``fechaobservacion`` into a new ``fecha`` column, which is null for invalid timestamps."""
    return raw.select(
        "*", evaluate_once(fecha=parse_export_time(F.col("fechaobservacion")))
    )


def screen(raw: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Validate ``columns``, adding ``fecha`` and the rejection reason ``motivo`` (null for valid rows)."""
    failure_conditions = (
        _any(F.col(name).isNull() for name in columns),
        F.col("fecha").isNull(),
        _any(~is_finite(F.col(name)) for name in columns if name in _NUMBER_COLUMNS),
        _any(
            F.length(name) > MAX_LENGTHS[name]
            for name in columns
            if name in MAX_LENGTHS
        ),
    )
    reason = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in zip(REJECTION_REASONS, failure_conditions)
        )
    )
    return with_parsed_timestamp(raw).select("*", evaluate_once(motivo=reason))


def accepted(screened: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return screened.filter(F.col("motivo").isNull())


def copies(df: DataFrame) -> Column:
    """Return ``copias``, the number of raw rows each row represents, defaulting to 1 if the column is missing."""
    return (
        F.col("copias")
        if "copias" in df.columns
        else F.lit(1).cast("long").alias("copias")
    )


def rejected(screened: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their reason (``motivo``) and raw row count (``copias``)."""
    return screened.filter(F.col("motivo").isNotNull()).select(
        *RAW_EXPORT_SCHEMA.names, "motivo", copies(screened)
    )


def deduplicate_and_summarise(screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `distinct_readings` and a summary of the screened rows, using one scan and one shuffle.

    The summary keeps everything except the accepted measurements, with row counts in ``copias``. It is a small
    table from which both the dimensions and the quarantine table are derived.
    """
    measurement_cols = ("fechaobservacion", "valorobservado", "unidadmedida")
    is_rejected = F.col("motivo").isNotNull()
    summary_cols = [*RAW_EXPORT_SCHEMA.names, "motivo"]
    masked_cols = [
        (
            F.when(is_rejected, F.col(name)).alias(name)
            if name in measurement_cols
            else name
        )
        for name in summary_cols
    ]
    df = to_readings_schema(screened, *masked_cols)
    reading_cols = to_readings_schema(screened).columns
    grouped = df.groupingSets([summary_cols, [*reading_cols, "motivo"]], *df.columns)
    aggregated = grouped.agg(
        F.count("*").alias("copias"), (F.grouping("fecha") == 1).alias("is_digest")
    )
    summary, readings = spill_by_flag(aggregated, "is_digest")
    return accepted(readings).select(*reading_cols), summary.select(
        *summary_cols, "copias"
    )


def to_readings_schema(parsed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map raw rows with a parsed ``fecha`` to the readings table's columns, appending any ``extra_cols``."""
    return parsed.select(
        F.col("codigoestacion").alias("estacion_id"),
        F.col("codigosensor").alias("sensor_id"),
        F.col("valorobservado").alias("valor"),
        F.col("unidadmedida").alias("unidad_medida"),
        "fecha",
        *extra_cols,
    )


def distinct_readings(screened: DataFrame) -> DataFrame:
    """Deduplicate accepted readings, ignoring timestamp format. Different values at one timestamp are all kept."""
    return to_readings_schema(accepted(screened)).distinct()


def build_fact(screened: DataFrame) -> DataFrame:
    """Build the readings fact table, with deterministic ids ordered by station and time."""
    return assign_sequential_ids(distinct_readings(screened), READING_KEY)
