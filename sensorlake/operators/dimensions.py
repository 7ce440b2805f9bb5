"""Build the place, station and sensor dimensions from a raw export and backfill foreign keys on raw rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.grouping import mode_per_group, union_by_name
from sensorlake.operators.ordered import assign_sequential_ids
from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import RELATIONAL_SCHEMAS, Model
from sensorlake.session import run_concurrently, is_broadcastable
from sensorlake.sources.scratch import materialize, spill_to_parquet

PLACE_COLUMNS = ("departamento", "zonahidrografica", "municipio")


def extract_dimension(
    rows: DataFrame, columns: Sequence[str], first: int = 1
) -> DataFrame:
    """Return the distinct combinations of ``columns`` without nulls, with sequential ids from ``first`` in sort order.

    Input small enough to broadcast is numbered lazily in a single partition, avoiding an extra job and a shuffle.
    """
    values = rows.select(*columns).dropna()
    if not is_broadcastable(rows):
        return assign_sequential_ids(values.distinct(), columns, first)
    sorted_values = values.coalesce(1).distinct().sortWithinPartitions(*columns)
    return sorted_values.select(
        (F.monotonically_increasing_id() + first).alias("id"), "*"
    )


def _assign_place_ids(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return provinces, zones and municipalities with surrogate keys, keeping the raw column names."""
    sort_keys = (
        ["departamento"],
        ["zonahidrografica"],
        ["zonahidrografica", "municipio", "departamento"],
    )
    places = spill_to_parquet(raw.select(*PLACE_COLUMNS).distinct())
    provinces, zones, municipalities = run_concurrently(
        raw.sparkSession,
        *(partial(extract_dimension, places, columns) for columns in sort_keys)
    )
    municipalities = lookup_join(
        municipalities,
        provinces.withColumnRenamed("id", "departamento_id"),
        ["departamento"],
    )
    municipalities = lookup_join(
        municipalities, zones.withColumnRenamed("id", "zona_id"), ["zonahidrografica"]
    )
    return provinces, zones, municipalities


def _build_place_tables(
    provinces: DataFrame, zones: DataFrame, municipalities: DataFrame
) -> dict[str, DataFrame]:
    return {
        "departamentos": provinces.toDF("id", "nombre"),
        "zonas": zones.toDF("id", "nombre"),
        "municipios": municipalities.select(
            "id", F.col("municipio").alias("nombre"), "departamento_id", "zona_id"
        ),
    }


def extract_places(raw: DataFrame) -> dict[str, DataFrame]:
    """Build the three place tables, treating each distinct spelling as a separate place.

    Provinces and zones are numbered by name; municipalities by zone, name and province.
    """
    return _build_place_tables(*_assign_place_ids(raw))


def uppercase_place_names(rows: DataFrame) -> DataFrame:
    """Upper-case the place name columns that are present in ``rows``."""
    return rows.withColumns(
        {name: F.upper(name) for name in PLACE_COLUMNS if name in rows.columns}
    )


def resolve_station_attributes(accepted: DataFrame) -> DataFrame:
    """Return one row per station code (``id``) with its most frequent attributes, weighted by ``copias``.

    The mode is taken over the combination of ``nombre``, upper-cased place names and coordinates.
    """
    attribute_cols = [
        "nombreestacion",
        "municipio",
        "zonahidrografica",
        "departamento",
        "latitud",
        "longitud",
    ]
    stations = mode_per_group(
        uppercase_place_names(accepted),
        ["codigoestacion"],
        attribute_cols,
        weight="copias",
    )
    return stations.withColumnsRenamed(
        {"codigoestacion": "id", "nombreestacion": "nombre"}
    )


def resolve_sensor_attributes(accepted: DataFrame) -> DataFrame:
    """Return each sensor code (``id``) with its most frequent description (``nombre``), weighted by ``copias``."""
    return mode_per_group(
        accepted, ["codigosensor"], ["descripcionsensor"], weight="copias"
    ).toDF("id", "nombre")


def build_dimensions(accepted: DataFrame) -> dict[str, DataFrame]:
    """Build the five dimension tables from accepted raw rows, each representing ``copias`` source rows.

    Place names are upper-cased. Conflicting attributes for a station or sensor are resolved to the
    most frequent combination, so that its code can be a primary key.
    """
    provinces, zones, municipalities = _assign_place_ids(
        uppercase_place_names(accepted)
    )
    municipality_ids = municipalities.select(
        *PLACE_COLUMNS, F.col("id").alias("municipio_id")
    )
    stations = lookup_join(
        resolve_station_attributes(accepted),
        municipality_ids,
        PLACE_COLUMNS,
        derived_from=accepted,
    )
    return {
        **_build_place_tables(provinces, zones, municipalities),
        "estaciones": stations.select(*RELATIONAL_SCHEMAS["estaciones"].names),
        "sensores": resolve_sensor_attributes(accepted),
    }


def extract_natural_dimension(
    rows: DataFrame, key: str, attributes: Mapping[str, Column]
) -> DataFrame:
    """Return the distinct attribute combinations for each non-null natural key, aliased as ``id``.

    ``filas`` counts the source rows per combination, and ``variantes`` the combinations per key. A key
    with more than one combination would violate the primary key constraint.
    """
    variants = materialize(
        rows.filter(F.col(key).isNotNull())
        .groupBy(
            F.col(key).alias("id"),
            *(column.alias(name) for name, column in attributes.items())
        )
        .agg(F.count("*").alias("filas"))
    )
    return lookup_join(
        variants, variants.groupBy("id").agg(F.count("*").alias("variantes")), ["id"]
    )


@dataclass(frozen=True)
class NameLookup:
    """Lookup spec that resolves the foreign ``key`` by joining to ``table`` on the ``name`` and ``scope`` columns."""

    table: str
    name: str
    key: str
    scope: tuple[str, ...] = ()


PROVINCE = NameLookup("departamentos", "departamento", "departamento_id")
ZONE = NameLookup("zonas", "zonahidrografica", "zona_id")
MUNICIPALITY = NameLookup(
    "municipios", "municipio", "municipio_id", scope=("departamento_id", "zona_id")
)
PLACE_LOOKUPS = (PROVINCE, ZONE, MUNICIPALITY)


def _backfill_with_match_count(
    rows: DataFrame, model: Model, lookup: NameLookup
) -> DataFrame:
    """Backfill the key as in `backfill_key` and add ``_matches``, the number of matching dimension rows."""
    ids_by_name = (
        model[lookup.table]
        .groupBy(F.lower("nombre").alias("_name"), *lookup.scope)
        .agg(F.min("id").alias("_id"), F.count("*").alias("_matches"))
    )
    resolved_id = F.when(F.col("_matches") == 1, F.col("_id"))
    other_cols = [name for name in rows.columns if name != lookup.key]
    key = (
        F.coalesce(lookup.key, resolved_id)
        if lookup.key in rows.columns
        else resolved_id
    )
    joined = lookup_join(
        rows.withColumn("_name", F.lower(lookup.name)),
        ids_by_name,
        ["_name", *lookup.scope],
        "left",
    )
    return joined.select(*other_cols, key.alias(lookup.key), "_matches")


def backfill_key(rows: DataFrame, model: Model, lookup: NameLookup) -> DataFrame:
    """Backfill a foreign key with a case-insensitive name lookup, preserving existing keys.

    The key stays null when the name is unmatched or ambiguous, so the row count never changes.
    """
    return _backfill_with_match_count(rows, model, lookup).drop("_matches")


def backfill_keys(raw: DataFrame, model: Model) -> DataFrame:
    """Backfill the province, zone and municipality ids on raw rows."""
    for lookup in PLACE_LOOKUPS:
        raw = backfill_key(raw, model, lookup)
    return raw


def find_ambiguous_names(raw: DataFrame, model: Model) -> DataFrame:
    """Return the names that `backfill_keys` cannot resolve because they match multiple dimension rows."""
    keys = [lookup.key for lookup in PLACE_LOOKUPS if lookup.key in raw.columns]
    place_counts = materialize(raw.groupBy(*PLACE_COLUMNS, *keys).count())
    reports = []
    for lookup in PLACE_LOOKUPS:
        backfilled = _backfill_with_match_count(place_counts, model, lookup)
        reports.append(
            backfilled.filter(
                F.col(lookup.key).isNull() & (F.col("_matches") > 1)
            ).select(
                F.lit(lookup.table).alias("dimension"),
                F.col(lookup.name).alias("nombre"),
                F.col("_matches").alias("coincidencias"),
                "count",
            )
        )
        place_counts = backfilled.drop("_matches")
    return (
        union_by_name(reports)
        .groupBy("dimension", "nombre", "coincidencias")
        .agg(F.sum("count").alias("filas"))
    )
