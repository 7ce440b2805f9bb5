"""Find the places, stations and sensors in a delivery that are new to the stored model. Existing rows never change."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.dimensions import (
    resolve_sensor_attributes,
    resolve_station_attributes,
    extract_dimension,
    uppercase_place_names,
)
from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import RELATIONAL_SCHEMAS, Model
from sensorlake.session import run_concurrently
from sensorlake.sources.scratch import spill_to_parquet

_MUNICIPALITY_KEY = ["municipio", "departamento"]


def last_id(df: DataFrame) -> int:
    """Return the maximum id, or 0 if there are no rows."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def missing_dimensions(accepted: DataFrame, stored: Model) -> dict[str, DataFrame]:
    """Return the rows to insert into each of the five dimension tables, given accepted raw rows with ``copias``.

    New stations and sensors use their most frequent attributes, and only new stations introduce new places. Place
    names are matched and inserted in upper case, and an ambiguous name resolves to the smallest id. A new
    municipality gets the alphabetically first zone among its stations. New ids continue from the stored maximum
    in name order, so they are deterministic.
    """
    stations = spill_to_parquet(
        resolve_station_attributes(accepted).join(
            stored["estaciones"].select("id"), "id", "left_anti"
        )
    )
    (provinces, province_ids), (zones, zone_ids) = run_concurrently(
        accepted.sparkSession,
        partial(
            _resolve_place_names,
            stations,
            stored["departamentos"],
            "departamento",
            "departamento_id",
        ),
        partial(
            _resolve_place_names,
            stations,
            stored["zonas"],
            "zonahidrografica",
            "zona_id",
        ),
    )
    municipalities = stations.groupBy(*_MUNICIPALITY_KEY).agg(
        F.min("zonahidrografica").alias("zonahidrografica")
    )
    municipalities = municipalities.join(
        _municipality_id_lookup(stored["municipios"], stored["departamentos"]),
        _MUNICIPALITY_KEY,
        "left_anti",
    )
    municipalities = spill_to_parquet(
        lookup_join(
            lookup_join(municipalities, province_ids, ["departamento"]),
            zone_ids,
            ["zonahidrografica"],
        )
    )
    municipalities = extract_dimension(
        municipalities,
        ["municipio", "departamento_id", "zona_id"],
        last_id(stored["municipios"]) + 1,
    )
    municipalities = municipalities.withColumnRenamed("municipio", "nombre")

    municipality_ids = _municipality_id_lookup(
        stored["municipios"].unionByName(municipalities),
        stored["departamentos"].unionByName(provinces),
    )
    return {
        "departamentos": provinces,
        "zonas": zones,
        "municipios": municipalities,
        "estaciones": lookup_join(
            stations, spill_to_parquet(municipality_ids), _MUNICIPALITY_KEY
        ).select(*RELATIONAL_SCHEMAS["estaciones"].names),
        "sensores": resolve_sensor_attributes(accepted).join(
            stored["sensores"].select("id"), "id", "left_anti"
        ),
    }


def _resolve_place_names(
    stations: DataFrame, stored: DataFrame, column: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the provinces or zones to insert, and the updated lookup from name (``column``) to id (``key``)."""

    def build_id_lookup(places: DataFrame) -> DataFrame:
        return places.groupBy(F.upper("nombre").alias(column)).agg(
            F.min("id").alias(key)
        )

    new_names = (
        stations.select(column)
        .distinct()
        .join(build_id_lookup(stored), column, "left_anti")
    )
    new_places = spill_to_parquet(
        extract_dimension(new_names, [column], last_id(stored) + 1).toDF("id", "nombre")
    )
    return new_places, build_id_lookup(stored.unionByName(new_places))


def _municipality_id_lookup(
    municipalities: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Build a lookup from upper-cased municipality and province names to ``municipio_id``."""
    province_names = provinces.select(
        F.col("id").alias("departamento_id"), F.col("nombre").alias("departamento")
    )
    joined = lookup_join(
        municipalities.withColumnRenamed("nombre", "municipio"),
        province_names,
        ["departamento_id"],
    )
    return (
        uppercase_place_names(joined)
        .groupBy(*_MUNICIPALITY_KEY)
        .agg(F.min("id").alias("municipio_id"))
    )
