"""Enrich stations and readings with their municipality, river-basin zone and province."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import PARENT_TABLES, Model
from sensorlake.session import is_broadcastable

# A municipality's two parent dimensions. Neither is nested within the other.
_REGIONS = ("zona", "departamento")


def _prefixed_dimension(model: Model, entity: str) -> DataFrame:
    key = f"{entity}_id"
    return model[PARENT_TABLES[key]].withColumnsRenamed(
        {"id": key, "nombre": f"{entity}_nombre"}
    )


def _stations_with_regions(model: Model, regions: Sequence[str]) -> DataFrame:
    municipalities = _prefixed_dimension(model, "municipio")
    for region in regions:
        municipalities = lookup_join(
            municipalities, _prefixed_dimension(model, region), [f"{region}_id"]
        )
    stations = _prefixed_dimension(model, "estacion").drop("latitud", "longitud")
    return lookup_join(
        stations, municipalities, ["municipio_id"], derived_from=model["municipios"]
    )


def station_locations(model: Model) -> DataFrame:
    """Return the id and name of each station and of its municipality, zone and province."""
    columns = [
        f"{entity}_{field}"
        for entity in ("estacion", "municipio", *_REGIONS)
        for field in ("id", "nombre")
    ]
    return _stations_with_regions(model, _REGIONS).select(*columns)


def observation_locations(model: Model) -> DataFrame:
    """Return `station_locations` for each reading. Dimensions are joined first, so readings are joined only once."""
    stations = station_locations(model)
    readings = model["observaciones"].select(
        F.col("id").alias("observacion_id"), "estacion_id"
    )
    enriched = lookup_join(
        readings, stations, ["estacion_id"], derived_from=model["estaciones"]
    )
    return enriched.select("observacion_id", *stations.columns)


def with_zone(readings: DataFrame, model: Model) -> DataFrame:
    """Add ``zona_id`` to individual readings, dropping those without a zone."""
    zones = _stations_with_regions(model, ()).select("estacion_id", "zona_id")
    return lookup_join(
        readings, zones, ["estacion_id"], derived_from=model["estaciones"]
    )


def with_location(summaries: DataFrame, model: Model, *regions: str) -> DataFrame:
    """Add location columns to per-station summaries, which are no longer skewed by station.

    Always adds the station's name, its municipality and both parent ids. Pass ``"zona"`` or
    ``"departamento"`` to also add that parent's name. Stations with an unmatched foreign key are dropped.
    """
    stations = _stations_with_regions(model, regions)
    return summaries.join(
        F.broadcast(stations) if is_broadcastable(model["estaciones"]) else stations,
        "estacion_id",
    )
