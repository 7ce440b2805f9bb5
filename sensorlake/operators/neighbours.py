"""Exact spatial search for stations near other stations or grid points, without a cross join.

Space is partitioned into cubes at least twice as wide as the search radius. Every point within a station's
radius then lies in one of at most eight surrounding cubes, so candidates can be found with an equi-join.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import (
    EARTH_RADIUS_KM,
    chord_km,
    distance_km,
    is_valid_coordinate,
    point,
)
from sensorlake.operators.grouping import top_per_group
from sensorlake.operators.skew import force_shuffle_join, salted_join
from sensorlake.sources.scratch import materialize

# Distances equal to the nearest millimetre are treated as ties.
_DISTANCE_DECIMALS = 6
_TIE_TOLERANCE_KM = 10.0**-_DISTANCE_DECIMALS

_Z_ORDER_BITS = 31

_CUBE_KEY = ("width", "x", "y", "z")
TILE_KEY = ("x", "y", "z", "block", "part")


def valid_station_positions(stations: DataFrame) -> DataFrame:
    """Return stations with valid coordinates as ``estacion_id``, ``latitud``, ``longitud`` and ``point``."""
    latitude = F.col("latitud")
    longitude = F.col("longitud")
    return stations.filter(is_valid_coordinate(latitude, longitude)).select(
        F.col("id").alias("estacion_id"),
        latitude,
        longitude,
        point(latitude, longitude).alias("point"),
    )


def _explode_search_cubes(queries: DataFrame) -> DataFrame:
    """Explode each query station into one row per cube of size ``width`` within its search radius (``reach``)."""
    origin = F.col("point")
    radius = F.col("reach")
    width = F.col("width")
    for axis in "xyz":
        cubes = F.sequence(
            F.floor((origin[axis] - radius) / width),
            F.floor((origin[axis] + radius) / width),
        )
        queries = queries.withColumn(axis, F.explode(cubes))
    return queries


def _with_containing_cube(positions: DataFrame) -> DataFrame:
    """Return each station as a candidate neighbour (``vecina_id``), keyed by its containing cube of size ``width``."""
    position, width = F.col("point"), F.col("width")
    cube = [F.floor(position[axis] / width).alias(axis) for axis in "xyz"]
    return positions.select(
        F.col("estacion_id").alias("vecina_id"), position.alias("there"), width, *cube
    )


def _filter_within_radius(candidates: DataFrame) -> DataFrame:
    """Keep pairs of distinct stations whose chord distance is within the query station's radius (``reach``)."""
    origin, target = F.col("point"), F.col("there")
    in_range = (F.col("estacion_id") != F.col("vecina_id")) & (
        chord_km(origin, target) <= F.col("reach")
    )
    return candidates.filter(in_range).select(
        "estacion_id", "vecina_id", distance_km(origin, target).alias("distancia_km")
    )


def neighbourhood_tiles(
    positions: DataFrame,
    radius_km: float,
    block_size: int,
    part_size: int | None = None,
) -> DataFrame:
    """Replicate `valid_station_positions` rows into `TILE_KEY` groups covering all station pairs within the radius.

    Each station is a query (``seeks``) in one block of about ``block_size`` stations from its cube, and a candidate
    in every block that may be within range. If ``part_size`` is set, each block's candidates are split into parts
    of about that size. Each query-candidate pair occurs in at most one tile.
    """
    radius = radius_km + _TIE_TOLERANCE_KM
    cube_rows = _explode_search_cubes(
        positions.withColumns({"reach": F.lit(radius), "width": F.lit(2 * radius)})
    )
    containing_cube = F.array(
        *(F.floor(F.col("point")[axis] / F.col("width")) for axis in "xyz")
    )
    cube_rows = cube_rows.withColumn(
        "at_home", F.array(*"xyz") == containing_cube
    ).drop("reach", "width")
    tile_counts = (
        cube_rows.select(*"xyz", "estacion_id", "at_home").distinct().groupBy(*"xyz")
    )
    tile_counts = tile_counts.agg(
        F.ceil(F.count_if("at_home") / block_size).alias("blocks"),
        (F.ceil(F.count("*") / part_size) if part_size else F.lit(1)).alias("parts"),
    )

    def hash_or_replicate(count_column: str, use_hash: Column) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64("estacion_id"), count_column))
        return F.explode(
            F.when(use_hash, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    return (
        force_shuffle_join(cube_rows)
        .join(tile_counts.filter(F.col("blocks") > 0), list("xyz"))
        .withColumn(
            "seeks", F.explode(F.array_distinct(F.array(F.lit(False), "at_home")))
        )
        .withColumn("block", hash_or_replicate("blocks", F.col("seeks")))
        .withColumn("part", hash_or_replicate("parts", ~F.col("seeks")))
        .select(*TILE_KEY, "seeks", *positions.columns)
    )


def nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """Find each station's ``k`` nearest neighbours, with no distance limit; ``puesto`` 1 is the nearest.

    Stations that are adjacent along a space-filling curve are usually close, and any ``k`` of them
    give an upper bound on the distance to the true neighbours. Each station uses that bound as its
    search radius, so dense clusters use small cubes and isolated stations use large ones.
    """
    origin = F.col("point")
    z_ordered = (
        valid_station_positions(stations)
        .withColumn("curve", _z_order())
        .repartitionByRange("curve", "estacion_id")
    )
    adjacent_window = (
        Window.partitionBy("stretch").orderBy("curve", "estacion_id").rowsBetween(-k, k)
    )
    chords = F.array_sort(
        F.transform("adjacent", lambda target: chord_km(origin, target))
    )
    queries = materialize(
        z_ordered.withColumn("stretch", F.spark_partition_id())
        .withColumn("adjacent", F.collect_list(origin).over(adjacent_window))
        .withColumn(
            "reach",
            F.coalesce(F.get(chords, k), F.lit(2 * EARTH_RADIUS_KM))
            + 2 * _TIE_TOLERANCE_KM,
        )
        .withColumn("width", F.pow(2.0, F.ceil(F.log2(2 * F.col("reach")))))
        .drop("curve", "stretch", "adjacent")
    )
    # Safe to collect: widths are powers of two from a few millimetres to the Earth's size, so under 40 values.
    widths = [row.width for row in queries.select("width").distinct().collect()]
    exploded_widths = F.explode(F.lit(widths).cast("array<double>"))
    candidates = _with_containing_cube(
        _limit_per_position(queries, k + 1).withColumn("width", exploded_widths)
    )
    pairs = _filter_within_radius(
        salted_join(
            candidates, force_shuffle_join(_explode_search_cubes(queries)), _CUBE_KEY
        )
    )
    nearest_first = [F.round("distancia_km", _DISTANCE_DECIMALS), "vecina_id"]
    nearest = top_per_group(pairs, ["estacion_id"], nearest_first, k, "puesto")
    return nearest.select("estacion_id", "puesto", "vecina_id", "distancia_km")


def _z_order() -> Column:
    """Compute the Z-order (Morton) index by interleaving the bits of latitude and longitude."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return F.conv(F.bin(F.floor(fraction * (2**_Z_ORDER_BITS - 1))), 4, 10).cast(
            "long"
        )

    return 2 * spread_bits((F.col("latitud") + 90) / 360) + spread_bits(
        (F.col("longitud") + 180) / 360
    )


def _limit_per_position(positions: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` stations with the smallest ids at each position, since distance ties are broken by id."""
    longitude = F.when(F.abs("latitud") < 90, F.col("longitud")).otherwise(0.0)
    normalized = positions.withColumn("longitud", longitude)
    return top_per_group(
        normalized, ["latitud", "longitud"], ["estacion_id"], limit, "rank"
    )


def grid_points_within(
    stations: DataFrame, radius_km: float, points_per_degree: int
) -> DataFrame:
    """Pair each station with every grid point (``fila``, ``columna``) within ``radius_km``, including the distance.

    Points are generated from each station's bounding box, so the full grid is never materialized.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    latitude = F.col("latitud")
    longitude = F.col("longitud")
    max_row = 90 * points_per_degree
    n_columns = 360 * points_per_degree
    first_row = F.greatest(
        F.floor((latitude - math.degrees(angular_radius)) * points_per_degree),
        F.lit(-max_row),
    )
    last_row = F.least(
        F.ceil((latitude + math.degrees(angular_radius)) * points_per_degree),
        F.lit(max_row),
    )
    sin_half_width = math.sin(angular_radius) / F.cos(F.radians(latitude))
    reaches_pole = F.abs(latitude) + math.degrees(angular_radius) >= 90
    half_width = F.when(reaches_pole, 180.0).otherwise(
        F.degrees(F.asin(F.least(sin_half_width, F.lit(1.0))))
    )
    first_column = F.floor((longitude - half_width) * points_per_degree)
    last_column = F.least(
        F.ceil((longitude + half_width) * points_per_degree),
        first_column + (n_columns - 1),
    )
    wrapped_column = (
        F.pmod(F.col("columna") + n_columns // 2, F.lit(n_columns)) - n_columns // 2
    )
    grid_point = point(
        F.col("fila") / points_per_degree, F.col("columna") / points_per_degree
    )
    return (
        valid_station_positions(stations)
        .withColumn("fila", F.explode(F.sequence(first_row, last_row)))
        .withColumn("columna", F.explode(F.sequence(first_column, last_column)))
        .select(
            "estacion_id",
            F.col("fila").cast("int"),
            wrapped_column.cast("int").alias("columna"),
            distance_km(F.col("point"), grid_point).alias("distancia_km"),
        )
        .filter(F.col("distancia_km") <= radius_km)
    )
