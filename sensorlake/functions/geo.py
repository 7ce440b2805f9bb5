"""Positions and distances on a spherical Earth. Angles are in degrees, lengths in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schemas import LATITUDE_RANGE, LONGITUDE_RANGE

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return latitude.between(*LATITUDE_RANGE) & longitude.between(*LONGITUDE_RANGE)


def point(latitude: Column, longitude: Column) -> Column:
    """Convert to Earth-centred Cartesian ``(x, y, z)``, avoiding special cases at the poles and the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def _norm(*coordinates: Column) -> Column:
    return F.sqrt(sum(coordinate * coordinate for coordinate in coordinates))


def chord_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points, a lower bound on their great-circle distance."""
    return _norm(*(a[axis] - b[axis] for axis in "xyz"))


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance. Numerically stable for both nearby and antipodal points."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(chord_km(a, b), _norm(*(a[axis] + b[axis] for axis in "xyz")))
    )
