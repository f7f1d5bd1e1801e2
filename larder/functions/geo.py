"""Geographic points, as ``struct<lon, lat>`` in degrees, and great-circle distances between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from larder.functions.numbers import as_column, is_finite, round_to_long

# Mean Earth radius, and the rounded metres-per-mile factor used in the shop's reports.
EARTH_RADIUS_M = 6_371_008.8
METRES_PER_MILE = 1609

EARTH_RADIUS_KM = EARTH_RADIUS_M / 1000


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """Build a point struct from a longitude and latitude."""
    return struct(as_column(lon).alias("lon"), as_column(lat).alias("lat"))


def has_finite_coordinates(point: Column | str) -> Column:
    """Return whether both coordinates are finite."""
    point = as_column(point)
    return is_finite(point["lon"]) & is_finite(point["lat"])


def distance_m(a: Column | str, b: Column | str) -> Column:
    """Return the haversine great-circle distance in metres, or null unless both points have finite coordinates."""
    a, b = as_column(a), as_column(b)
    lat_term = F.pow(sin(radians(b["lat"] - a["lat"]) / 2), 2)
    lon_term = F.pow(sin(radians(b["lon"] - a["lon"]) / 2), 2)
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    clamped = greatest(lit(0.0), least(lit(1.0), haversine))
    return when(
        has_finite_coordinates(a) & has_finite_coordinates(b),
        2 * EARTH_RADIUS_M * asin(sqrt(clamped)),
    )


def distance_km(a: Column | str, b: Column | str) -> Column:
    """Return the distance in kilometres, rounded half up to two decimals. Suppliers are ranked on this value."""
    return F.round(distance_m(a, b) / 1000, 2)


def distance_miles(
    a: Column | str, b: Column | str, metres_per_mile: float = METRES_PER_MILE
) -> Column:
    """Return the distance in miles, rounded half up to an integer."""
    return round_to_long(distance_m(a, b) / metres_per_mile)


def to_cartesian_km(point: Column | str) -> Column:
    """Convert the point to Earth-centred ``struct<x, y, z>``, avoiding edge cases at the poles and antimeridian."""
    point = as_column(point)
    lon = radians(point["lon"])
    lat = radians(point["lat"])
    return struct(
        (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat)).alias("z"),
    )


def chord_distance_km(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two Cartesian points, a monotonic lower bound on great-circle distance."""
    a, b = as_column(a), as_column(b)
    return sqrt(
        F.pow(a["x"] - b["x"], 2)
        + F.pow(a["y"] - b["y"], 2)
        + F.pow(a["z"] - b["z"], 2)
    )
