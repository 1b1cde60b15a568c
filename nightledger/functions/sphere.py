"""Distances and positions on a spherical Earth, in metres."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

from nightledger.functions.text import as_column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance, which stays accurate for points that are centimetres apart."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, avoiding grid discontinuities at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def chord_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def normalize_longitude(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return the canonical longitude of a point: 0 at the poles, and 180 instead of -180."""
    longitude = as_column(longitude)
    return (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


def squared_length(components: Iterable[Column]) -> Column:
    return reduce(add, (component * component for component in components))
