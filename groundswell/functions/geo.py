"""Great-circle distances and one-degree grid cells. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    cos,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371.0

_MARGIN_DEGREES = 1e-6


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat)) * cos(radians(other_lat))
    half_chord = sqrt(
        haversine(other_lat - lat) + cos_lat_product * haversine(other_lon - lon)
    )
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def latitude_cells_in_radius(lat: Column, radius_km: float) -> Column:
    """Return the integer latitudes within ``radius_km`` of ``lat``, excluding the poles."""
    lat_delta = math.degrees(radius_km / EARTH_RADIUS_KM) + _MARGIN_DEGREES
    return _integer_range(
        greatest(lat - lat_delta, lit(-89.0)), least(lat + lat_delta, lit(89.0))
    )


def longitude_cells_in_radius(lat: Column, lon: Column, radius_km: float) -> Column:
    """Return the integer longitudes (-180 to 179) within the radius, or all of them if it covers a pole."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    contains_pole = F.abs(lat) + math.degrees(angular_radius) + _MARGIN_DEGREES >= 90
    lon_delta = (
        F.degrees(asin(math.sin(angular_radius) / cos(radians(lat)))) + _MARGIN_DEGREES
    )
    wrapped = transform(
        _integer_range(lon - lon_delta, lon + lon_delta),
        lambda cell_lon: pmod(cell_lon + 180, lit(360)) - 180,
    )
    return when(contains_pole, sequence(lit(-180), lit(179))).otherwise(wrapped)


def _integer_range(low: Column, high: Column) -> Column:
    first = ceil(low).cast("int")
    last = floor(high).cast("int")
    return when(first <= last, sequence(first, last))
