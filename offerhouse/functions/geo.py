"""Column expressions for coordinates in degrees and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    concat,
    cos,
    format_string,
    lit,
    radians,
    rtrim,
    sin,
    sqrt,
    when,
)

from offerhouse.functions import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0


def _format_degrees(degrees: ColumnOrName) -> Column:
    # A decimal cast rounds like format_string and is much faster, but overflows on large values.
    rounded = column(degrees).try_cast("decimal(12, 6)").cast("string")
    padded = coalesce(rounded, format_string("%.6f", degrees))
    text = rtrim(rtrim(padded, lit("0")), lit("."))
    return when(F.abs(degrees) < float("inf"), text)


def geolocation(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Format as ``48,-0.0005``: up to six decimals, no exponent; null unless both are finite."""
    return concat(_format_degrees(latitude), lit(","), _format_degrees(longitude))


def is_valid_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that the coordinates are in range and not (0, 0), the placeholder for unknown."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return in_range & ((column(latitude) != 0) | (column(longitude) != 0))


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine great-circle distance; exactly 0 for identical coordinates."""

    def haversine(a: ColumnOrName, b: ColumnOrName) -> Column:
        return F.pow(sin(radians(column(b) - column(a)) / 2), 2)

    lon_scale = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(haversine(lat_a, lat_b) + lon_scale * haversine(lon_a, lon_b))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, so grids have no antimeridian or polar edge cases."""
    lat = radians(latitude)
    lon = radians(longitude)
    axis_distance = EARTH_RADIUS_KM * cos(lat)
    return {
        "x": axis_distance * cos(lon),
        "y": axis_distance * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }
