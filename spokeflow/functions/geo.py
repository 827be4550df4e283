"""Positions and great-circle distances. A position is a struct of latitude and longitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Distance differences below this many metres are dominated by floating-point error.
PRECISION_M = 1e-6

PLAIN_DECIMAL = r"\A[+-]?\d+(?:\.\d+)?\z"


def position(latitude: Column, longitude: Column) -> Column:
    """Build a position struct from coordinates in degrees."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def parse_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double; null for any other format."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def position_or_null(latitude: Column, longitude: Column) -> Column:
    """Build a position struct, or return null unless both coordinates are within range."""
    is_valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(is_valid, position(latitude, longitude))


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two positions; null if either is null."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_ecef(point: Column) -> dict[str, Column]:
    """Convert to ECEF x, y and z in metres, which are continuous at the poles and the date line."""
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    return {
        "x": EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }
