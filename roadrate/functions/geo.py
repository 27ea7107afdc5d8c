"""Geospatial expressions for coordinates, square grid cells and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0
CELL_DEGREES = 0.01
CELL_KEYS = ("cell_lat", "cell_lon")


def has_valid_coordinates() -> Column:
    """Check that `lat` and `lon` are within range. NaN is treated as out of range."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def has_gps_fix() -> Column:
    """Check that the coordinates are valid and not (0, 0), which receivers report when they have no fix."""
    return has_valid_coordinates() & ((F.col("lat") != 0) | (F.col("lon") != 0))


def cell_columns(cell_degrees: float = CELL_DEGREES) -> list[Column]:
    """Return `cell_lat` and `cell_lon`, the integer grid indices of the nearest cell centre."""
    cells_per_degree = 1 / cell_degrees
    return [
        F.floor(cells_per_degree * F.col(axis) + 0.5).try_cast("int").alias(name)
        for axis, name in zip(("lat", "lon"), CELL_KEYS)
    ]


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in km."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    z = EARTH_RADIUS_KM * F.sin(F.radians(lat))
    return [xy_radius * F.cos(F.radians(lon)), xy_radius * F.sin(F.radians(lon)), z]


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points in km, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(column(lat2) - column(lat1)) / 2)
    sin_half_dlon = F.sin(F.radians(column(lon2) - column(lon1)) / 2)
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
