"""Geospatial expressions for coordinates, an equal-area projection and a hierarchical square grid.

The projection is x = R * lon, y = R * sin(lat), in km, which preserves area. A cell at level L
is a square of side 2 * 2^L km, and each parent cell contains four cells from the level below.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
BASE_CELL_KM = 2.0

CELL_KEY = ["ix", "iy"]


def is_located(lon: ColumnOrName = "lon", lat: ColumnOrName = "lat") -> Column:
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def plane_x(lon: ColumnOrName) -> Column:
    return F.radians(lon) * EARTH_RADIUS_KM


def plane_y(lat: ColumnOrName) -> Column:
    return F.sin(F.radians(lat)) * EARTH_RADIUS_KM


def cell_side_km(level: int | Column) -> float | Column:
    return BASE_CELL_KM * 2.0**level


def cell_of(lon: ColumnOrName, lat: ColumnOrName, level: int = 0) -> list[Column]:
    """Return `ix` and `iy` of the cell containing a point. Assumes valid coordinates."""
    side_km = cell_side_km(level)
    return [
        F.floor(plane_x(lon) / side_km).cast("int").alias("ix"),
        F.floor(plane_y(lat) / side_km).cast("int").alias("iy"),
    ]


def ancestor_cell(levels_up: int | str) -> list[Column]:
    """Return `ix` and `iy` of the ancestor cell. `levels_up` is a constant or a per-row SQL expression."""
    return [
        F.expr(f"shiftright({axis}, {levels_up}) AS {axis}") for axis in ("ix", "iy")
    ]


def cell_centre(level: int = 0) -> list[Column]:
    """Return `lon` and `lat` of the centre of cell (`ix`, `iy`), clamping latitude to [-90, 90]."""
    scale = cell_side_km(level) / EARTH_RADIUS_KM
    return [
        F.expr(f"degrees((ix + 0.5D) * {scale!r}D) AS lon"),
        F.expr(
            f"degrees(asin(greatest(-1D, least(1D, (iy + 0.5D) * {scale!r}D)))) AS lat"
        ),
    ]


def great_circle_km(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(lon_a, lon_b)
    )
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
