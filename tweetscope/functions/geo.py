"""Point expressions for GeoJSON ``[longitude, latitude]`` arrays."""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lon_lat(coordinates) -> tuple[Column, Column]:
    """First and second array elements; a missing element is null (no ANSI error)."""
    coordinates = _col(coordinates)
    return F.get(coordinates, 0), F.get(coordinates, 1)


def mercator_x(lon) -> Column:
    """Mercator x on the unit sphere: longitude in radians."""
    return F.radians(_col(lon))


def mercator_y(lat) -> Column:
    """Mercator y on the unit sphere: asinh(tan(latitude in radians))."""
    return F.asinh(F.tan(F.radians(_col(lat))))


def grid_cell(value, cell_degrees: float) -> Column:
    """Index of the square grid cell, rounding toward minus infinity."""
    return F.floor(_col(value) / F.lit(float(cell_degrees))).cast("bigint")
