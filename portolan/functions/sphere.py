"""Distances on the Earth, and cells of space in which points that are close to each other meet.

The cells are cubes around the Earth's centre. So they are equally large everywhere, and neither the
poles nor the 180th meridian needs care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """The distance of two points given in degrees, in the unit of ``radius``; NULL if one is missing."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    root = F.sqrt(half)
    return 2 * radius * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))  # rounding can exceed 1


def _axes(lon: Column, lat: Column) -> list[Column]:
    """A point's place in kilometres from the Earth's centre."""
    x, p = F.radians(lon), F.radians(lat)
    return [EARTH_RADIUS_KM * a for a in (F.cos(p) * F.cos(x), F.cos(p) * F.sin(x), F.sin(p))]


def cell_of(lon: Column, lat: Column, edge_km: float) -> Column:
    """The cell that holds a point."""
    return F.struct(*(F.floor(a / edge_km).cast("int").alias(n) for a, n in zip(_axes(lon, lat), "xyz", strict=True)))


def in_cells_within(points: DataFrame, lon: str, lat: str, km: float, edge_km: float, cell: str = "cell") -> DataFrame:
    """A row of ``points`` for each cell that holds a place up to ``km`` away from it."""
    reach, rows = km * (1 + 1e-9) + 1e-9, points
    for axis, name in zip(_axes(F.col(lon), F.col(lat)), "xyz", strict=True):
        ends = (F.floor((axis + d) / edge_km).cast("int") for d in (-reach, reach))
        rows = rows.select("*", F.explode(F.sequence(*ends)).alias(f"_{name}"))
    return rows.withColumn(cell, F.struct(*(F.col(f"_{n}").alias(n) for n in "xyz"))).drop("_x", "_y", "_z")
