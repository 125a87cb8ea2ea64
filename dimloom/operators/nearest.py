"""The nearest of many places to each of many others, on a sphere.

Places lie in cubes of a grid through the sphere, so neither the poles nor the date line
need care. Whatever is no farther away than a cube's edge lies in the cube or one of its 26
neighbours. Small cubes settle most places; only those without a neighbour within the
edge go on to cubes four times as wide, the last of which span the globe.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.sources.workspace import scratch_table

EARTH_KM = 6371.0
# Edges as parts of the radius: 3 km to the whole sphere.
EDGES = [2.0 / 4**k for k in range(6, -1, -1)]


def known_position(lon: str, lat: str) -> Column:
    """False for a position that is missing, not a number, zero or outside the globe."""
    def real(c: str, most: int) -> Column:
        x = F.col(c).cast("double")
        return F.coalesce(~F.isnan(x) & (x != 0) & (F.abs(x) <= most), F.lit(False))
    return real(lon, 180) & real(lat, 90)


def distance_km(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Great-circle distance."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon) - F.radians(other_lon)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(edge: float) -> list[Column]:
    lon, lat = F.radians("lon"), F.radians("lat")
    return [F.floor(x / edge) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest(places: DataFrame, others: DataFrame) -> DataFrame:
    """``(lon, lat, id, km)`` for every position of ``places(lon, lat)``: the nearest of
    ``others(lon, lat, id)``, the smallest id on ties. Positions must be known."""
    others, _ = scratch_table(others.groupBy("lon", "lat").agg(F.min("id").alias("id")), "nearest-others")
    left, _ = scratch_table(places.select("lon", "lat").distinct(), "nearest-places")
    found, around = None, F.explode(F.array(*[F.struct(*[F.lit(d).alias(c) for c, d in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)]))
    for edge in EDGES:
        x, y, z = _cell(edge)
        reach = F.lit(math.inf if edge == EDGES[-1] else 2 * EARTH_KM * math.asin(edge / 2) * (1 - 1e-9))
        near = left.select("lon", "lat", x.alias("cx"), y.alias("cy"), z.alias("cz"), around.alias("step")).select(
            "lon", "lat", *[(F.col(f"c{c}") + F.col(f"step.{c}")).alias(c) for c in "xyz"])
        there = others.select(F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "id", x.alias("x"), y.alias("y"), z.alias("z"))
        best = (near.join(there, ["x", "y", "z"]).groupBy("lon", "lat")
                .agg(F.min(F.struct(distance_km("lon", "lat", "to_lon", "to_lat").alias("km"), "id")).alias("best"))
                .select("lon", "lat", "best.id", "best.km").where(F.col("km") <= reach))
        settled, _ = scratch_table(best, "nearest-found")
        found = settled if found is None else found.unionByName(settled)
        left, _ = scratch_table(left.join(settled, ["lon", "lat"], "left_anti"), "nearest-left")
        if left.isEmpty():
            break
    return found
