"""Sums over everything within a distance of many places, without comparing all pairs.

Places lie on a sphere in a grid of cubes, so that neither the date line nor the poles are
special.  A cube that lies within reach of a place as a whole adds its own sums.  One that lies
there in part is split into smaller cubes, and only in the smallest ones are places compared one
by one.  So a place costs about as much in a crowded region as in an empty one.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.search import EARTH_RADIUS_KM
from chatpulse.session import checkpoint_root

LEVELS = 4                     # the smallest cubes are 1/16 of the radius wide
CUBE = ["i", "j", "k"]
MARGIN_KM = 1e-7               # for rounding; places in doubtful cubes are compared


def _cube_distances(side: float) -> tuple[Column, Column]:
    """Squares of the least and the greatest distance from (x, y, z) to a point of the cube."""
    gaps = [(F.col(n) * side - F.col(c), F.col(c) - (F.col(n) + 1) * side) for n, c in zip(CUBE, "xyz")]
    least = sum(F.pow(F.greatest(low, high, F.lit(0.0)), 2) for low, high in gaps)
    return least, sum(F.pow(F.greatest(-low, -high), 2) for low, high in gaps)


def sums_within(spots: DataFrame, radius_km: float, sums: list[str]) -> DataFrame:
    """For each of ``spots`` (latitude, longitude, both unique together) the ``sums`` of all spots at
    most ``radius_km`` away, its own included."""
    checkpoint_root(spots.sparkSession)
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)  # straight through the sphere
    finest = reach / 2 ** LEVELS
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = spots.select("latitude", "longitude", *sums, (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"),
                          (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"), (F.sin(lat) * EARTH_RADIUS_KM).alias("z"))
    placed = placed.select("*", *[F.floor(F.col(c) / finest).alias(n) for n, c in zip(CUBE, "xyz")]).checkpoint(eager=True)

    def cubes(level: int) -> DataFrame:
        up = LEVELS - level
        return (placed.groupBy(*[F.shiftright(n, up).alias(n) for n in CUBE]).agg(*[F.sum(s).alias(s) for s in sums]))

    # Cubes are looked up by the cube that a place came from, so each place is shuffled once and not
    # once for every cube that may lie near it, most of which are empty.
    spot, around = ["latitude", "longitude", "x", "y", "z"], [f"around_{n}" for n in CUBE]
    near = F.explode(F.array(*map(F.lit, (-1, 0, 1))))
    inner = cubes(0)
    for n, key in zip(CUBE, around):
        inner = inner.withColumn("step", near).withColumn(key, F.col(n) + F.col("step")).drop("step")
    open_cubes = placed.select(*spot, *[F.shiftright(n, LEVELS).alias(key) for n, key in zip(CUBE, around)])
    found = []
    for level in range(LEVELS + 1):
        if level:  # each cube becomes those of its eight parts that hold places
            inner = cubes(level).select("*", *[F.shiftright(n, 1).alias(key) for n, key in zip(CUBE, around)])
        least, greatest = _cube_distances(reach / 2 ** level)
        touched = open_cubes.join(inner, around).drop(*around).where(least <= (reach + MARGIN_KM) ** 2)
        touched = touched.withColumn("inside", greatest <= max(reach - MARGIN_KM, 0) ** 2).checkpoint(eager=True)
        found.append(touched.where("inside").select("latitude", "longitude", *sums))
        open_cubes = touched.where("not inside").select(*spot, *[F.col(n).alias(key) for n, key in zip(CUBE, around)])
    others = placed.select(*[F.col(n).alias(key) for n, key in zip(CUBE, around)], *sums, *[F.col(c).alias(f"other_{c}") for c in "xyz"])
    apart = sum(F.pow(F.col(c) - F.col(f"other_{c}"), 2) for c in "xyz")
    found.append(open_cubes.join(others, around).where(apart <= reach ** 2).select("latitude", "longitude", *sums))
    return reduce(DataFrame.unionByName, found).groupBy("latitude", "longitude").agg(*[F.sum(s).alias(s) for s in sums])
