"""Observations far from every other one of their taxon."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.ranking import materialized

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")


def _chord(km: float) -> float:
    """Straight distance, on a sphere of radius 1, between points this far apart along the surface."""
    return 2 * math.sin(min(km / EARTH_KM, math.pi) / 2)


def _cell(edge: float) -> list[Column]:
    return [F.floor(F.col(c) / edge).cast("int").alias(f"cell_{c}") for c in _AXES]


def _km(a: str, b: str) -> Column:
    """Great-circle distance between two points on the unit sphere, exact for near and for opposite ones."""
    apart = F.sqrt(sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in _AXES))
    along = F.sqrt(sum((F.col(f"{a}.{c}") + F.col(f"{b}.{c}")) ** 2 for c in _AXES))
    return 2 * EARTH_KM * F.atan2(apart, along)


def isolated_observations(obs: DataFrame, min_km: float = 200.0) -> DataFrame:
    """Observations whose nearest other one of the same taxon is more than ``min_km`` (at least 1) away, with that distance.

    Observations without a taxon or a valid position take no part, and the only one of a taxon has no row.

    Points lie on a sphere in a grid of cubes, which has no seam at the antimeridian or the poles. Points that share a small
    cube have a near neighbour; the others look into the cubes around them, with a radius that doubles until they
    find one. Those still looking are far apart, so each point is compared with a few of them only, however many
    points a taxon has.
    """
    if min_km < 1:
        raise ValueError("min_km must be at least 1")
    lat, lng = F.radians("latitude"), F.radians("longitude")
    placed = obs.where(F.col("taxon_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    shown = ["obs_id", "user_login", "taxon_id", "latitude", "longitude"]
    points = materialized(
        placed.select(*shown, (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"))
    )
    # The diagonal of a small cube is just under min_km.
    small = _cell(_chord(min_km) / math.sqrt(3) * (1 - 1e-9))
    alone = points.groupBy("taxon_id", *small).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*shown, *_AXES)).alias("point"))
    looking = materialized(alone.where("n = 1").select("point.*"))

    cells = [f"cell_{c}" for c in _AXES]
    found, radius = looking.where(F.lit(False)).select(*shown, F.lit(0.0).alias("nearest_km")), min_km
    while not looking.isEmpty():
        grid = _cell(_chord(radius) * (1 + 1e-9))
        around = looking.select("taxon_id", F.struct("obs_id", *_AXES).alias("a"), *grid)
        for c in cells:
            around = around.withColumn(c, F.explode(F.array(*[F.col(c) + step for step in (-1, 0, 1)])))
        others = points.select("taxon_id", F.struct("obs_id", *_AXES).alias("b"), *grid)
        near = around.join(others, ["taxon_id", *cells]).where("a.obs_id != b.obs_id")
        near = near.groupBy("a.obs_id").agg(F.min(_km("a", "b")).alias("nearest_km")).where(F.col("nearest_km") <= radius)
        near = materialized(near)
        if radius > min_km:
            found = found.unionByName(looking.join(near, "obs_id").select(*shown, "nearest_km"))
        if radius >= math.pi * EARTH_KM:
            break
        looking = materialized(looking.join(near, "obs_id", "left_anti"))
        radius *= 2
    return found
