"""Areas where points lie densely, whatever their shape (density clustering on the globe).

Points become positions in space, in cubes whose diagonal is the radius. All points of a
cube are then near each other, so a cube with enough points is dense as a whole, its dense
points belong to one area, and only cubes are linked. Distances between points are measured
only where cubes leave a question open. As positions in space have no edges, areas may lie
across the 180th meridian or a pole.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.graph import checkpointed, star_components
from .reports import geo_points

EARTH_KM = 6371.0
#: Cubes along an axis fit into this many bits, which allows a radius of 15 metres and more.
AXIS_BITS = 20
#: Steps to all cubes that may hold points within the radius.
STEPS = [step for step in product(range(-2, 3), repeat=3)]


def _cube(x: Column, y: Column, z: Column) -> Column:
    """The number of a cube from its whole-number coordinates."""
    half = 1 << AXIS_BITS - 1
    return ((x + half) * (1 << AXIS_BITS) + y + half) * (1 << AXIS_BITS) + z + half


def _around(rows: DataFrame, name: str) -> DataFrame:
    """Each row once for every cube that can hold points near it, with that cube as ``name``."""
    steps = F.array(*[F.lit((x * (1 << AXIS_BITS) + y) * (1 << AXIS_BITS) + z) for x, y, z in STEPS])
    return rows.withColumn("_step", F.explode(steps)).withColumn(name, F.col("cube") + F.col("_step")).drop("_step")


def _near(reach: float) -> Column:
    """Whether the points of two joined rows, the second with names in ``other_``, are within reach."""
    return sum(((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in "xyz"), F.lit(0.0)) <= reach * reach


def _other(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(name).alias(f"other_{name}") for name in rows.columns])


def dense_areas(points: DataFrame, radius_km: float, min_points: int, min_share: float) -> DataFrame:
    """Dense areas of ``lon, lat`` (degrees): ``lon, lat, dense_points, tweet_count``.

    A point is dense if at least ``min_points`` points, and the share ``min_share`` of all, lie within
    ``radius_km`` of it, itself included. Dense points within the radius of each other, and chains of
    them, make an area. It is named by its dense point with the least ``lon``, then ``lat``;
    ``tweet_count`` has all points within the radius of one of its dense points. Repeated points count.
    """
    # Straight through the globe, in km, instead of along its surface.
    reach = 2 * EARTH_KM * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    edge = reach / math.sqrt(3) * (1 - 1e-9)
    lon, lat = F.radians("lon"), F.radians("lat")
    placed = points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("weight")).withColumns({
        "x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)})
    placed = checkpointed(placed.withColumn("cube", _cube(*[F.floor(F.col(axis) / edge) for axis in "xyz"])))
    total = placed.agg(F.sum("weight")).first()[0] or 0
    enough = max(min_points, min_share * total)

    cubes = placed.groupBy("cube").agg(F.sum("weight").alias("inside"))
    around = (_around(cubes.where(F.col("inside") < enough), "other_cube").join(_other(cubes), "other_cube")
              .groupBy("cube").agg(F.sum("other_inside").alias("around")))
    full = placed.join(cubes.where(F.col("inside") >= enough).select("cube"), "cube", "left_semi")
    unsure = placed.join(around.where(F.col("around") >= enough).select("cube"), "cube", "left_semi")
    counted = (_around(unsure, "other_cube").join(_other(placed), "other_cube").where(_near(reach))
               .groupBy("lon", "lat").agg(F.sum("other_weight").alias("near")).where(F.col("near") >= enough))
    dense = checkpointed(full.unionByName(unsure.join(counted.select("lon", "lat"), ["lon", "lat"], "left_semi")))

    # Cubes are linked first by the two points that lie furthest towards each other, and then, where
    # that leaves neighbours apart, by any two points.
    towards = sum((F.col(axis) * F.col("step")[at] for at, axis in enumerate("xyz")), F.lit(0.0))
    steps = F.array(*[F.array(*map(F.lit, step)) for step in STEPS if any(step)])
    outermost = (dense.select("cube", "x", "y", "z", F.explode(steps).alias("step"))
                 .groupBy("cube", "step").agg(F.max_by(F.struct("x", "y", "z"), towards).alias("point"))
                 .select("cube", "step", "point.*"))
    ahead = sum((F.col("step")[at] * (1 << AXIS_BITS * (2 - at)) for at in range(3)), F.lit(0))
    back = F.transform("step", lambda size: -size)
    facing = outermost.select("cube", "x", "y", "z", "step", (F.col("cube") + ahead).alias("other_cube"))
    pairs = facing.join(_other(outermost.withColumn("step", back)).withColumnRenamed("other_step", "step"),
                        ["other_cube", "step"]).where((F.col("cube") < F.col("other_cube")) & _near(reach))
    links = checkpointed(pairs.select(F.col("cube").alias("src"), F.col("other_cube").alias("dst")).distinct())

    def labelled(links: DataFrame) -> DataFrame:
        return dense.join(star_components(links).withColumnRenamed("id", "cube"), "cube", "left").withColumn(
            "area", F.coalesce("component", "cube")).drop("component")

    joined = checkpointed(labelled(links))
    rest = (_around(joined, "other_cube").join(_other(joined), "other_cube")
            .where((F.col("area") < F.col("other_area")) & _near(reach))
            .select(F.col("cube").alias("src"), F.col("other_cube").alias("dst")).distinct())
    areas = checkpointed(labelled(links.unionByName(rest)))

    own = areas.select("cube", "area").distinct()
    inside = placed.join(own, "cube").select("lon", "lat", "weight", "area")
    beside = (_around(placed.join(own.withColumnRenamed("area", "home"), "cube", "left"), "other_cube")
              .join(_other(areas), "other_cube")
              .where(~F.col("home").eqNullSafe(F.col("other_area")) & _near(reach))
              .select("lon", "lat", "weight", F.col("other_area").alias("area")).distinct())
    counts = inside.unionByName(beside).groupBy("area").agg(F.sum("weight").alias("tweet_count"))
    return areas.groupBy("area").agg(F.min(F.struct("lon", "lat")).alias("least"), F.sum("weight").alias("dense_points")).join(
        counts, "area").select("least.lon", "least.lat", "dense_points", "tweet_count")


def dense_topic_areas(topic: DataFrame, radius_km: float = 50.0, min_points: int = 4, min_share: float = 0.002) -> DataFrame:
    """:func:`dense_areas` of the points of topic tweets."""
    points = geo_points(topic).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return dense_areas(points, radius_km, min_points, min_share)
