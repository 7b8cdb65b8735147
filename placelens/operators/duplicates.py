"""Places listed under several ids: same name, almost the same position.

Listings of one name are put into cubes so small that all of a cube's listings match each
other; they are joined to its smallest id without comparing pairs. Only between cubes are
positions compared, each distinct position once, and only with cubes that are near enough.
Most listings have no other cube of their name around, which blocks of cubes tell first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.operators.components import connected_components
from placelens.operators.geometry import cube, distance, on_map, real_position, space_axes
from placelens.operators.release import dedupe_release
from placelens.schema import PLACE_ID
from placelens.sources.tables import publish


# Cubes along the edge of a block.
BLOCK = 8


def _near_others(spots: DataFrame, cubes: DataFrame) -> DataFrame:
    """The spots that may have another cube of their name at most two cubes away."""

    def block(name: str, steps: int) -> Column:
        return F.floor((F.col(f"cube.{name}") + steps) / BLOCK)

    around = cubes
    for a in "xyz":
        around = around.withColumn(a, F.explode(F.array_distinct(F.array(block(a, -2), block(a, 2)))))
    held = around.select(F.xxhash64("name", "x", "y", "z").alias("block"), F.xxhash64("cube").alias("held"))
    shared = held.groupBy("block").agg(F.min("held").alias("least"), F.max("held").alias("most")).where("least < most")
    own = F.xxhash64("name", *[block(a, 0) for a in "xyz"])
    return spots.withColumn("block", own).join(shared, "block", "left_semi").drop("block")


def duplicate_listings(places: DataFrame, metres: float = 250.0) -> DataFrame:
    """(place id, group_id, group_size) of every place that matches another one, directly or through others.

    Places match when their names are equal but for case and outer spaces and they lie at
    most ``metres`` apart. group_id is the group's smallest place id.
    """
    side = 0.999 * metres / 3**0.5  # the longest line inside a cube is just under ``metres``
    name = F.lower(F.trim("name"))
    current = dedupe_release(places, [PLACE_ID, "name", "latitude", "longitude"]).where(on_map() & real_position() & (name != ""))
    named = current.select(PLACE_ID, name.alias("name"), "latitude", "longitude")
    repeated = named.groupBy("name").count().where(F.col("count") > 1).select("name")
    points = named.join(repeated, "name", "left_semi")
    listed = publish(points.withColumns(space_axes()).withColumn("cube", cube(side)), places.sparkSession, "named_places")

    cubes = listed.groupBy("name", "cube").agg(F.min(PLACE_ID).alias("first"))
    inside = listed.join(cubes, ["name", "cube"]).select(F.col(PLACE_ID).alias("u"), F.col("first").alias("v"))

    spots = listed.groupBy("name", "cube", "latitude", "longitude").agg(*[F.first(a).alias(a) for a in ("sx", "sy", "sz")])
    spots = publish(_near_others(spots, cubes), places.sparkSession, "repeated_names_nearby")
    steps = F.sequence(F.lit(-2), F.lit(2))
    gap = sum(
        F.pow(F.greatest(F.col(f"near.{a}") * side - F.col(f"s{a}"), F.col(f"s{a}") - (F.col(f"near.{a}") + 1) * side, F.lit(0.0)), F.lit(2.0))
        for a in "xyz"
    )
    reaching = (
        spots.withColumn("dx", F.explode(steps))
        .withColumn("dy", F.explode(steps))
        .withColumn("dz", F.explode(steps))
        .where(F.struct("dx", "dy", "dz") > F.struct(F.lit(0), F.lit(0), F.lit(0)))
        .withColumn("near", F.struct(*[(F.col(f"cube.{a}") + F.col(f"d{a}")).alias(a) for a in "xyz"]))
        .where(gap <= (metres * 1.001) ** 2)
        .select("name", F.col("cube").alias("from"), F.col("near").alias("cube"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    )
    touching = (
        reaching.join(spots, ["name", "cube"])
        .where(distance("lat", "lng", "latitude", "longitude") <= metres)
        .select("name", "from", "cube")
        .distinct()
    )
    ends = cubes.select("name", F.col("cube").alias("from"), F.col("first").alias("u"))
    between = touching.join(cubes, ["name", "cube"]).join(ends, ["name", "from"]).select("u", F.col("first").alias("v"))

    member = connected_components(inside.unionByName(between))
    sizes = member.groupBy("root").agg(F.count("*").alias("group_size"))
    return member.join(sizes, "root").select(F.col("node").alias(PLACE_ID), F.col("root").alias("group_id"), "group_size")
