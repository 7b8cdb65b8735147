"""The nearest competitor of every open place, however far away it is.

Positions of a target category are sorted so that every cube's positions stay together; the
distance to the one before or after bounds how far away the nearest one can be. Each position
then searches the cubes within that reach, in the size of cube that suits it. Positions that
search far are far from each other, so a crowded cube is read by a bounded number of them, and
the work grows with the number of places, not with its square.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.columns import joined_labels
from placelens.operators.geometry import EARTH_RADIUS, distance, on_map, space_axes
from placelens.operators.release import dedupe_release
from placelens.schema import LABELS, PLACE_ID, TARGETS
from placelens.sources.tables import publish

# Cubes of 1 m, 4 m, 16 m and so on; the last two sizes hold the whole globe.
LEVELS = 14
# Positions are sorted within cubes that are this many sizes larger.
STEPS = 5
# So many searches, those of the rarest sizes, are sent to every task instead of being shuffled.
FEW_SEARCHES = 20_000
SPOT = ["target", "latitude", "longitude"]


def _open_places(places: DataFrame) -> DataFrame:
    """(target, place id, position) of every open place, once for each target in its labels."""
    text = places.withColumn("text", F.lower(joined_labels(LABELS)))
    found = text.withColumn("targets", F.array_compact(F.array(*[F.when(F.col("text").contains(t.lower()), F.lit(t)) for t in TARGETS])))
    current = dedupe_release(found, [PLACE_ID, "latitude", "longitude", "date_closed", "targets"]).where(F.col("date_closed").isNull() & on_map())
    return current.select(F.explode("targets").alias("target"), PLACE_ID, "latitude", "longitude")


def _with_shared_size(points: DataFrame, below: int = 0) -> DataFrame:
    """Add ``level``, the smallest size of cube that the point shares with another one of its target,
    and ``reach``, a distance in metres within which another one lies.

    x, y and z number the point's cube of size ``below``; both are null if no other point exists.
    """
    order = sum(
        F.shiftleft(F.shiftright(axis, 2 * step).bitwiseAND(3), 6 * step + 2 * i) for step in range(STEPS) for i, axis in enumerate("xyz")
    )
    group = ["target", "up_x", "up_y", "up_z"]
    placed = points.withColumns({f"up_{axis}": F.shiftright(axis, 2 * STEPS) for axis in "xyz"} | {"place_in_order": order})
    along = Window.partitionBy(*group).orderBy("place_in_order")
    placed = placed.withColumns({name: beside(F.struct("place_in_order", *"xyz")).over(along) for name, beside in (("last", F.lag), ("next", F.lead))})
    apart = F.least(*[F.col("place_in_order").bitwiseXOR(F.col(f"{b}.place_in_order")) for b in ("last", "next")])
    cubes_away = F.least(*[F.sqrt(sum(F.pow(F.col(a) - F.col(f"{b}.{a}"), F.lit(2.0)) for a in "xyz")) for b in ("last", "next")])
    level = F.coalesce(*[F.when(F.col("apart") < 64**step, below + step) for step in range(STEPS + 1)])
    reach = (cubes_away + 3**0.5) * 4.0**below  # each of the two is anywhere in its cube
    found = placed.withColumns({"apart": apart, "reach": reach}).withColumn("level", level).drop("apart", "place_in_order", "last", "next")
    if below + STEPS < LEVELS - 1:
        cubes = found.select("target", *[F.col(f"up_{axis}").alias(axis) for axis in "xyz"]).distinct()
        above = _with_shared_size(cubes, below + STEPS).withColumnsRenamed(
            {axis: f"up_{axis}" for axis in "xyz"} | {"level": "level_above", "reach": "reach_above"}
        )
        found = found.join(above, group).withColumns({c: F.coalesce(c, f"{c}_above") for c in ("level", "reach")}).drop("level_above", "reach_above")
    return found.drop(*group[1:])


def _cube_key(axes: list[Column]) -> Column:
    """One number for a target's cube of one size."""
    return F.xxhash64("target", "level", *axes)


def nearest_competitors(places: DataFrame) -> DataFrame:
    """(target, place id, nearest_id, distance_m) for every open place of each target category.

    Both are null for the only place of its target. Of several at the same distance any is named.
    """
    spark = places.sparkSession
    listed = publish(_open_places(places), spark, "open_places")
    # ``last`` is null where only one place stands.
    spots = listed.groupBy(*SPOT).agg(F.min(PLACE_ID).alias("first"), F.nullif(F.max(PLACE_ID), F.min(PLACE_ID)).alias("last"))
    spots = publish(spots.withColumn("number", F.monotonically_increasing_id()), spark, "competitor_spots")
    alone = F.col("first").isNotNull() & F.col("last").isNull()
    axes = {name: axis + EARTH_RADIUS for name, axis in space_axes().items()}  # all of the globe above 0
    points = spots.select(*SPOT, "number", alone.alias("alone"))
    points = points.withColumns(axes).withColumns({a: F.floor(f"s{a}").cast("long") for a in "xyz"}).drop(*axes)
    sized = _with_shared_size(points).where("level is not null").withColumn("level", F.ceil(F.log(4.0, 2 * F.col("reach"))).cast("int"))
    sized = publish(sized.select(*SPOT, "number", "alone", "level", "reach"), spark, "competitor_searches").withColumns(axes)

    # A search meets the cubes within its reach, of a size that is at least twice as wide.
    side, reach = F.pow(F.lit(4.0), "level"), F.col("reach")
    asking = sized.where("alone")
    for a in "xyz":
        asking = asking.withColumn(a, F.explode(F.sequence(*[F.floor((F.col(f"s{a}") + d) / side).cast("long") for d in (-reach, reach)])))
    beside = [F.greatest(F.col(a) * side - F.col(f"s{a}"), F.col(f"s{a}") - (F.col(a) + 1) * side, F.lit(0.0)) for a in "xyz"]
    asking = asking.where(sum(gap * gap for gap in beside) <= reach * reach).select(
        "level", _cube_key(["x", "y", "z"]).alias("cube"), F.col("number").alias("asks"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng")
    )

    # Places are laid out only in sizes that are searched, and shuffled only where more than a few search.
    searches = {r["level"]: r["count"] for r in sized.where("alone").groupBy("level").count().collect()}  # at most one row for each size
    rarest = sorted(searches, key=searches.get)
    few = [level for level, total in zip(rarest, accumulate(searches[n] for n in rarest), strict=True) if total <= FEW_SEARCHES]

    def met(levels: list[int], searching: DataFrame) -> DataFrame:
        laid = sized.withColumn("level", F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>")))
        cubes = _cube_key([F.floor(F.col(f"s{a}") / side).cast("long") for a in "xyz"])
        return laid.select(cubes.alias("cube"), "number", "latitude", "longitude").join(searching.drop("level"), "cube")

    rare = F.col("level").isin(few)
    pairs = met([n for n in rarest if n not in few], asking.where(~rare)).unionByName(met(few, F.broadcast(asking.where(rare))))
    metres = distance("lat", "lng", "latitude", "longitude")
    nearest = (
        pairs.where(F.col("asks") != F.col("number"))
        .select("asks", "number", metres.alias("metres"))
        .groupBy("asks")
        .agg(F.min("metres").alias("distance_m"), F.min_by("number", "metres").alias("near"))
    )
    single = spots.where(alone).join(nearest.withColumnRenamed("asks", "number"), "number", "left")
    single = single.join(spots.select(F.col("number").alias("near"), F.col("first").alias("nearest_id")), "near", "left")
    crowded = listed.join(spots.where("last is not null").select(*SPOT, "first", "last"), SPOT)
    other = F.when(F.col(PLACE_ID) == F.col("first"), F.col("last")).otherwise(F.col("first"))
    return single.select("target", F.col("first").alias(PLACE_ID), "nearest_id", "distance_m").unionByName(
        crowded.select("target", PLACE_ID, other.alias("nearest_id"), F.lit(0.0).alias("distance_m"))
    )
