"""Linking an outside business list to places, despite misspelt names and shifted positions.

An entry meets the places near it that share the first or last half of its name: one slip of
the pen leaves one half whole. Each pair is described by how well name, position, postcode
and telephone agree. How much each agreement is worth is learned from the pairs themselves
by expectation maximisation, next to pairs of neighbours that are known to be different.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from placelens.operators.geometry import cube, distance, on_map, space_axes
from placelens.schema import PLACE_ID
from placelens.sources.tables import publish

# Level 0 is disagreement, 1 partial agreement or a missing value, 2 agreement.
LEVELS = {"name_level": "int", "near_level": "int", "postcode_level": "int", "tel_level": "int"}
# Positions at most this many metres apart agree, and agree partly.
NEAR, PARTLY_NEAR = 60.0, 120.0
ROUNDS = 50


def _described(rows: DataFrame, key: str) -> DataFrame:
    """Each distinct description once: ``about``, the smallest ``key`` and the number of rows.

    Rows that agree in all that is compared get the same answer, so a crowd of them is one row.
    """
    about = F.struct(F.lower(F.trim("name")).alias("name"), "latitude", "longitude", "postcode", "tel")
    listed = rows.where(on_map() & (F.trim("name") != "")).select(key, about.alias("about"))
    return listed.groupBy("about").agg(F.min(key).alias(key), F.count("*").alias("copies"))


def _halves(lengths: list[Column]) -> Column:
    """The first and last half of a name, as if it had each of the given lengths."""
    name = F.col("about.name")
    first = [F.struct(F.lit(False).alias("last"), F.left(name, F.floor(n / 2).cast("int")).alias("text")) for n in lengths]
    last = [F.struct(F.lit(True).alias("last"), F.right(name, F.ceil(n / 2).cast("int")).alias("text")) for n in lengths]
    return F.array_distinct(F.array(*first, *last))


def _laid(rows: DataFrame, lengths: list[Column], cubes: Column) -> DataFrame:
    """Each row once for each half of its name and each cube: ``key`` stands for both, ``last`` tells the half."""
    laid = rows.withColumn("half", F.explode(_halves(lengths))).withColumn("cube", F.explode(cubes))
    return laid.select("number", "copies", "about", "half.last", F.xxhash64("half", "cube").alias("key"))


def _cubes_within(metres: float, side: float) -> Column:
    """The cubes that hold a point at most ``metres`` away."""
    numbers = {a: F.sequence(*[F.floor((F.col(f"s{a}") + d) / side).cast("long") for d in (-metres, metres)]) for a in "xyz"}

    def gap(axis: str, number: Column) -> Column:
        outside = F.greatest(number * side - F.col(f"s{axis}"), F.col(f"s{axis}") - (number + 1) * side, F.lit(0.0))
        return outside * outside

    def cubes_at(x: Column) -> Column:
        return F.flatten(F.transform(numbers["y"], lambda y: F.transform(numbers["z"], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))

    near = F.flatten(F.transform(numbers["x"], cubes_at))
    return F.filter(near, lambda c: gap("x", c["x"]) + gap("y", c["y"]) + gap("z", c["z"]) <= (metres * 1.001) ** 2)


def _with_axes(rows: DataFrame) -> DataFrame:
    return rows.withColumns(space_axes("about.latitude", "about.longitude"))


def _levels(a: str, b: str) -> list[Column]:
    """How well two descriptions agree in each field."""
    edits = F.levenshtein(F.col(f"{a}.name"), F.col(f"{b}.name"), 1)  # -1 for more than one edit
    metres = distance(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude")

    def equal(field: str) -> Column:
        x, y = F.trim(f"{a}.{field}"), F.trim(f"{b}.{field}")
        return F.when((x == "") | (y == ""), 1).when(x == y, 2).when(x != y, 0).otherwise(1)

    name = F.when(edits == 0, 2).when(edits == 1, 1).otherwise(0)
    near = F.when(metres <= NEAR, 2).when(metres <= PARTLY_NEAR, 1).otherwise(0)
    return [c.alias(level) for c, level in zip((name, near, equal("postcode"), equal("tel")), LEVELS, strict=True)]


def match_odds(patterns: list[Row]) -> list[tuple]:
    """Each pattern of levels with the odds that a pair showing it is a match.

    ``patterns`` are the levels with ``pairs``, the possible matches that show them, and
    ``strangers``, the pairs of different places that do.
    """
    shown = [tuple(r[level] for level in LEVELS) for r in patterns]
    match = [sum(levels) / (2 * len(LEVELS)) for levels in shown]  # to begin with, the share of agreement
    odds = match
    for _ in range(ROUNDS):
        matching = [r["pairs"] * p for r, p in zip(patterns, match, strict=True)]
        other = [r["pairs"] * (1 - p) for r, p in zip(patterns, match, strict=True)]
        different = [n + r["strangers"] for n, r in zip(other, patterns, strict=True)]

        def share(weights: list[float], field: int, level: int) -> float:
            held = sum(w for w, levels in zip(weights, shown, strict=True) if levels[field] == level)
            return (held + 1) / (sum(weights) + 3)

        worth = {(f, v): share(matching, f, v) / share(different, f, v) for f in range(len(LEVELS)) for v in range(3)}
        prior = (sum(matching) + 1) / (sum(other) + 1)
        odds = [prior * prod(worth[pair] for pair in enumerate(levels)) for levels in shown]
        match = [o / (1 + o) for o in odds]
    return [(*levels, float(o)) for levels, o in zip(shown, odds, strict=True)]


def link_entries(entries: DataFrame, places: DataFrame, metres: float = 200.0) -> DataFrame:
    """(entry_id, place id, match_probability) for every row of ``entries``.

    Both tables hold name, latitude, longitude, postcode and tel. Named is the most probable
    place within ``metres``, or null if its probability is below one half, as for an entry
    that fits two places equally well. The probability is null if no place is like the entry,
    or the entry has no name or position.
    """
    spark = places.sparkSession
    length = F.length("about.name")
    number = F.monotonically_increasing_id().alias("number")
    asked = publish(_with_axes(_described(entries, "entry_id")).select("*", number), spark, "list_entries")
    known = publish(_with_axes(_described(places, PLACE_ID)).select("*", number, cube(2 * metres).alias("cube")), spark, "described_places")

    side = 4 * metres
    asking = _laid(asked, [length - 1, length, length + 1], F.array(cube(side))).select("key", F.col("number").alias("entry"), F.col("about").alias("a"))
    listed = _laid(known, [length], _cubes_within(metres, side)).select("key", "last", "copies", F.col("number").alias("place"), F.col("about").alias("b"))
    # A pair that shares both halves meets twice and counts where it shares the first one.
    half = F.floor(F.length("b.name") / 2).cast("int")
    first_too = half.between(F.floor((F.length("a.name") - 1) / 2), F.floor((F.length("a.name") + 1) / 2))
    first_too &= F.left("a.name", half) == F.left("b.name", half)
    within = distance("a.latitude", "a.longitude", "b.latitude", "b.longitude") <= metres
    pairs = asking.join(listed, "key").where(within & ~(F.col("last") & first_too)).select("entry", "place", "copies", *_levels("a", "b"))
    # An entry's places that agree with it equally well are one row, so crowded blocks add no more than their patterns.
    alike = pairs.groupBy("entry", *LEVELS).agg(F.count("*").alias("pairs"), F.sum("copies").alias("copies"), F.max("place").alias("place"))
    alike = publish(alike, spark, "possible_links")

    # Each place next to one other of its surroundings shows how often different places agree.
    one = known.groupBy("cube").agg(F.max_by(F.struct(PLACE_ID, "about"), F.xxhash64(PLACE_ID)).alias("one"))
    strangers = known.join(one, "cube").where(F.col(PLACE_ID) != F.col(f"one.{PLACE_ID}")).withColumn("other", F.col("one.about"))
    counted = alike.select(*LEVELS, "pairs", F.lit(0).alias("strangers")).unionByName(
        strangers.select(*_levels("about", "other"), F.lit(0).alias("pairs"), F.lit(1).alias("strangers"))
    )
    patterns = counted.groupBy(*LEVELS).agg(F.sum("pairs").alias("pairs"), F.sum("strangers").alias("strangers")).collect()
    schema = ", ".join(f"{level} {kind}" for level, kind in LEVELS.items()) + ", odds double"
    odds = F.broadcast(spark.createDataFrame(match_odds(patterns), schema))  # at most 81 patterns

    best = (
        alike.join(odds, list(LEVELS))
        .groupBy(F.col("entry").alias("number"))
        .agg(F.max("odds").alias("odds"), F.max_by("place", "odds").alias("place"), F.sum(F.col("odds") * F.col("copies")).alias("all"))
        .select("number", "place", (F.col("odds") / (1 + F.col("all"))).alias("match_probability"))
    )
    named = known.select(F.col("number").alias("place"), PLACE_ID)
    answers = asked.select("number", "about").join(best, "number").join(named, "place").select("about", PLACE_ID, "match_probability")
    about = F.struct(F.lower(F.trim("name")).alias("name"), "latitude", "longitude", "postcode", "tel")
    return (
        entries.select("entry_id", about.alias("about"))
        .join(answers, "about", "left")
        .select("entry_id", F.when(F.col("match_probability") >= 0.5, F.col(PLACE_ID)).alias(PLACE_ID), "match_probability")
    )
