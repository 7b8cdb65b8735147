"""Cells that are small downtown and wide in the country: the map halved both ways until few places are left.

Places are counted in the smallest cells first. A few levels at a time, the cells inside one
larger cell are then counted together: their number is bounded, so all these levels are settled
by one shuffle and one sort, and no row is made for each place and level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.columns import any_of
from placelens.operators.geometry import on_map, real_position
from placelens.operators.grid import grid_rows, synergy_terms, with_term_flags
from placelens.schema import term_column
from placelens.sources.tables import publish

# Levels that are settled together: a cell holds at most 4 ** STEPS cells that are so many levels below it.
STEPS = 6
COUNTS = ["activity", "synergy", "target_density"]


def _part(c: str, low: float, width: float, levels: int) -> Column:
    """Which of 2 ** ``levels`` equal parts holds the coordinate; the last one includes its upper bound."""
    step, last = width / 2**levels, 2**levels - 1
    guess = F.least(F.floor((F.col(c) - low) / step), F.lit(last))
    start = low + guess * F.lit(step)  # exact, while the subtraction above can round up to the next part
    return (guess + F.when(F.col(c) < start, -1).when((F.col(c) >= start + step) & (guess < last), 1).otherwise(0)).cast("long")


def _unsplit_cells(smallest: DataFrame, most: int, levels: int) -> DataFrame:
    """Level, x and y within the level, counts and suburb of every cell that holds places and isn't split."""
    sums = [F.sum(n).alias(n) for n in COUNTS]
    suburb = F.min(F.when(F.col("locality").isNotNull(), F.struct((-F.col("activity")).alias("n"), "locality")))["locality"]
    around, found, rows = ["around_x", "around_y"], [], smallest
    for high in range(levels, 0, -STEPS) or [0]:
        low = max(high - STEPS, 0)
        up = {f"around_{c}": F.shiftright(c, high - low) for c in "xy"}
        rows = rows.repartition(*up.values()).withColumns(up)

        # Each level's cells are told apart by which quarter of the cell above they are, so one sort serves every level.
        quarters = {f"quarter{n}": 2 * F.shiftright("y", high - n).bitwiseAND(1) + F.shiftright("x", high - n).bitwiseAND(1) for n in range(low + 1, high + 1)}
        counted = rows.withColumns(quarters).sortWithinPartitions(*around, *quarters)
        for n in range(high, low - 1, -1):
            cell = Window.partitionBy(*around, *[f"quarter{m}" for m in range(low + 1, n + 1)])
            counted = counted.withColumn(f"places{n}", F.sum("activity").over(cell))
        unsplit = [F.when(F.col(f"places{n}") <= most, n) for n in range(low, high + 1)]
        level = F.coalesce(*unsplit, F.lit(levels if high == levels else None).cast("int"))
        settled = counted.withColumn("level", level).where(F.col("level") > low if low else F.col("level").isNotNull())
        cell = [*around, "level", "x", "y"]
        settled = settled.withColumns({c: F.expr(f"shiftright({c}, {high} - level)") for c in "xy"}).groupBy(*cell, "locality").agg(*sums)
        found.append(settled.groupBy(*cell).agg(*sums, suburb.alias("suburb")).drop(*around))

        # The larger cells go on: one that is split only as a count, any other with its few localities.
        # x and y are kept until the end, so that both uses of these rows share one shuffle.
        few = F.sum("activity").over(Window.partitionBy(*around)) <= most
        rows = rows.withColumn("locality", F.when(few, F.col("locality"))).groupBy(*around, "locality").agg(F.min("x").alias("x"), F.min("y").alias("y"), *sums)
        rows = rows.select(*[F.shiftright(c, high - low).alias(c) for c in "xy"], "locality", *COUNTS)
    return reduce(DataFrame.unionByName, found)


def adaptive_cells(places: DataFrame, target: str = "Cafe", most: int = 100, levels: int = 22) -> DataFrame:
    """Level, bounds and statistics of every cell that holds places and isn't split.

    The whole map is level 0; a cell with over ``most`` places is split into four until ``levels``.
    """
    spark, synergy = places.sparkSession, synergy_terms(target)
    rows = grid_rows(places.where(on_map() & real_position())).withColumns(
        {"y": _part("latitude", -90.0, 180.0, levels), "x": _part("longitude", -180.0, 360.0, levels)}
    )
    flags = with_term_flags(rows, ["x", "y", "locality"], [target, *synergy])
    counts = [
        F.count("*").alias("activity"),
        F.count_if(any_of([F.col(term_column(t)) for t in synergy])).alias("synergy"),
        F.count_if(F.col(term_column(target))).alias("target_density"),
    ]
    # Places in one smallest cell are one row from here on, so a crowded point costs no more than any other.
    smallest = publish(flags.groupBy("x", "y", "locality").agg(*counts), spark, "smallest_cells")
    whole = _unsplit_cells(smallest, most, levels)

    def bound(c: str, low: float, width: float, more: int) -> Column:
        return low + (F.col(c) + more) * (F.lit(width) / F.pow(F.lit(2.0), "level"))

    return whole.select(
        F.col("level").cast("int").alias("level"),
        bound("y", -90.0, 180.0, 0).alias("min_lat"),
        bound("y", -90.0, 180.0, 1).alias("max_lat"),
        bound("x", -180.0, 360.0, 0).alias("min_lng"),
        bound("x", -180.0, 360.0, 1).alias("max_lng"),
        *COUNTS,
        "suburb",
    )
