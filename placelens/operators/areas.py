"""Filling in missing area names from the neighbours in the same grid cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.columns import any_of
from placelens.operators.geometry import on_map, real_position
from placelens.operators.grid import with_cells

AREA_COLUMNS = ("country", "region", "locality")


def missing(c: str) -> Column:
    """Null, empty or only spaces."""
    return F.coalesce(F.trim(c) == "", F.lit(True))


def fill_missing_areas(places: DataFrame) -> DataFrame:
    """Every place row with missing country, region and locality filled in, and the names of those filled.

    The value is the most frequent one in the row's grid cell, ties to the smallest. Rows
    without a real position neither give nor take a value. Only rows that lack a value are
    shuffled to meet their cell; all others pass straight through.
    """
    usable = F.coalesce(on_map() & real_position(), F.lit(False))
    lacking = usable & any_of([missing(c) for c in AREA_COLUMNS])
    common = (
        with_cells(places.where(usable).select("latitude", "longitude", *AREA_COLUMNS))
        .groupBy("cell_x", "cell_y")
        .agg(*[F.mode(F.when(~missing(c), F.col(c)), deterministic=True).alias(f"usual_{c}") for c in AREA_COLUMNS])
    )
    taken = {c: missing(c) & F.col(f"usual_{c}").isNotNull() for c in AREA_COLUMNS}
    names = F.array_compact(F.array(*[F.when(taken[c], F.lit(c)) for c in AREA_COLUMNS]))
    values = {c: F.when(taken[c], F.col(f"usual_{c}")).otherwise(F.col(c)) for c in AREA_COLUMNS}
    filled = (
        with_cells(places.where(lacking))
        .join(common, ["cell_x", "cell_y"], "left")
        .select(*[values[c].alias(c) if c in values else F.col(c) for c in places.columns], names.alias("filled"))
    )
    return filled.unionByName(places.where(~lacking).withColumn("filled", F.array().cast("array<string>")))
