"""Cells around which businesses of a target category cluster more than chance explains."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.operators.geometry import on_map, real_position
from placelens.operators.grid import grid_rows, with_term_flags
from placelens.schema import TARGETS, term_column
from placelens.sources.tables import publish

#: Expected share of false alarms among the cells that are reported.
FALSE_ALARMS = 0.05


@F.pandas_udf(T.DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value lies as far from 0 as ``z``; 1 for null."""
    return z.abs().div(math.sqrt(2)).map(math.erfc).fillna(1.0)


def competition_hot_spots(places: DataFrame, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Per target and cell: target_density, z_score and spot (hot, cold or none).

    ``z_score`` is the local Getis-Ord statistic of the cell and its existing neighbours. As
    every cell is tested, the bound for a significant one follows Benjamini and Hochberg.
    """
    spark = places.sparkSession
    flagged = with_term_flags(grid_rows(places.where(on_map() & real_position())), ["cell_x", "cell_y"], TARGETS)
    names = [f"t{i}" for i in range(len(TARGETS))]
    counts = [F.sum(F.col(term_column(t)).cast("long")).alias(n) for t, n in zip(TARGETS, names, strict=True)]
    cells = publish(flagged.groupBy("cell_x", "cell_y").agg(*counts), spark, "target_density")
    told = cells.agg(F.count("*").alias("n"), *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev_pop)]).first()
    about = spark.createDataFrame(
        [(t, told["n"], told[f"avg_{n}"] or 0.0, told[f"stddev_pop_{n}"] or 0.0) for t, n in zip(TARGETS, names, strict=True)],
        "target string, n long, mean double, spread double",
    )
    shifts = F.array(*[F.struct((F.col("cell_x") + x).alias("cell_x"), (F.col("cell_y") + y).alias("cell_y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    around = cells.select(*names, F.inline(shifts)).groupBy("cell_x", "cell_y").agg(F.count("*").alias("w"), *[F.sum(n).alias(f"around_{n}") for n in names])
    each = ", ".join(f"'{t}', {n}, around_{n}" for t, n in zip(TARGETS, names, strict=True))
    blocks = cells.join(around, ["cell_x", "cell_y"]).selectExpr("cell_x", "cell_y", "w", f"stack({len(TARGETS)}, {each}) as (target, target_density, around)")
    spread = F.col("spread") * F.sqrt(F.try_divide(F.col("n") * F.col("w") - F.col("w") * F.col("w"), F.col("n") - 1))
    z = F.try_divide(F.col("around") - F.col("mean") * F.col("w"), spread)
    scored = publish(blocks.join(F.broadcast(about), "target").select("target", "cell_x", "cell_y", "target_density", "n", z.alias("z_score")), spark, "cell_z_scores")
    # Cells with equal sums have equal scores, so few different ones are left to rank.
    different = scored.groupBy("target", "n", F.abs("z_score").alias("z")).agg(F.count("*").alias("cells")).withColumn("p", two_sided("z"))
    position = F.sum("cells").over(Window.partitionBy("target").orderBy("p"))
    passed = different.withColumn("position", position).where(F.col("p") <= false_alarms * F.col("position") / F.col("n"))
    bounds = passed.groupBy("target").agg(F.min("z").alias("bound"))
    significant = F.abs("z_score") >= F.col("bound")
    spot = F.when(significant & (F.col("z_score") > 0), "hot").when(significant & (F.col("z_score") < 0), "cold").otherwise("none")
    return scored.join(F.broadcast(bounds), "target", "left").select("target", "cell_x", "cell_y", "target_density", "z_score", spot.alias("spot"))
