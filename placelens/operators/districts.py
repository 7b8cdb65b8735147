"""Business districts: adjoining busy grid cells joined together, with the best site of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.columns import cell_center
from placelens.operators.components import connected_components
from placelens.operators.grid import cell_stats
from placelens.operators.scoring import score_expr
from placelens.schema import HEURISTIC_MIN_ACTIVITY
from placelens.sources.tables import publish

# Half of the eight neighbours; the other half meets the cell from the other side.
NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def business_districts(places: DataFrame, target: str = "Cafe") -> DataFrame:
    """One row per district of busy cells that touch, corners included: its best cell and its sums."""
    spark = places.sparkSession
    busy = cell_stats(places, target).where(F.col("activity") > HEURISTIC_MIN_ACTIVITY)
    busy = publish(busy.withColumns({"cell": F.struct("cell_x", "cell_y"), "score": score_expr("smart")}), spark, "busy_cells")
    beside = F.array(
        *[F.struct(F.try_add("cell_x", F.lit(x)).alias("cell_x"), F.try_add("cell_y", F.lit(y)).alias("cell_y")) for x, y in NEIGHBOURS]
    )
    links = busy.select(F.col("cell").alias("u"), F.explode(beside).alias("v")).join(
        busy.select(F.col("cell").alias("v")), "v", "left_semi"
    )
    member = connected_components(links.select("u", "v")).withColumnRenamed("node", "cell")
    best = F.struct("score", "cell_x", "cell_y", "suburb")
    order = F.struct((-F.col("score")).alias("s"), "cell_x", "cell_y")
    return (
        busy.join(member, "cell", "left")
        .groupBy(F.coalesce("root", "cell").alias("district"))
        .agg(
            F.min_by(best, order).alias("best"),
            F.count("*").alias("n_cells"),
            *[F.sum(c).alias(c) for c in ("activity", "synergy", "target_density")],
        )
        .select(
            "best.cell_x",
            "best.cell_y",
            cell_center("best.cell_x").alias("center_lat"),
            cell_center("best.cell_y").alias("center_lng"),
            "best.score",
            "best.suburb",
            "n_cells",
            "activity",
            "synergy",
            "target_density",
        )
    )
