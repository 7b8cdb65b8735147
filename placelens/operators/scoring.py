"""Heuristic site scores and ranked recommendations.

Three scores weigh a cell's activity a, complementary places s and competitors t:

* smart (default): 0.5 a + 1.2 s - 4 t
* opportunity:     100 s / a - 20 t      (underserved demand)
* competitive:     a + 1.5 s - t          (high demand, light competition)

A single recommendation is a global top-k (TakeOrderedAndProject: each task keeps
its own best k, the driver merges at most k rows per task). Ranking every target
and mode at once uses row_number per (target, mode), which Spark plans with a
partial WindowGroupLimit before the shuffle, so no task ever sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.columns import cell_center
from placelens.operators.boxes import tile_of
from placelens.operators.grid import cell_stats, cell_stats_all_categories
from placelens.schema import (
    CANDIDATE_CELLS,
    DEFAULT_MODE,
    DEFAULT_ZONES,
    HEURISTIC_MIN_ACTIVITY,
    MAX_ZONES,
    MODES,
)

RANKED_COLUMNS = [
    "rank",
    "center_lat",
    "center_lng",
    "activity",
    "synergy",
    "target_density",
    "score",
    "suburb",
]


def normalize_mode(mode: str | None) -> str:
    """Trimmed, lower-cased mode; anything unknown (or None) acts as smart."""
    m = (mode or "").strip().lower()
    return m if m in MODES else DEFAULT_MODE


def clamp_zones(zones: int | None) -> int:
    """Number of zones to return, clamped to 1..50; None means the default of 5."""
    if zones is None:
        return DEFAULT_ZONES
    return max(1, min(MAX_ZONES, int(zones)))


def score_expr(mode: str, a: str = "activity", s: str = "synergy", t: str = "target_density") -> Column:
    """Heuristic score of a cell in double precision for a (normalised) mode."""
    a_, s_, t_ = (F.col(c).cast("double") for c in (a, s, t))
    mode = normalize_mode(mode)
    if mode == "opportunity":
        return F.lit(100.0) * s_ / a_ - F.lit(20.0) * t_
    if mode == "competitive":
        return a_ + F.lit(1.5) * s_ - t_
    return F.lit(0.5) * a_ + F.lit(1.2) * s_ - F.lit(4.0) * t_


def mode_score_column(mode_col: Column) -> Column:
    """Score chosen per row by a string column holding a normalised mode."""
    return (
        F.when(mode_col == "opportunity", score_expr("opportunity"))
        .when(mode_col == "competitive", score_expr("competitive"))
        .otherwise(score_expr("smart"))
    )


def rank_order() -> list[Column]:
    """Score descending, then cell_x and cell_y ascending."""
    return [F.desc("score"), F.asc("cell_x"), F.asc("cell_y")]


def rank_cells(scored: DataFrame, k: int) -> DataFrame:
    """Top ``k`` scored cells by score descending, ties by cell_x, cell_y; with rank."""
    top = scored.orderBy(*rank_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())))


def recommend(
    places: DataFrame,
    category: str,
    mode: str = DEFAULT_MODE,
    zones: int | None = DEFAULT_ZONES,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Best grid cells for a new business of ``category``.

    Cells with more than 5 places are scored by ``mode`` and the first ``zones``
    (clamped to 1..50) of the best 50 are returned.
    """
    cells = cell_stats(places, category.strip(), min_lat, max_lat, min_lng, max_lng)
    scored = cells.where(F.col("activity") > HEURISTIC_MIN_ACTIVITY).withColumn(
        "score", score_expr(mode)
    )
    k = min(clamp_zones(zones), CANDIDATE_CELLS)
    return rank_cells(scored, k).select(*RANKED_COLUMNS).orderBy("rank")


def rank_all(cells: DataFrame, k: int = CANDIDATE_CELLS, modes: Column | None = None) -> DataFrame:
    """Top ``k`` of the cells of ``cell_stats_all_categories`` for every target and every mode.

    ``modes`` may name those that a cell's target is ranked in, as an array.
    """
    modes = F.array(*[F.lit(m) for m in MODES]) if modes is None else modes
    scored = (
        cells.where(F.col("activity") > HEURISTIC_MIN_ACTIVITY)
        .withColumn("mode", F.explode(modes))
        .withColumn("score", mode_score_column(F.col("mode")))
    )
    w = Window.partitionBy("target", "mode").orderBy(*rank_order())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def leading_cells(cells: DataFrame, k: int = CANDIDATE_CELLS) -> DataFrame:
    """Cells among the best ``k`` of their target and 1-degree tile in any mode.

    No other cell can be among the best ``k`` of an area that holds the whole tile. A tile
    has at most 10,000 cells, which bounds the groups that are ranked.
    """
    tile = [F.col("target"), tile_of("cell_x"), tile_of("cell_y")]
    ranks = {
        f"rank_{m}": F.row_number().over(Window.partitionBy(*tile).orderBy(F.desc(score_expr(m)), "cell_x", "cell_y"))
        for m in MODES
    }
    ranked = cells.where(F.col("activity") > HEURISTIC_MIN_ACTIVITY).withColumns(ranks)
    return ranked.where(F.least(*ranks) <= k).drop(*ranks)


def recommend_all(places: DataFrame, k: int = CANDIDATE_CELLS, cells: DataFrame | None = None) -> DataFrame:
    """Top ``k`` cells for every target and every mode, from one aggregation.

    ``cells`` may hold a precomputed ``cell_stats_all_categories`` of ``places``.
    """
    cells = cell_stats_all_categories(places) if cells is None else cells
    return rank_all(cells, k).select("target", "mode", *RANKED_COLUMNS)


def ranking_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each top cell moved between two place tables, for every target and mode.

    One row per cell in either ranking; rank and score are null where it isn't ranked.
    Activity and suburb are those after the change, or before it for a cell that left.
    """
    keys = ["target", "mode", "cell_x", "cell_y"]
    told = ["rank", "score", "activity", "suburb"]
    old, new = (
        rank_all(cell_stats_all_categories(places)).select(*keys, F.struct(*told).alias(name))
        for places, name in ((before, "old"), (after, "new"))
    )
    latest = F.coalesce("new", "old")
    return old.join(new, keys, "full").select(
        *keys[:2],
        "cell_x",
        "cell_y",
        cell_center("cell_x").alias("center_lat"),
        cell_center("cell_y").alias("center_lng"),
        F.col("old.rank").alias("rank_before"),
        F.col("old.score").alias("score_before"),
        F.col("new.rank").alias("rank_after"),
        F.col("new.score").alias("score_after"),
        latest["activity"].alias("activity"),
        latest["suburb"].alias("suburb"),
    )
