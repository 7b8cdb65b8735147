"""Comparing trade areas of any outline as sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.columns import any_of
from placelens.operators.grid import counts_of_all_targets, grid_rows, unpivot_targets, with_term_flags
from placelens.operators.scoring import score_expr
from placelens.schema import TARGETS, TERMS

Corners = list[tuple[float, float]]


def inside(corners: Corners) -> Column:
    """Whether (latitude, longitude) lies in the area with these corners, or on its outline.

    A line from the point to the east crosses the outline of an area that holds it an odd
    number of times. The corners' box is tested first, and reaches the scan.
    """
    lat, lng = F.col("latitude"), F.col("longitude")
    odd, on_line = F.lit(False), []
    for one, other in zip(corners, [*corners[1:], corners[0]], strict=True):
        (y1, x1), (y2, x2) = sorted((one, other))  # the same sums whichever way the outline is drawn
        side = (lng - x1) * (y2 - y1) - (lat - y1) * (x2 - x1)
        on_line.append((side == 0) & lat.between(y1, y2) & lng.between(min(x1, x2), max(x1, x2)))
        odd = odd != ((lat >= y1) & (lat < y2) & (side < 0))
    lats, lngs = zip(*corners, strict=True)
    return lat.between(min(lats), max(lats)) & lng.between(min(lngs), max(lngs)) & (any_of(on_line) | odd)


def compare_trade_areas(places: DataFrame, areas: dict[str, Corners]) -> DataFrame:
    """Counts, smart score and main suburb of every area and target; also for areas without places.

    ``areas`` has the corners (latitude, longitude) of each area in order. A place counts in
    every area that holds it.
    """
    rows = grid_rows(places.where(any_of([inside(corners) for corners in areas.values()])))
    flagged = with_term_flags(rows, ["latitude", "longitude", "locality"], TERMS)
    names = F.array_compact(F.array(*[F.when(inside(corners), F.lit(name)) for name, corners in areas.items()]))
    counted = unpivot_targets(flagged.withColumn("area", F.explode(names)).groupBy("area").agg(*counts_of_all_targets()), ["area"])
    asked = places.sparkSession.createDataFrame([(a, t) for a in areas for t in TARGETS], "area string, target string")
    counts = ["activity", "synergy", "target_density"]
    filled = asked.join(counted, ["area", "target"], "left").fillna(0, counts)
    return filled.select("area", "target", *counts, score_expr("smart").alias("score"), "suburb")
