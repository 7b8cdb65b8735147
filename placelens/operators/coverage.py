"""Sites for a chain that together reach the most complementary places.

Sites are chosen one by one, each for the places it adds. How many a site adds only falls as
others are chosen, so most candidates need no second look. Places reached by the same
candidates are one group; there are at most a few dozen groups for each grid cell, however
many places it holds.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.columns import any_of
from placelens.operators.geometry import cube, distance, on_map, real_position, space_axes
from placelens.operators.grid import cell_stats, grid_rows, synergy_terms, with_term_flags
from placelens.operators.release import dedupe_release
from placelens.schema import HEURISTIC_MIN_ACTIVITY, term_column
from placelens.sources.tables import publish

Cell = tuple[int, int]
#: Candidates looked at for each site wanted. A site leaves all candidates beyond twice its
#: reach as they were, so this is nearly always enough; the result shows whether it was.
CANDIDATES_PER_SITE = 60


def choose_sites(groups: dict[Cell, list[tuple[int, int]]], sites: int) -> list[tuple[Cell, int]]:
    """(cell, places added) of the best ``sites`` cells in turn; ``groups`` has each cell's (group, places)."""
    waiting = [(-sum(n for _, n in reached), cell) for cell, reached in groups.items()]
    heapq.heapify(waiting)
    chosen, taken = [], set()
    while waiting and len(chosen) < sites:
        _, cell = heapq.heappop(waiting)
        added = sum(n for group, n in groups[cell] if group not in taken)
        if added and waiting and (-added, cell) > waiting[0]:
            heapq.heappush(waiting, (-added, cell))
        elif added:
            chosen.append((cell, added))
            taken.update(group for group, _ in groups[cell])
    return chosen


def _reached_groups(places: DataFrame, candidates: DataFrame, target: str, reach: float) -> DataFrame:
    """(cells, places): how many complementary places exactly these candidate cells reach."""
    terms = synergy_terms(target)
    flagged = with_term_flags(grid_rows(places), ["latitude", "longitude"], terms)
    spots = flagged.where(any_of([F.col(term_column(t)) for t in terms])).groupBy("latitude", "longitude").agg(F.count("*").alias("places"))
    spots = spots.withColumns(space_axes()).withColumn("cube", cube(reach))
    placed = candidates.withColumns(space_axes("center_lat", "center_lng")).withColumn("cube", cube(reach))
    steps = F.array(*[F.lit(n) for n in (-1, 0, 1)])
    for axis in "xyz":
        placed = placed.withColumn(f"step_{axis}", F.explode(steps))
    beside = F.struct(*[(F.col(f"cube.{axis}") + F.col(f"step_{axis}")).alias(axis) for axis in "xyz"])
    near = placed.groupBy(beside.alias("cube")).agg(F.sort_array(F.collect_list(F.struct("cell_x", "cell_y", "center_lat", "center_lng"))).alias("near"))
    within = F.filter("near", lambda c: distance(F.col("latitude"), F.col("longitude"), c["center_lat"], c["center_lng"]) <= reach)
    cells = F.transform(within, lambda c: F.struct(c["cell_x"].alias("cell_x"), c["cell_y"].alias("cell_y")))
    return spots.join(near, "cube").groupBy(cells.alias("cells")).agg(F.sum("places").alias("places")).where(F.size("cells") > 0)


def cover_sites(places: DataFrame, target: str = "Cafe", sites: int = 50, reach: float = 2000.0) -> DataFrame:
    """Up to ``sites`` busy cells, each adding the most complementary places within ``reach`` metres.

    One row per site in the order of choice: rank, its cell, centre and suburb, new_places and
    total_places. Ties go to the smaller cell_x, then cell_y; a site that adds nothing isn't chosen.
    """
    spark = places.sparkSession
    current = publish(dedupe_release(places).where(on_map() & real_position()), spark, "current_places")
    busy = cell_stats(current, target).where(F.col("activity") > HEURISTIC_MIN_ACTIVITY)
    candidates = publish(busy.select("cell_x", "cell_y", "center_lat", "center_lng", "suburb"), spark, "candidate_sites")
    numbered = _reached_groups(current, candidates, target, reach).withColumn("group", F.monotonically_increasing_id())
    each = publish(numbered, spark, "reached_groups").select("group", "places", F.inline("cells"))
    order = [F.desc("reached"), "cell_x", "cell_y"]
    gains = publish(each.groupBy("cell_x", "cell_y").agg(F.sum("places").alias("reached")), spark, "site_reach")
    looked_at = CANDIDATES_PER_SITE * sites
    while True:
        best = gains.orderBy(*order).limit(looked_at + 1).collect()
        kept, beyond = best[:looked_at], best[looked_at:]
        known = spark.createDataFrame([(r["cell_x"], r["cell_y"]) for r in kept], "cell_x long, cell_y long")
        reached: dict[Cell, list[tuple[int, int]]] = defaultdict(list)
        for r in each.join(F.broadcast(known), ["cell_x", "cell_y"]).collect():
            reached[r["cell_x"], r["cell_y"]].append((r["group"], r["places"]))
        chosen = choose_sites(reached, sites)
        # All others reach no more than the first one beyond: none of them could have been chosen.
        if not beyond or len(chosen) == sites and all((-n, c) < (-beyond[0]["reached"], tuple(beyond[0])[:2]) for c, n in chosen):
            break
        looked_at *= 4
    rows, total = [], 0
    for rank, (cell, added) in enumerate(chosen, 1):
        total += added
        rows.append((rank, *cell, added, total))
    ranked = spark.createDataFrame(rows, "rank int, cell_x long, cell_y long, new_places long, total_places long")
    found = candidates.join(F.broadcast(ranked), ["cell_x", "cell_y"])
    return found.select("rank", "cell_x", "cell_y", "center_lat", "center_lng", "suburb", "new_places", "total_places")
