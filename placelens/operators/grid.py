"""The 0.01-degree grid: cell assignment, category flags and per-cell statistics.

A cell is keyed by the integer pair (cell_x, cell_y) = floor(coordinate / 0.01);
float centres are derived after grouping, never used as keys. Per-cell statistics
are one hash aggregation with map-side partial aggregation, so a cell holding a
large share of all places (a dense downtown block) is collapsed to one partial row
per task before the shuffle and needs no salting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import boxes
from placelens.functions.columns import (
    any_of,
    cell_center,
    cell_index,
    contains_ci,
    in_box,
    joined_labels,
    located,
)
from placelens.schema import LABELS, PLACE_ID, SYNERGY_MAP, TARGETS, TERMS, term_column


def synergy_terms(target: str) -> list[str]:
    """Synergy terms of a target category; ValueError if the target is not in the map."""
    if target not in SYNERGY_MAP:
        raise ValueError(f"unknown target category {target!r}; expected one of {TARGETS}")
    return SYNERGY_MAP[target]


def with_cells(df: DataFrame) -> DataFrame:
    """Add cell_x and cell_y; rows must already have usable coordinates.

    A prepared place table already stores them and is used as it is.
    """
    if {"cell_x", "cell_y"} <= set(df.columns):
        return df
    return df.withColumn("cell_x", cell_index("latitude")).withColumn(
        "cell_y", cell_index("longitude")
    )


def cell_grid(places: DataFrame) -> DataFrame:
    """Each located place with its grid cell and cell centre."""
    return (
        with_cells(places.where(located()).select(PLACE_ID, "latitude", "longitude"))
        .select(
            PLACE_ID,
            "cell_x",
            "cell_y",
            cell_center("cell_x").alias("center_lat"),
            cell_center("cell_y").alias("center_lng"),
        )
    )


def term_flags(labels: str | Column = LABELS, terms: list[str] = TERMS) -> list[Column]:
    """One boolean column per term: the joined labels contain it, ignoring case."""
    text = joined_labels(labels)
    return [contains_ci(text, t).alias(term_column(t)) for t in terms]


def with_term_flags(rows: DataFrame, keep: list[str], terms: list[str]) -> DataFrame:
    """``keep`` columns plus one boolean flag column per term.

    The lower-cased label text is built once per row in its own projection and
    every flag tests it, instead of joining and lower-casing the labels again for
    each term inside the aggregate.
    """
    text = rows.select(*keep, F.lower(joined_labels(LABELS)).alias("_label_text"))
    flags = [
        F.coalesce(F.col("_label_text").contains(t.lower()), F.lit(False)).alias(term_column(t))
        for t in dict.fromkeys(terms)
    ]
    return text.select(*keep, *flags)


def category_flags(places: DataFrame) -> DataFrame:
    """For each place with a label list, which synergy-map terms its labels contain."""
    return places.where(F.col(LABELS).isNotNull()).select(PLACE_ID, *term_flags())


def grid_rows(
    places: DataFrame,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Rows that enter the grid: located, with a label list, inside the optional box."""
    return with_cells(
        places.where(
            located()
            & F.col(LABELS).isNotNull()
            & in_box(min_lat, max_lat, min_lng, max_lng)
        )
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def cell_stats_from_rows(rows: DataFrame, target: str, keys: list[str] | None = None) -> DataFrame:
    """Per-cell statistics for one target over rows that carry cell ids and labels.

    ``keys`` are extra grouping columns placed before the cell ids (used when many
    requests are answered at once).
    """
    keys = list(keys or [])
    terms = [target, *synergy_terms(target)]
    flagged = with_term_flags(rows, [*keys, "cell_x", "cell_y", "locality"], terms)
    syn = any_of([F.col(term_column(t)) for t in synergy_terms(target)])
    tgt = F.col(term_column(target))
    return (
        flagged.groupBy(*keys, "cell_x", "cell_y")
        .agg(
            F.count(F.lit(1)).alias("activity"),
            _count_if(syn).alias("synergy"),
            _count_if(tgt).alias("target_density"),
            F.mode("locality", deterministic=True).alias("suburb"),
        )
        .select(
            *keys,
            "cell_x",
            "cell_y",
            cell_center("cell_x").alias("center_lat"),
            cell_center("cell_y").alias("center_lng"),
            "activity",
            "synergy",
            "target_density",
            "suburb",
        )
    )


def cell_stats(
    places: DataFrame,
    target: str,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Activity, synergy count, target count and main suburb of every grid cell.

    activity counts the cell's rows; synergy the rows whose labels contain any of
    the target's synergy terms; target_density the rows containing the target;
    suburb is the most frequent non-null locality, ties to the smallest.
    """
    return cell_stats_from_rows(grid_rows(places, min_lat, max_lat, min_lng, max_lng), target)


def cell_stats_all_categories(
    places: DataFrame,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Cell statistics for all eleven targets in one pass and one shuffle.

    Each row gets one flag per term; per cell the job sums a target flag and an
    any-of-synergy flag for each target (a place counts once per target), then
    unpivots to one row per (target, cell).
    """
    rows = with_term_flags(
        grid_rows(places, min_lat, max_lat, min_lng, max_lng), ["cell_x", "cell_y", "locality"], TERMS
    )
    return per_target(rows.groupBy("cell_x", "cell_y").agg(*counts_of_all_targets()))


def counts_of_all_targets() -> list[Column]:
    """Aggregates over flagged rows: activity, suburb, and s<i> and t<i> for target i."""
    flags = {t: F.col(term_column(t)) for t in TERMS}
    aggs = [F.count(F.lit(1)).alias("activity"), F.mode("locality", deterministic=True).alias("suburb")]
    for i, t in enumerate(TARGETS):
        aggs.append(_count_if(any_of([flags[s] for s in SYNERGY_MAP[t]])).alias(f"s{i}"))
        aggs.append(_count_if(flags[t]).alias(f"t{i}"))
    return aggs


def unpivot_targets(wide: DataFrame, keys: list[str]) -> DataFrame:
    """One row per target from rows with ``keys``, activity, suburb, and s<i> and t<i> for target i."""
    stack_args = ", ".join(
        f"'{t.replace(chr(39), chr(39) * 2)}', s{i}, t{i}" for i, t in enumerate(TARGETS)
    )
    return wide.selectExpr(
        *keys,
        "activity",
        "suburb",
        f"stack({len(TARGETS)}, {stack_args}) as (target, synergy, target_density)",
    )


def per_target(wide: DataFrame) -> DataFrame:
    """One row per (target, cell) from one row per cell; see ``unpivot_targets``."""
    return unpivot_targets(wide, ["cell_x", "cell_y"]).select(
        "target",
        "cell_x",
        "cell_y",
        cell_center("cell_x").alias("center_lat"),
        cell_center("cell_y").alias("center_lng"),
        "activity",
        "synergy",
        "target_density",
        "suburb",
    )


def cell_activity(places: DataFrame) -> DataFrame:
    """Activity (row count) of every grid cell, without category work."""
    return grid_rows(places).groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("activity"))


def cell_activity_quantiles(places: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact cell count and approximate p50, p90 and p99 of cell activity.

    percentile_approx returns a value of the data whose rank is within
    n / accuracy of the exact rank.
    """
    cells = cell_activity(places)
    return cells.agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.percentile_approx("activity", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "n_cells",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


# A cell with more place rows than this is read through its sub-cells when a box
# cuts it, and the dense-cell list is broadcast while it has at most this many rows.
DENSE_CELL_ROWS = 10_000
BROADCAST_DENSE_CELLS = 1_000_000


def _pick(values: dict[str, Column], target: Column, default: Column) -> Column:
    out = None
    for t, v in values.items():
        out = F.when(target == t, v) if out is None else out.when(target == t, v)
    return out.otherwise(default)


def flagged_grid_rows(places: DataFrame, cells: DataFrame, dense_rows: int = DENSE_CELL_ROWS) -> DataFrame:
    """Grid rows with their term flags and a ``dense`` flag for cells of more than
    ``dense_rows`` rows: the place rows that boxed requests read in the cells they cut.

    ``cells`` is ``cell_stats_all_categories`` of ``places``. A job that answers
    boxes repeatedly (a stream of requests) builds this once and keeps it.
    """
    dense = (
        cells.where((F.col("target") == TARGETS[0]) & (F.col("activity") > dense_rows))
        .select("cell_x", "cell_y", F.lit(True).alias("dense"))
    )
    if dense.count() <= BROADCAST_DENSE_CELLS:
        dense = F.broadcast(dense)
    return (
        with_term_flags(grid_rows(places), ["latitude", "longitude", "cell_x", "cell_y", "locality"], TERMS)
        .join(dense, ["cell_x", "cell_y"], "left")
        .withColumn("dense", F.coalesce("dense", F.lit(False)))
    )


def cell_stats_in_boxes(
    places: DataFrame,
    boxed: DataFrame,
    cells: DataFrame,
    keys: list[str],
    dense_rows: int = DENSE_CELL_ROWS,
    rows: DataFrame | None = None,
    whole_tiles: DataFrame | None = None,
) -> DataFrame:
    """Per (box, cell) statistics of each box's target over the place rows inside the box.

    ``boxed`` holds the columns ``keys`` (which include ``target``) and the four
    bounds; ``cells`` is ``cell_stats_all_categories`` of the same places. Cells
    wholly inside a box take their precomputed statistics. Of the cells a box
    cuts, a cell of at most ``dense_rows`` rows is aggregated from its rows inside
    the box; a denser cell is read through its 0.0001-degree sub-cells: sub-cells
    wholly inside the box by their aggregates, and only the rows on the box's
    sub-cell lines one by one (see ``placelens.operators.boxes``). Border counts
    are summed per locality first, so the suburb is picked exactly as ``mode``
    would: the most frequent non-null locality, ties to the smallest. ``rows`` may
    hold a kept ``flagged_grid_rows`` of the same places and threshold. With
    ``whole_tiles``, some rows of ``cells``, a 1-degree tile wholly inside a box returns
    only those of its cells. Rows of dense cells that agree in position and in all that is
    counted are read as one, so many places at one point cost a box one row.
    Returns ``keys``, cell_x, cell_y, activity, synergy, target_density, suburb.
    """
    ext = boxes.cell_extent(cells)
    # Cells are small on disk but not in memory, and wide boxes expand to many tiles: send neither whole to the driver.
    bounded = boxes.with_sub_bounds(boxes.with_cell_bounds(boxed)).hint("merge")
    out_cols = [*keys, "cell_x", "cell_y", "activity", "synergy", "target_density", "suburb"]
    stat_cols = ["target", "cell_x", "cell_y", "activity", "synergy", "target_density", "suburb"]
    whole_tiles = None if whole_tiles is None else whole_tiles.select(*stat_cols)
    inner = boxes.interior_pairs(bounded, cells.select(*stat_cols), ext, ["target"], whole_tiles).select(*out_cols)

    n_dense = cells.where((F.col("target") == TARGETS[0]) & (F.col("activity") > dense_rows)).count()
    rows = flagged_grid_rows(places, cells, dense_rows) if rows is None else rows
    flags = {t: F.col(term_column(t)) for t in TERMS}
    syn_flag = {t: any_of([flags[x] for x in SYNERGY_MAP[t]]) for t in TARGETS}
    tcol = F.col("target")
    part_cols = [*keys, "cell_x", "cell_y", "locality", "n", "s", "t"]

    def row_parts(pairs: DataFrame, copies: Column) -> DataFrame:
        return pairs.select(
            *keys,
            "cell_x",
            "cell_y",
            "locality",
            copies.alias("n"),
            (copies * _pick({t: v.cast("bigint") for t, v in syn_flag.items()}, tcol, F.lit(0).cast("bigint"))).alias("s"),
            (copies * _pick({t: flags[t].cast("bigint") for t in TARGETS}, tcol, F.lit(0).cast("bigint"))).alias("t"),
        )

    # Cut cells of ordinary density: their rows inside the box.
    sparse_parts = row_parts(boxes.border_pairs(bounded, rows.where(~F.col("dense")), ext), F.lit(1).cast("bigint"))

    # Cut dense cells: aggregates of sub-cells wholly inside the box ...
    points = (
        rows.where(F.col("dense"))
        .groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumns({"sub_x": boxes.sub_index("latitude"), "sub_y": boxes.sub_index("longitude")})
    )
    copies = F.col("copies")
    sub_aggs = [F.sum(copies).alias("n")]
    for i, t in enumerate(TARGETS):
        sub_aggs += [
            F.sum(copies * syn_flag[t].cast("bigint")).alias(f"s{i}"),
            F.sum(copies * flags[t].cast("bigint")).alias(f"t{i}"),
        ]
    sub_cells = points.groupBy("cell_x", "cell_y", "sub_x", "sub_y", "locality").agg(*sub_aggs)
    sub_parts = (
        boxes.border_cell_pairs(bounded, sub_cells, ext)
        .where(boxes.sub_interior())
        .select(
            *keys,
            "cell_x",
            "cell_y",
            "locality",
            "n",
            _pick({t: F.col(f"s{i}") for i, t in enumerate(TARGETS)}, tcol, F.lit(0).cast("bigint")).alias("s"),
            _pick({t: F.col(f"t{i}") for i, t in enumerate(TARGETS)}, tcol, F.lit(0).cast("bigint")).alias("t"),
        )
    )
    # ... and their rows on the box's sub-cell lines, tested exactly.
    line_parts = row_parts(boxes.sub_line_pairs(bounded, points, ext), copies)

    parts = sparse_parts.select(*part_cols)
    if n_dense:
        parts = parts.unionByName(sub_parts.select(*part_cols)).unionByName(line_parts.select(*part_cols))
    by_locality = (
        parts.groupBy(*keys, "cell_x", "cell_y", "locality")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("t").alias("t"))
    )
    most_frequent = F.when(F.col("locality").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("locality").alias("l")))
    edge = by_locality.groupBy(*keys, "cell_x", "cell_y").agg(
        F.sum("n").cast("bigint").alias("activity"),
        F.sum("s").cast("bigint").alias("synergy"),
        F.sum("t").cast("bigint").alias("target_density"),
        F.min_by("locality", most_frequent).alias("suburb"),
    )
    return inner.unionByName(edge.select(*out_cols))


def synergy_table(spark: SparkSession) -> DataFrame:
    """The synergy map as rows (category, synergy_category), one per pair, in map order."""
    rows = [(t, s) for t in TARGETS for s in SYNERGY_MAP[t]]
    return spark.createDataFrame(rows, "category string, synergy_category string")


def cell_neighbourhood_stats(
    places: DataFrame,
    target: str,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Per populated cell, the statistics of its 3 x 3 block of cells for one target.

    A site near a cell edge also serves the neighbouring cells, so the block sums
    of activity, synergy and target_density smooth the cell grid. Each cell's
    statistics are sent to the keys of its nine block cells (itself included,
    flagged) and summed per key in one aggregation; keys whose own cell holds no
    rows are dropped by the flag, with no join.
    """
    cells = cell_stats(places, target, min_lat, max_lat, min_lng, max_lng)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    spread = (
        cells.select(
            F.explode(offsets).alias("dx"), "cell_x", "cell_y", "activity", "synergy", "target_density"
        )
        .select(
            "*",
            F.explode(offsets).alias("dy"),
        )
        .select(
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
            ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("own"),
            "activity",
            "synergy",
            "target_density",
        )
    )
    block = spread.groupBy("cell_x", "cell_y").agg(
        F.max("own").alias("own"),
        F.sum(F.when(F.col("own"), F.col("activity"))).cast("bigint").alias("activity"),
        F.sum("activity").cast("bigint").alias("block_activity"),
        F.sum("synergy").cast("bigint").alias("block_synergy"),
        F.sum("target_density").cast("bigint").alias("block_target_density"),
        F.count(F.lit(1)).cast("int").alias("block_cells"),
    )
    return block.where(F.col("own")).select(
        "cell_x",
        "cell_y",
        cell_center("cell_x").alias("center_lat"),
        cell_center("cell_y").alias("center_lng"),
        "activity",
        "block_cells",
        "block_activity",
        "block_synergy",
        "block_target_density",
    )
