"""The cell table kept by differences: a changed place leaves its old cell and enters its new one.

Counting again after each change would read every place. Here a place is reduced to what it
counts for: its cell, its locality and the terms in its labels. A change is logged as a
move from what the place counted for before to what it counts for now, and the cells are
the starting counts plus the logged differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.columns import any_of, located
from placelens.operators.grid import per_target, with_cells, with_term_flags
from placelens.schema import LABELS, MERGED_COLUMNS, PLACE_ID, SYNERGY_MAP, TARGETS, TERMS, term_column

#: Folders that places are dealt over by their id, so that a batch reads only those it needs.
BUCKETS = 64


def counted(versions: DataFrame) -> DataFrame:
    """What each place counts for by its greatest version: place id, vkey, spot and bucket.

    ``spot`` is null for a deleted place, or one without a position or labels.
    """
    row = F.struct(*MERGED_COLUMNS, "op_n", "vkey")
    current = versions.groupBy(PLACE_ID).agg(F.max_by(row, "vkey").alias("w")).select("w.*")
    counts = (F.col("op_n") != "delete") & located() & F.col(LABELS).isNotNull()
    placed = with_cells(current.withColumn("counts", counts))
    flagged = with_term_flags(placed, [PLACE_ID, "vkey", "counts", "cell_x", "cell_y", "locality"], TERMS)
    spot = F.struct("cell_x", "cell_y", "locality", *[term_column(t) for t in TERMS])
    bucket = F.pmod(F.xxhash64(PLACE_ID), F.lit(BUCKETS)).cast("int")
    return flagged.select(PLACE_ID, "vkey", F.when(F.col("counts"), spot).alias("spot"), bucket.alias("bucket"))


def moves(new: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``new`` that are greater than every ``known`` version of their place, with the spot they leave."""
    before = known.join(new.select(PLACE_ID), PLACE_ID, "left_semi").groupBy(PLACE_ID)
    latest = before.agg(F.max_by(F.struct("vkey", "spot"), "vkey").alias("old"))
    newer = F.col("old").isNull() | (F.col("vkey") > F.col("old.vkey"))
    return new.join(latest, PLACE_ID, "left").where(newer).select(*new.columns, F.col("old.spot").alias("left"))


def _sums(spots: DataFrame) -> DataFrame:
    """Signed counts of each (cell, locality) from rows of (sign, spot)."""

    def signed(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sign")).otherwise(0))

    flags = {t: F.col(f"spot.{term_column(t)}") for t in TERMS}
    counts = [F.sum("sign").alias("activity")]
    for i, t in enumerate(TARGETS):
        counts += [signed(any_of([flags[s] for s in SYNERGY_MAP[t]])).alias(f"s{i}"), signed(flags[t]).alias(f"t{i}")]
    return spots.where("spot is not null").groupBy("spot.cell_x", "spot.cell_y", "spot.locality").agg(*counts)


def cell_table(start: DataFrame, log: DataFrame) -> DataFrame:
    """Statistics of every (target, cell), as ``cell_stats_all_categories`` gives them, after the logged moves."""
    entered = start.select(F.lit(1).alias("sign"), "spot").unionByName(log.select(F.lit(1).alias("sign"), "spot"))
    sums = _sums(entered.unionByName(log.select(F.lit(-1).alias("sign"), F.col("left").alias("spot"))))
    named = F.when(F.col("locality").isNotNull() & (F.col("activity") > 0), F.struct((-F.col("activity")).alias("n"), "locality"))
    totals = [F.sum(c).alias(c) for c in sums.columns if c not in ("cell_x", "cell_y", "locality")]
    cells = sums.groupBy("cell_x", "cell_y").agg(F.min(named)["locality"].alias("suburb"), *totals)
    return per_target(cells.where("activity > 0"))
