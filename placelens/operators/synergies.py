"""Which business categories really sit next to each target category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.columns import any_of
from placelens.operators.geometry import on_map, real_position
from placelens.operators.grid import grid_rows, with_term_flags
from placelens.operators.taxonomy import BROADCAST_TAXONOMY_ROWS
from placelens.schema import LABELS, LEVEL_SEPARATOR, SYNERGY_MAP, TARGETS, term_column
from placelens.sources.tables import publish


def _categories_of(labels: str) -> Column:
    """The labels and all categories above them, lower-cased, each once."""
    paths = F.transform(F.array_compact(labels), lambda label: F.split(F.lower(label), LEVEL_SEPARATOR))
    above = F.transform(paths, lambda p: F.transform(F.sequence(F.lit(1), F.size(p)), lambda n: F.array_join(F.slice(p, 1, n), LEVEL_SEPARATOR)))
    return F.array_distinct(F.flatten(above))


def measure_synergies(places: DataFrame, categories: DataFrame) -> DataFrame:
    """For each target and category: how much more common the category is beside the target than everywhere.

    ``near_share`` is the category's share of the places in a cell that aren't the target
    themselves, averaged over the target's places; ``overall_share`` its share of all such
    places; ``lift`` their ratio. ``n_cells`` counts the cells that hold both, and ``in_map``
    tells whether the fixed synergy map lists the category.
    """
    spark = places.sparkSession
    rows = grid_rows(places.where(on_map() & real_position()))
    flagged = with_term_flags(rows, ["cell_x", "cell_y", LABELS], TARGETS)
    is_target = [F.col(term_column(t)).cast("long") for t in TARGETS]
    cells = flagged.groupBy("cell_x", "cell_y").agg(F.count("*").alias("n"), *[F.sum(t).alias(f"t{i}") for i, t in enumerate(is_target)])
    cells = publish(cells, spark, "target_cells")
    taxonomy = categories.select(F.col("label").alias("category"), F.lower("label").alias("name"))
    if taxonomy.count() <= BROADCAST_TAXONOMY_ROWS:
        taxonomy = F.broadcast(taxonomy)
    members = (
        flagged.withColumn("name", F.explode(_categories_of(LABELS)))
        .join(taxonomy, "name")
        .groupBy("cell_x", "cell_y", "category")
        .agg(*[F.sum(1 - t).alias(f"c{i}") for i, t in enumerate(is_target)])
    )

    def by_target(*columns: str) -> str:
        each = ", ".join(f"'{t}', " + ", ".join(f"{c}{i}" for c in columns) for i, t in enumerate(TARGETS))
        return f"stack({len(TARGETS)}, {each}) as (target, {', '.join(columns)})"

    others = F.col("n") - F.col("t")
    totals = cells.selectExpr("n", by_target("t")).where(others > 0).groupBy("target").agg(F.sum(others).alias("others"), F.sum("t").alias("targets"))
    found = (
        members.join(cells, ["cell_x", "cell_y"])
        .selectExpr("category", "n", by_target("c", "t"))
        .where("c > 0")
        .groupBy("target", "category")
        .agg(F.count_if(F.col("t") > 0).alias("n_cells"), F.sum(F.col("t") * F.col("c") / others).alias("near"), F.sum("c").alias("all"))
        .where("n_cells > 0")
    )
    near, overall = F.col("near") / F.col("targets"), F.col("all") / F.col("others")
    listed = any_of([(F.col("target") == t) & any_of([F.lower("category").contains(s.lower()) for s in SYNERGY_MAP[t]]) for t in TARGETS])
    return found.join(F.broadcast(totals), "target").select(
        "target", "category", "n_cells", near.alias("near_share"), overall.alias("overall_share"), (near / overall).alias("lift"), listed.alias("in_map")
    )
