"""Checking place category ids and labels against the category taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.schema import CATEGORY_IDS, LABELS, PLACE_ID

# The taxonomy is a fixed list of categories; it is broadcast when it stays
# within this many rows and joined by shuffle otherwise.
BROADCAST_TAXONOMY_ROWS = 100_000


def category_consistency(places: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per list position where a place's ids and labels disagree with the taxonomy.

    problem is 'length_mismatch' for a position present in only one of the lists,
    else 'unknown_id' when the id is null or not in the taxonomy, else
    'label_mismatch' when the label is null or differs from the taxonomy label.
    """
    pairs = (
        places.where(F.col(CATEGORY_IDS).isNotNull() & F.col(LABELS).isNotNull())
        .select(
            PLACE_ID,
            F.size(CATEGORY_IDS).alias("n_ids"),
            F.size(LABELS).alias("n_labels"),
            F.posexplode(F.arrays_zip(F.col(CATEGORY_IDS).alias("i"), F.col(LABELS).alias("l"))).alias(
                "pos", "p"
            ),
        )
        .select(
            PLACE_ID,
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("p.i").alias("category_id"),
            F.col("p.l").alias("label"),
            "n_ids",
            "n_labels",
        )
    )
    taxonomy = categories.select(
        F.col("category_id").alias("t_id"), F.col("label").alias("t_label")
    )
    if taxonomy.count() <= BROADCAST_TAXONOMY_ROWS:
        taxonomy = F.broadcast(taxonomy)
    joined = pairs.join(taxonomy, pairs["category_id"] == taxonomy["t_id"], "left")
    problem = (
        F.when(
            (F.col("position") > F.col("n_ids")) | (F.col("position") > F.col("n_labels")),
            F.lit("length_mismatch"),
        )
        .when(F.col("t_id").isNull(), F.lit("unknown_id"))
        .when(
            F.col("label").isNull() | (F.col("label") != F.col("t_label")), F.lit("label_mismatch")
        )
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(PLACE_ID, "position", "category_id", "label", "problem")
    )
