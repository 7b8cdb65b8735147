"""Top-level category breakdowns: label rows counted by the first level of their path.

Labels are unnested with explode (null and empty lists vanish, null elements are
dropped afterwards), counted per top category with partial aggregation, and cut
to the largest twelve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.columns import in_box, located, search_key, top_category, upper_key
from placelens.schema import BREAKDOWN_LIMIT, BREAKDOWN_SAMPLE_CAP, LABELS, PLACE_ID


def label_rows(places: DataFrame) -> DataFrame:
    """One row per non-null label: place id, 1-based position in the list, label, top category."""
    return (
        places.where(F.col(LABELS).isNotNull())
        .select(PLACE_ID, F.posexplode(LABELS).alias("pos", "label"))
        .where(F.col("label").isNotNull())
        .select(
            PLACE_ID,
            (F.col("pos") + 1).cast("int").alias("position"),
            "label",
            top_category("label").alias("top_category"),
        )
    )


def breakdown_rows(
    places: DataFrame,
    country: str | None = None,
    state: str | None = None,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Places that enter a breakdown: located, labelled and meeting the optional filters."""
    cond = located() & F.col(LABELS).isNotNull() & in_box(min_lat, max_lat, min_lng, max_lng)
    c = (country or "").strip().upper()
    s = (state or "").strip().upper()
    if c:
        cond = cond & (search_key(places.columns, "country") == F.lit(c))
    if s:
        cond = cond & (search_key(places.columns, "region") == F.lit(s))
    return places.where(cond)


def _top(counts: DataFrame, limit: int) -> DataFrame:
    order = [F.desc("label_count"), F.asc("category")]
    top = counts.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "category", "label_count", "rank"
    )


def _count_labels(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = list(keys or [])
    return (
        rows.select(*keys, F.explode(LABELS).alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy(*keys, top_category("label").alias("category"))
        .agg(F.count(F.lit(1)).alias("label_count"))
    )


def category_breakdown(
    places: DataFrame,
    country: str | None = None,
    state: str | None = None,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
    limit: int = BREAKDOWN_LIMIT,
) -> DataFrame:
    """The largest ``limit`` top categories by label count; every label row counts."""
    rows = breakdown_rows(places, country, state, min_lat, max_lat, min_lng, max_lng)
    return _top(_count_labels(rows), limit)


def breakdown_by_country(places: DataFrame, limit: int = BREAKDOWN_LIMIT) -> DataFrame:
    """The top-category breakdown of every upper-cased country in one job."""
    rows = breakdown_rows(places).where(F.col("country").isNotNull()).withColumn(
        "country_uc", upper_key("country")
    )
    counts = _count_labels(rows, ["country_uc"])
    w = Window.partitionBy("country_uc").orderBy(F.desc("label_count"), F.asc("category"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("country_uc", "category", "label_count", "rank")
    )


def sampled_breakdown(
    places: DataFrame, cap: int = BREAKDOWN_SAMPLE_CAP, limit: int = BREAKDOWN_LIMIT, seed: int = 42
) -> DataFrame:
    """Breakdown estimated from at most ``cap`` label elements.

    The element count is measured first (a cheap size sum, no unnest). When it is
    within the cap every element counts and the result is exact. Otherwise a
    Bernoulli sample of about ``cap`` elements is drawn before the cap is applied,
    so the final limit moves no more than about ``cap`` rows to one task instead
    of ``cap`` rows from every partition. Null elements count toward the cap and
    are dropped afterwards.
    """
    rows = breakdown_rows(places)
    total = rows.agg(F.sum(F.size(LABELS)).alias("n")).first()["n"] or 0
    elements = rows.select(F.explode(LABELS).alias("label"))
    if total > cap:
        elements = elements.sample(fraction=min(1.0, cap / total), seed=seed).limit(cap)
    counts = (
        elements.where(F.col("label").isNotNull())
        .groupBy(top_category("label").alias("category"))
        .agg(F.count(F.lit(1)).alias("label_count"))
    )
    return _top(counts, limit)
