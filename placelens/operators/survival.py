"""How long businesses of each target category stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.grid import with_term_flags
from placelens.operators.release import dedupe_release
from placelens.schema import LABELS, TARGETS, term_column

YEAR = 365


def business_survival(places: DataFrame) -> DataFrame:
    """Per target and age in years: places observed that long, places closed by then, and the share that stays open.

    The share is the Kaplan-Meier estimate: a place that is still open counts as long as it was
    observed, from its creation to its last refresh, instead of as one that never closes.
    Places without the dates needed, or with dates in the wrong order, are left out.
    """
    closes = F.col("date_closed").isNotNull()
    end = F.when(closes, F.try_to_date("date_closed")).otherwise(F.try_to_date("date_refreshed"))
    current = dedupe_release(places).where(F.col(LABELS).isNotNull())
    seen = current.withColumns({"days": F.datediff(end, F.try_to_date("date_created")), "closes": closes}).where("days >= 0")
    flagged = with_term_flags(seen, ["days", "closes"], TARGETS)
    named = F.array_compact(F.array(*[F.when(F.col(term_column(t)), F.lit(t)) for t in TARGETS]))
    # At most one row for each target and day from here on.
    days = flagged.select("days", "closes", F.explode(named).alias("target")).groupBy("target", "days").agg(
        F.count("*").alias("places"), F.count_if("closes").alias("closing")
    )
    later = Window.partitionBy("target").orderBy(F.desc("days"))
    steps = days.withColumn("stays", 1 - F.col("closing") / F.sum("places").over(later))
    ages = days.groupBy("target").agg(F.max("days").alias("longest")).where(F.col("longest") >= YEAR)
    ages = ages.select("target", F.explode(F.sequence(F.lit(1), F.floor(F.col("longest") / YEAR).cast("int"))).alias("age_years"))
    by_then, still = F.col("days") <= YEAR * F.col("age_years"), F.col("days") >= YEAR * F.col("age_years")
    return steps.join(ages, "target").groupBy("target", "age_years").agg(
        F.sum(F.when(still, F.col("places")).otherwise(0)).alias("at_risk"),
        F.sum(F.when(by_then, F.col("closing")).otherwise(0)).alias("closed"),
        F.coalesce(F.product(F.when(by_then, F.col("stays"))), F.lit(1.0)).alias("survival"),
    )
