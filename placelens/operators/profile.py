"""Profiles of the place table: row counts, country and state profiles, distinct places.

Every profile is a grouped aggregate (partial aggregation before the shuffle)
followed by a top-k. The per-country variants rank inside each country with
row_number, which Spark plans with a partial WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.columns import located, search_key, upper_key
from placelens.schema import COUNTRY_PROFILE_LIMIT, PLACE_ID, STATE_PROFILE_LIMIT


def count_places(places: DataFrame) -> DataFrame:
    """One row, num_rows: every row of the table, copies and nulls included."""
    return places.agg(F.count(F.lit(1)).alias("num_rows"))


def _ranked_top(df: DataFrame, count_col: str, key: str, limit: int) -> DataFrame:
    order = [F.desc(count_col), F.asc(key)]
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def country_profile(places: DataFrame, limit: int = COUNTRY_PROFILE_LIMIT) -> DataFrame:
    """Place count and mean position per exact country value, largest first.

    'US', 'us' and ' US' stay three rows. Ties are broken by country ascending.
    """
    g = (
        places.where(F.col("country").isNotNull() & located())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("place_count"),
            F.avg("latitude").alias("mean_lat"),
            F.avg("longitude").alias("mean_lng"),
        )
    )
    return _ranked_top(g, "place_count", "country", limit).select(
        "country", "place_count", "mean_lat", "mean_lng", "rank"
    )


def state_profile(places: DataFrame, country: str | None, limit: int = STATE_PROFILE_LIMIT) -> DataFrame:
    """Place count and mean position per upper-cased state within one country.

    ``country`` is trimmed and upper-cased and compared with the upper-cased stored
    value; a blank country gives no rows.
    """
    code = (country or "").strip().upper()
    cols = places.columns
    cond = located() & F.col("region").isNotNull() & (search_key(cols, "country") == F.lit(code))
    if not code:
        cond = F.lit(False)
    g = (
        places.where(cond)
        .groupBy(search_key(cols, "region").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("place_count"),
            F.avg("latitude").alias("mean_lat"),
            F.avg("longitude").alias("mean_lng"),
        )
    )
    return _ranked_top(g, "place_count", "state", limit).select(
        "state", "place_count", "mean_lat", "mean_lng", "rank"
    )


def state_profile_all_countries(places: DataFrame, limit: int = STATE_PROFILE_LIMIT) -> DataFrame:
    """The state profile of every upper-cased country in one job."""
    g = (
        places.where(F.col("country").isNotNull() & F.col("region").isNotNull() & located())
        .groupBy(upper_key("country").alias("country_uc"), upper_key("region").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("place_count"),
            F.avg("latitude").alias("mean_lat"),
            F.avg("longitude").alias("mean_lng"),
        )
    )
    w = Window.partitionBy("country_uc").orderBy(F.desc("place_count"), F.asc("state"))
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("country_uc", "state", "place_count", "mean_lat", "mean_lng", "rank")
    )


def approx_distinct_places(places: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct place ids per exact country (HyperLogLog++).

    With rsd = 0.01 a 5% error is five standard deviations; small counts use the
    sparse, near-exact representation.
    """
    return (
        places.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct(PLACE_ID, rsd).cast("bigint").alias("distinct_places"))
    )


# Well-formed contact values: an e-mail with one '@' and a dotted domain, no spaces;
# a website that names its scheme; a phone number with at least six digits.
EMAIL_TEXT = r"^[^@ \t\r\n]+@[^@ \t\r\n]+\.[^@ \t\r\n]+$"
WEBSITE_TEXT = r"(?i)^https?://"
MIN_PHONE_DIGITS = 6


def contact_quality(places: DataFrame) -> DataFrame:
    """Per exact country value: place rows and the share with a well-formed e-mail,
    website and phone number (null counts as not well-formed)."""

    def share(cond: Column) -> Column:
        return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))

    digits = F.length(F.regexp_replace(F.col("tel"), r"[^0-9]", ""))
    return (
        places.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("places"),
            share(F.col("email").rlike(EMAIL_TEXT)).alias("email_share"),
            share(F.col("website").rlike(WEBSITE_TEXT)).alias("website_share"),
            share(digits >= MIN_PHONE_DIGITS).alias("phone_share"),
        )
    )
