"""Profile and breakdown jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators import breakdown, profile, survival, taxonomy
from placelens.sources.tables import read_table


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def business_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target category and age in years, how likely a business is still open."""
    return survival.business_survival(read_table(spark, data_dir, "places"))


def count_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the landed place table."""
    return profile.count_places(_places(spark, data_dir))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean position of the 250 largest countries."""
    return profile.country_profile(_places(spark, data_dir))


def state_profile(spark: SparkSession, data_dir: str, country: str = " au ") -> DataFrame:
    """Count and mean position of the 100 largest states of one country."""
    return profile.state_profile(_places(spark, data_dir), country)


def state_profile_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """State profile of every country in one job."""
    return profile.state_profile_all_countries(_places(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct places per country."""
    return profile.approx_distinct_places(_places(spark, data_dir))


def breakdown_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve largest top categories over all located places."""
    return breakdown.category_breakdown(_places(spark, data_dir))


def breakdown_country_state(
    spark: SparkSession, data_dir: str, country: str = " us ", state: str = "Garkajor Region"
) -> DataFrame:
    """Twelve largest top categories within one country and state."""
    return breakdown.category_breakdown(_places(spark, data_dir), country=country, state=state)


def breakdown_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve largest top categories inside a map box."""
    return breakdown.category_breakdown(
        _places(spark, data_dir), min_lat=-1.26, max_lat=-1.20, min_lng=0.27, max_lng=0.33
    )


def breakdown_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-twelve breakdown of every country in one job."""
    return breakdown.breakdown_by_country(_places(spark, data_dir))


def breakdown_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakdown estimated from at most 100,000 label rows."""
    return breakdown.sampled_breakdown(_places(spark, data_dir))


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place label with its position and top category."""
    return breakdown.label_rows(_places(spark, data_dir))


def category_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place category ids and labels that disagree with the taxonomy."""
    return taxonomy.category_consistency(
        _places(spark, data_dir), read_table(spark, data_dir, "categories")
    )


def contact_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the share of places with a well-formed e-mail, website and phone."""
    return profile.contact_quality(_places(spark, data_dir))
