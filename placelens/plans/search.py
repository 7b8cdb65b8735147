"""Location search jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import search
from placelens.sources.tables import read_table, run_folder, write_json_lines


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def locations_country_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of one country and state, both matched without regard to case."""
    return search.find_locations(_places(spark, data_dir), country=" us ", state="miselval county")


def locations_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose labels contain 'cafe', ignoring case."""
    return search.find_locations(_places(spark, data_dir), category="cafe")


def locations_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places inside a map box."""
    return search.find_locations(
        _places(spark, data_dir), min_lat=-1.26, max_lat=-1.20, min_lng=0.27, max_lng=0.33
    )


def locations_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that are still open."""
    return search.find_locations(_places(spark, data_dir), open_only=True)


def locations_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filter at once, capped at 1,000 rows."""
    return search.find_locations(
        _places(spark, data_dir),
        country="US",
        state="MISELVAL COUNTY",
        category="Office",
        open_only=True,
        limit=1000,
        min_lat=-1.30,
        max_lat=-1.15,
        min_lng=0.20,
        max_lng=0.40,
    )


def locations_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search results as JSON lines written to a folder, returned as read back."""
    records = search.find_locations(_places(spark, data_dir), country="US", state="MISELVAL COUNTY")
    path = write_json_lines(search.locations_json(records), run_folder(spark, "locations_json"))
    return spark.read.text(path).select(F.col("value").alias("json"))


def places_within_radius(
    spark: SparkSession, data_dir: str, lat: float = -1.225, lng: float = 0.295, radius_km: float = 5.0
) -> DataFrame:
    """Places within 5 km of a point in the dense downtown block, with their distance."""
    return search.places_within_radius(_places(spark, data_dir), lat, lng, radius_km)
