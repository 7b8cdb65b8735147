"""Release preparation jobs: landing, export, extracts, cleaning, de-duplication.

Every written table goes to a fresh run folder under ``spark.checkpoint.dir``
(see ``placelens.sources.tables``) and is returned as read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.columns import upper_key
from placelens.operators import areas, duplicates, release
from placelens.schema import PLACE_SCHEMA
from placelens.sources.tables import (
    load_places,
    publish,
    read_table,
    replace_table,
    table_path,
)

# Code of the country extract, and the state cleaned on its own.
EXTRACT_COUNTRY = "AU"
CLEAN_STATE = "Holpel Territory"


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def ingest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the place files as one Parquet table; one row with its row count."""
    landed = load_places(spark, table_path(data_dir, "places"))
    written = replace_table(landed, spark, "release")
    return written.agg(F.count(F.lit(1)).alias("num_rows"))


def export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole table to Parquet and read it back."""
    return publish(_places(spark, data_dir), spark, "export")


def country_extract(spark: SparkSession, data_dir: str, code: str = EXTRACT_COUNTRY) -> DataFrame:
    """Rows of one exact country code written as their own table, read back."""
    return publish(release.country_subset(_places(spark, data_dir), code), spark, f"extract_{code}")


def contact_view(spark: SparkSession, data_dir: str, code: str = EXTRACT_COUNTRY) -> DataFrame:
    """Contact fields of every row of the country extract."""
    return release.contact_view(release.country_subset(_places(spark, data_dir), code))


def clean_all_states(spark: SparkSession, data_dir: str, code: str = EXTRACT_COUNTRY) -> DataFrame:
    """Country extract rows with usable coordinates, all states."""
    return release.clean_by_state(release.country_subset(_places(spark, data_dir), code), "all")


def clean_one_state(
    spark: SparkSession, data_dir: str, state: str = CLEAN_STATE, code: str = EXTRACT_COUNTRY
) -> DataFrame:
    """Country extract rows with usable coordinates in one state, any case."""
    return release.clean_by_state(release.country_subset(_places(spark, data_dir), code), state)


def dedupe_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per place, written and read back."""
    return publish(release.dedupe_release(_places(spark, data_dir)), spark, "current_places")


def quarantine_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted rows and quarantined rows; return the quarantined ones with reasons."""
    accepted, rejected = release.split_quarantine(_places(spark, data_dir))
    publish(accepted, spark, "accepted_places")
    return publish(rejected, spark, "quarantined_places")


def prepare_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared table with search keys, partitioned by upper-cased country, read back.

    Rows are rebalanced on the country key (adaptive execution splits a large
    country over several tasks and merges small ones, so each folder gets a few
    well-sized files instead of one file per task) and sorted by cell within each
    task, so the row groups of each folder cover narrow coordinate ranges and box
    filters skip most of them. An empty country shares the folder of missing ones, so its
    key is taken from the stored country.
    """
    prepared = (
        release.prepared_places(_places(spark, data_dir))
        .hint("rebalance", "country_uc")
        .sortWithinPartitions("country_uc", "cell_x", "cell_y")
    )
    written = replace_table(prepared, spark, "prepared_places", ["country_uc"])
    unnamed = written.where(F.col("country_uc").isNull()).withColumn("country_uc", upper_key("country"))
    return written.where(F.col("country_uc").isNotNull()).unionByName(unnamed)


def export_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole table written as one sub-folder per exact country value, read back.

    The folder key is a copy of country, so the stored country keeps its exact
    value (an empty text is not turned into null by the folder name). Rows are
    rebalanced on the key before the write, so each folder gets a few well-sized
    files rather than one small file per task.
    """
    places = _places(spark, data_dir)
    keyed = places.withColumn("country_value", F.col("country")).hint("rebalance", "country_value")
    return replace_table(keyed, spark, "places_by_country", ["country_value"]).select(*PLACE_SCHEMA.fieldNames())


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that are one business listed under several ids."""
    return duplicates.duplicate_listings(read_table(spark, data_dir, "places"))


def fill_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place row with missing area names taken from the places around it."""
    return areas.fill_missing_areas(read_table(spark, data_dir, "places"))
