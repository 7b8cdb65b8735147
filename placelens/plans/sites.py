"""Site-selection jobs over a data folder: grid cells, per-cell statistics, rankings.

Each job takes a SparkSession and the folder holding the input tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators import adaptive, changes, competitors, coverage, districts, grid, hot_spots, release, scoring, synergies, trade_areas
from placelens.sources.tables import publish, read_table, replace_table


#: Outlines of areas that are compared as sites: corners as (latitude, longitude).
TRADE_AREAS = {
    "market": [(-1.2405, 0.2795), (-1.2405, 0.3105), (-1.2255, 0.3105), (-1.2255, 0.2955), (-1.2095, 0.2955), (-1.2095, 0.2795)],
    "harbour": [(-1.3005, 0.2505), (-1.2155, 0.3055), (-1.3005, 0.3505)],
    "hills": [(-1.2155, 0.2855), (-1.1505, 0.2205), (-1.1005, 0.3505), (-1.2005, 0.3305)],
}


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located place with its 0.01-degree cell and cell centre."""
    return grid.cell_grid(_places(spark, data_dir))


def category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the twelve synergy-map terms each labelled place's labels contain."""
    return grid.category_flags(_places(spark, data_dir))


def cell_stats(spark: SparkSession, data_dir: str, target: str = "Cafe") -> DataFrame:
    """Per-cell activity, synergy, competition and main suburb for one target."""
    return grid.cell_stats(_places(spark, data_dir), target)


def cell_stats_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell statistics for all eleven targets in one job."""
    return grid.cell_stats_all_categories(_places(spark, data_dir))


def cell_neighbourhood_stats(spark: SparkSession, data_dir: str, target: str = "Cafe") -> DataFrame:
    """Per populated cell, the cafe statistics of its 3 x 3 block of cells."""
    return grid.cell_neighbourhood_stats(_places(spark, data_dir), target)


def approx_cell_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell count and approximate median, p90 and p99 of cell activity."""
    return grid.cell_activity_quantiles(_places(spark, data_dir))


def recommend_smart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five cafe sites by the balanced score."""
    return scoring.recommend(_places(spark, data_dir), "Cafe", "smart", 5)


def recommend_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five cafe sites by the underserved-demand score."""
    return scoring.recommend(_places(spark, data_dir), "Cafe", "opportunity", 5)


def recommend_competitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five cafe sites by the high-demand score."""
    return scoring.recommend(_places(spark, data_dir), "Cafe", "competitive", 5)


def recommend_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten office sites inside a map box, by the high-demand score."""
    return scoring.recommend(
        _places(spark, data_dir),
        "Office",
        "competitive",
        10,
        min_lat=-1.30,
        max_lat=-1.15,
        min_lng=0.20,
        max_lng=0.40,
    )


def recommend_max_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-practice sites asking for 80 zones, which the cap brings down to 50."""
    return scoring.recommend(_places(spark, data_dir), "Health and Medicine", "smart", 80)


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifty cells for every target and mode in one job."""
    return scoring.recommend_all(_places(spark, data_dir))


def refresh_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, rank all sites again and show how each top cell moved; a rerun replaces the rankings."""
    places = _places(spark, data_dir)
    merged = publish(changes.apply_updates(places, read_table(spark, data_dir, "place_updates")), spark, "merged_places")
    return replace_table(scoring.ranking_moves(release.dedupe_release(places), merged), spark, "ranking_moves")


def business_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of adjoining busy cells with the best cafe site of each."""
    return districts.business_districts(_places(spark, data_dir))


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other open place of the same category for every open place of each target."""
    return competitors.nearest_competitors(_places(spark, data_dir))


def cover_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty cafe sites for a chain that together reach the most complementary places."""
    return coverage.cover_sites(_places(spark, data_dir))


def measure_synergies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more common each business category is beside each target category than everywhere."""
    return synergies.measure_synergies(_places(spark, data_dir), read_table(spark, data_dir, "categories"))


def competition_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells around which businesses of each target category cluster more than chance explains."""
    return hot_spots.competition_hot_spots(_places(spark, data_dir))


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cafe statistics in cells that are small downtown and wide in the country."""
    return adaptive.adaptive_cells(_places(spark, data_dir))


def compare_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three trade areas of free outline compared as sites for every target category."""
    return trade_areas.compare_trade_areas(_places(spark, data_dir), TRADE_AREAS)
