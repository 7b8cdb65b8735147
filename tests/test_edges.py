"""Edge cases on small literal place frames, and laws that hold on the test tables.

The place rows below are made up for these tests.
"""

from __future__ import annotations

import contextlib
import io
import math
import uuid

import pytest
from pyspark.sql import functions as F

from compare import data_root
from placelens.functions.columns import cell_index, display_labels
from placelens.operators import grid, profile, scoring, search
from placelens.operators.breakdown import category_breakdown
from placelens.schema import PLACE_SCHEMA
from placelens.sources.tables import read_table

CAFE = "Dining and Drinking > Cafe, Coffee, and Tea House > Cafe"
OFFICE = "Business and Professional Services > Office"
POST = "Community and Government > Post Office"
SCHOOL = "Education > College"


def places_frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        row = {f.name: None for f in PLACE_SCHEMA.fields}
        row.update(
            fsq_place_id=f"{i:024x}",
            date_refreshed="2024-01-01",
            placemaker_url=f"https://example.invalid/{i}",
            name=f"Place {i}",
            country="AU",
            region="NSW",
        )
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, PLACE_SCHEMA)


def test_label_lists_null_empty_and_all_null(spark):
    df = places_frame(
        spark,
        [
            {"latitude": 0.001, "longitude": 0.001, "fsq_category_labels": None},
            {"latitude": 0.001, "longitude": 0.001, "fsq_category_labels": []},
            {"latitude": 0.001, "longitude": 0.001, "fsq_category_labels": [None]},
            {"latitude": 0.001, "longitude": 0.001, "fsq_category_labels": [None, CAFE]},
            {"latitude": 0.001, "longitude": 0.001, "fsq_category_labels": [OFFICE, POST]},
        ],
    )
    cells = grid.cell_stats(df, "Cafe").collect()
    assert len(cells) == 1
    c = cells[0]
    # the null list is left out; empty and all-null lists count as activity only
    assert (c["activity"], c["synergy"], c["target_density"]) == (4, 1, 1)
    shown = [r[0] for r in df.select(display_labels("fsq_category_labels")).collect()]
    assert shown == [None, "", None, CAFE, f"{OFFICE} | {POST}"]
    counts = {r["category"]: r["label_count"] for r in category_breakdown(df).collect()}
    assert counts == {"Dining and Drinking": 1, "Business and Professional Services": 1, "Community and Government": 1}


def test_coordinates_nan_edges_and_negatives(spark):
    df = places_frame(
        spark,
        [
            {"latitude": float("nan"), "longitude": 1.0, "fsq_category_labels": [CAFE]},
            {"latitude": None, "longitude": 1.0, "fsq_category_labels": [CAFE]},
            {"latitude": 0.25, "longitude": -0.25, "fsq_category_labels": [CAFE]},
            {"latitude": -0.001, "longitude": 180.0, "fsq_category_labels": [CAFE]},
            {"latitude": 0.0, "longitude": -180.0, "fsq_category_labels": [CAFE]},
        ],
    )
    cells = sorted((r["cell_x"], r["cell_y"]) for r in grid.cell_grid(df).collect())
    assert cells == sorted([(math.floor(0.25 / 0.01), math.floor(-0.25 / 0.01)), (-1, 18000), (0, -18000)])
    centre = grid.cell_grid(df).where(F.col("cell_x") == -1).first()
    assert centre["center_lat"] == pytest.approx(-0.005)
    assert df.select(cell_index(F.lit(-0.0001))).first()[0] == -1


def test_suburb_is_most_frequent_then_smallest(spark):
    rows = []
    for loc in ["B", "B", "A", "A", None, None, None, ""]:
        rows.append({"latitude": 1.001, "longitude": 1.001, "locality": loc, "fsq_category_labels": [CAFE]})
    for loc in [None, None]:
        rows.append({"latitude": 2.001, "longitude": 2.001, "locality": loc, "fsq_category_labels": [CAFE]})
    for loc in ["", "", "Z"]:
        rows.append({"latitude": 3.001, "longitude": 3.001, "locality": loc, "fsq_category_labels": [CAFE]})
    got = {(r["cell_x"], r["cell_y"]): r["suburb"] for r in grid.cell_stats(places_frame(spark, rows), "Cafe").collect()}
    assert got == {(100, 100): "A", (200, 200): None, (300, 300): ""}


def test_category_text_checks(spark):
    df = places_frame(
        spark,
        [
            {"latitude": 1.0, "longitude": 1.0, "fsq_category_labels": [CAFE]},
            {"latitude": 1.0, "longitude": 1.0, "fsq_category_labels": ["dining and drinking > café"]},
            {"latitude": 1.0, "longitude": 1.0, "fsq_category_labels": [POST]},
        ],
    )
    assert search.find_locations(df, category="  ").count() == 3
    assert search.find_locations(df, category="CAFE").count() == 1
    assert search.find_locations(df, category="caf_").count() == 2
    assert search.find_locations(df, category="office").count() == 1
    for bad in ["caf%", "a\\b", "x/y", "tea;"]:
        with pytest.raises(ValueError):
            search.find_locations(df, category=bad)


def test_bounds_limits_and_zones(spark):
    df = places_frame(
        spark,
        [{"latitude": 0.0, "longitude": 0.0, "fsq_category_labels": [CAFE]},
         {"latitude": 0.5, "longitude": 0.5, "fsq_category_labels": [CAFE]}],
    )
    assert search.find_locations(df, min_lat=0.0, max_lat=0.0).count() == 1
    assert search.find_locations(df, min_lat=0.4).count() == 1
    assert search.find_locations(df, min_lat=1.0, max_lat=-1.0).count() == 0
    assert search.find_locations(df, min_lat=0, max_lat=1, min_lng=0, max_lng=1).count() == 2
    assert search.find_locations(df, limit=0).count() == 0
    assert search.find_locations(df, limit=5_000_000).count() == 2
    with pytest.raises(ValueError):
        search.find_locations(df, limit=-1)
    assert [scoring.clamp_zones(z) for z in (0, -2, 51, 80, None, 7)] == [1, 1, 50, 50, 5, 7]
    assert [scoring.normalize_mode(m) for m in (" Opportunity ", "x", None, "COMPETITIVE")] == [
        "opportunity",
        "smart",
        "smart",
        "competitive",
    ]
    with pytest.raises(ValueError):
        scoring.recommend(df, "Coffee")


def test_country_profile_groups_case_apart_but_filters_ignore_case(spark):
    df = places_frame(
        spark,
        [
            {"latitude": 1.0, "longitude": 1.0, "country": "AU"},
            {"latitude": 1.0, "longitude": 1.0, "country": "au"},
            {"latitude": 1.0, "longitude": 1.0, "country": "AU", "region": " nsw"},
        ],
    )
    prof = {r["country"]: r["place_count"] for r in profile.country_profile(df).collect()}
    assert prof == {"AU": 2, "au": 1}
    assert search.find_locations(df, country=" au ").count() == 3
    assert search.find_locations(df, state="nsw").count() == 2


# -- laws on the test tables ----------------------------------------------------


@pytest.fixture(scope="module")
def places(spark):
    return read_table(spark, f"{data_root()}/sf0.01", "places")


def test_cell_counts_add_up(places):
    cells = grid.cell_stats(places, "Office")
    tot = cells.agg(F.sum("activity"), F.min(F.col("activity") - F.col("synergy")), F.min(F.col("activity") - F.col("target_density")), F.min("synergy"), F.min("target_density")).first()
    located_rows = grid.grid_rows(places).count()
    assert tot[0] == located_rows
    assert min(tot[1], tot[2], tot[3], tot[4]) >= 0


def test_box_split_on_a_cell_edge_gives_the_same_cells(places):
    box = dict(min_lat=-5.0, max_lat=5.0, min_lng=-5.0, max_lng=5.0)
    whole = grid.cell_stats(places, "Cafe", **box)
    south = grid.cell_stats(places, "Cafe", min_lat=-5.0, max_lat=-0.0000001, min_lng=-5.0, max_lng=5.0)
    north = grid.cell_stats(places, "Cafe", min_lat=0.0, max_lat=5.0, min_lng=-5.0, max_lng=5.0)
    key = lambda rows: sorted(tuple(r) for r in rows)
    assert key(whole.collect()) == key(south.unionByName(north).collect())


def test_recommend_all_agrees_with_single_rankings(places):
    every = scoring.recommend_all(places)
    for target, mode in [("Cafe", "smart"), ("Office", "opportunity"), ("Technology", "competitive")]:
        one = [tuple(r) for r in scoring.recommend(places, target, mode, 50).collect()]
        sub = every.where((F.col("target") == target) & (F.col("mode") == mode)).drop("target", "mode")
        assert sorted(one) == sorted(tuple(r) for r in sub.collect())


def test_synergy_table_holds_the_map(spark):
    rows = grid.synergy_table(spark).collect()
    assert len(rows) == 40
    assert len({r["category"] for r in rows}) == 11
    assert len({r["category"] for r in rows} | {r["synergy_category"] for r in rows}) == 12
    assert [r["synergy_category"] for r in rows if r["category"] == "Cafe"] == [
        "Office",
        "Education",
        "Retail",
        "Health and Medicine",
    ]


@pytest.mark.parametrize("lat, lng, radius", [(-1.225, 0.295, 5.0), (89.9, 10.0, 50.0), (10.0, 179.99, 20.0), (-60.0, -45.0, 800.0)])
def test_radius_box_holds_every_point_within_the_radius(lat, lng, radius):
    import numpy as np

    rng = np.random.default_rng(7)
    r = search.EARTH_RADIUS_KM
    # Points at random bearings and distances up to the radius, by the direct formula on a sphere.
    d = rng.uniform(0, radius, 20000) / r
    b = rng.uniform(0, 2 * np.pi, 20000)
    p1, l1 = np.radians(lat), np.radians(lng)
    p2 = np.arcsin(np.sin(p1) * np.cos(d) + np.cos(p1) * np.sin(d) * np.cos(b))
    l2 = l1 + np.arctan2(np.sin(b) * np.sin(d) * np.cos(p1), np.cos(d) - np.sin(p1) * np.sin(p2))
    plat, plng = np.degrees(p2), (np.degrees(l2) + 540) % 360 - 180
    lo_lat, hi_lat, lo_lng, hi_lng = search.radius_box(lat, lng, radius)
    assert ((plat >= lo_lat) & (plat <= hi_lat)).all()
    if lo_lng is not None:
        assert ((plng >= lo_lng) & (plng <= hi_lng)).all()


def test_radius_search_pushes_its_box_to_the_scan(spark, places):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        search.places_within_radius(places, -1.225, 0.295, 5.0).explain()
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in out.getvalue()
    with pytest.raises(ValueError):
        search.places_within_radius(places, 0.0, 0.0, -1.0)


def test_landed_files_with_a_missing_or_retyped_column_are_refused(spark, places, tmp_path):
    from pyspark.sql import types as T

    from placelens.sources.tables import SchemaMismatch, load_places

    # Made-up broken landings: one without a column, one with a column of another type.
    missing = str(tmp_path / "missing")
    places.drop("placemaker_url").write.parquet(missing)
    retyped = str(tmp_path / "retyped")
    places.withColumn("latitude", F.col("latitude").cast(T.StringType())).write.parquet(retyped)
    with pytest.raises(SchemaMismatch, match="missing column placemaker_url"):
        load_places(spark, missing)
    with pytest.raises(SchemaMismatch, match="latitude is string"):
        load_places(spark, retyped)


def test_a_rerun_replaces_the_current_table(spark):
    from placelens.sources.tables import current_table, replace_table

    name = f"replaced_{uuid.uuid4().hex}"
    first, second = spark.range(5), spark.range(10, 13)
    assert replace_table(first, spark, name).count() == 5
    replace_table(second, spark, name)
    assert sorted(r["id"] for r in current_table(spark, name, second.schema).collect()) == [10, 11, 12]


def test_prepared_table_keeps_an_empty_country_apart_from_a_missing_one(spark, tmp_path):
    from placelens.plans.release import prepare_places

    rows = places_frame(spark, [{"country": ""}, {"country": None}, {"country": "us"}])
    rows.write.parquet(str(tmp_path / "places.parquet"))
    got = prepare_places(spark, str(tmp_path)).select("country", "country_uc").collect()
    assert {tuple(r) for r in got} == {("", ""), (None, None), ("us", "US")}
