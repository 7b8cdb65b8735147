"""Jobs that join places or cells to their neighbours, against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import data_root
from placelens.operators import competitors, districts, duplicates
from placelens.operators.grid import cell_stats
from placelens.schema import PLACE_SCHEMA
from placelens.sources.tables import read_table


def groups(nodes, linked) -> list[set]:
    """Connected groups by trying every pair."""
    found: list[set] = []
    for a in nodes:
        met = [g for g in found if any(linked(a, b) for b in g)]
        found = [g for g in found if g not in met] + [{a}.union(*met)]
    return found


def metres(a, b) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def make_places(spark, rows):
    """Made-up places (id, name, latitude, longitude) with all other columns empty but the refresh date."""
    blank = dict.fromkeys(PLACE_SCHEMA.fieldNames())
    full = [blank | {"fsq_place_id": i, "name": n, "latitude": y, "longitude": x, "date_refreshed": "2025-01-01"} for i, n, y, x in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], PLACE_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_districts_are_the_groups_of_touching_cells(spark, scale):
    places = read_table(spark, f"{data_root()}/{scale}", "places")
    busy = {(r["cell_x"], r["cell_y"]): r for r in cell_stats(places, "Cafe").where("activity > 5").collect()}
    expected = {}
    for g in groups(busy, lambda a, b: max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1):
        score = {c: 0.5 * busy[c]["activity"] + 1.2 * busy[c]["synergy"] - 4.0 * busy[c]["target_density"] for c in g}
        best = min(g, key=lambda c: (-score[c], c))
        sums = [sum(busy[c][k] for c in g) for k in ("activity", "synergy", "target_density")]
        expected[best] = (score[best], busy[best]["suburb"], len(g), *sums)
    got = {(r["cell_x"], r["cell_y"]): tuple(r)[4:] for r in districts.business_districts(places).collect()}
    assert got == expected


def test_duplicates_equal_all_pairs(spark):
    step = 200 / 111_195  # degrees of latitude in 200 m
    rows = [(f"chain{i}", " Kiosk" if i % 2 else "kiosk ", 50 + i * step, 8.0) for i in range(7)]
    rows += [("far", "Kiosk", 50 + 9 * step, 8.0), ("west", "Edge", 10.0, 179.9999), ("east", "edge", 10.0, -179.9999)]
    rows += [("pole1", "Pole", 90.0, 0.0), ("pole2", "pole", 89.9999, 170.0), ("zero1", "Zero", 0.0, 0.0), ("zero2", "Zero", 0.0, 0.0)]
    rows += [("blank1", " ", 1.0, 1.0), ("blank2", " ", 1.0, 1.0), ("none1", None, 1.0, 1.0), ("none2", None, 1.0, 1.0)]
    rows += [(f"same{i}", "Stall", 5.0, 5.0) for i in range(300)] + [("nan", "Stall", float("nan"), 5.0), ("off", "Stall", 95.0, 5.0)]
    rows += [(f"grid{i:03}", "Bar", 40 + (i * 37 % 101) * 0.0009, 3 + (i * 53 % 97) * 0.0011) for i in range(400)]
    got = duplicates.duplicate_listings(make_places(spark, rows + rows[:5])).collect()
    usable = [r for r in rows if r[1] and r[1].strip() and abs(r[2]) <= 90 and (r[2], r[3]) != (0, 0)]
    same = groups(usable, lambda a, b: a[1].strip().lower() == b[1].strip().lower() and metres(a[2:], b[2:]) <= 250)
    expected = {(r[0], min(x[0] for x in g), len(g)) for g in same if len(g) > 1 for r in g}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert duplicates.duplicate_listings(make_places(spark, [])).count() == 0


def check_nearest(places) -> None:
    """Compare every answer with the least distance over all pairs."""
    open_places = competitors._open_places(places).collect()
    of_target: dict[str, dict] = {}
    for r in open_places:
        of_target.setdefault(r["target"], {})[r["fsq_place_id"]] = (r["latitude"], r["longitude"])
    got = competitors.nearest_competitors(places).collect()
    assert sorted((r["target"], r["fsq_place_id"]) for r in got) == sorted((r["target"], r["fsq_place_id"]) for r in open_places)
    for r in got[:: max(1, len(got) // 2000)]:
        at = of_target[r["target"]]
        others = [metres(at[r["fsq_place_id"]], p) for i, p in at.items() if i != r["fsq_place_id"]]
        if not others:
            assert r["nearest_id"] is None and r["distance_m"] is None
            continue
        assert r["nearest_id"] != r["fsq_place_id"]
        assert r["distance_m"] == pytest.approx(min(others), abs=1e-3)
        assert metres(at[r["fsq_place_id"]], at[r["nearest_id"]]) == pytest.approx(min(others), abs=1e-3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearest_competitors_equal_all_pairs(spark, scale):
    check_nearest(read_table(spark, f"{data_root()}/{scale}", "places"))


def test_nearest_competitors_at_any_distance(spark):
    at = [("a", 0.0, 0.0), ("b", 0.0, 0.0), ("c", 1.0, 180.0), ("d", 1.0, -180.0), ("e", 90.0, 5.0), ("f", -70.0, 20.0)]
    at += [(f"g{i}", 48 + i * i * 1e-6, 2 + i * 3e-6) for i in range(60)]
    rows = make_places(spark, [(i, None, y, x) for i, y, x in at])
    labels = F.when(F.col("fsq_place_id") == "f", F.array(F.lit("Retail"), F.lit("CAFE"))).otherwise(F.array(F.lit("Cafe > Bar")))
    check_nearest(rows.withColumn("fsq_category_labels", labels))


def test_the_smallest_shared_cube_is_found_by_sorting(spark):
    at = [(0, 0, 0), (3, 0, 0), (4, 0, 0), (1023, 5, 5), (1024, 5, 5), (5_000_000, 7, 9), (12_000_000, 12_000_000, 3), (0, 0, 0)]
    rows = spark.createDataFrame([("Cafe", i, *p) for i, p in enumerate(at)] + [("Bank", 99, 1, 1, 1)], "target string, i int, x long, y long, z long")
    got = {r["i"]: r["level"] for r in competitors._with_shared_size(rows).collect()}

    def level(a, b) -> int:
        return next(n for n in range(14) if [v >> 2 * n for v in a] == [v >> 2 * n for v in b])

    assert got == {i: min(level(p, q) for j, q in enumerate(at) if i != j) for i, p in enumerate(at)} | {99: None}


def test_places_without_an_id_are_competitors_without_an_answer(spark):
    rows = make_places(spark, [("a", None, 1.0, 1.0), (None, None, 1.0, 1.001), ("b", None, 1.0, 1.01), ("b", None, 1.0, 1.01)])
    got = competitors.nearest_competitors(rows.withColumn("fsq_category_labels", F.array(F.lit("Cafe"), F.lit(None)))).collect()
    assert {r["fsq_place_id"]: (r["nearest_id"], round(r["distance_m"])) for r in got} == {"a": (None, 111), "b": (None, 1001)}


def test_another_position_lies_within_reach(spark):
    at = [(0, 0, 0), (3, 0, 0), (1023, 5, 5), (1024, 5, 5), (5_000_000, 7, 9), (12_000_000, 12_000_000, 3), (12_000_000, 12_003_000, 3)]
    rows = spark.createDataFrame([("Cafe", i, *p) for i, p in enumerate(at)] + [("Bank", 99, 1, 1, 1)], "target string, i int, x long, y long, z long")
    reach = {r["i"]: r["reach"] for r in competitors._with_shared_size(rows).collect()}
    assert reach.pop(99) is None
    assert all(reach[i] > min(math.dist(p, q) for j, q in enumerate(at) if i != j) for i, p in enumerate(at))
    assert reach[2] < 3 * 1024 and reach[4] > 1_000_000


def test_searches_are_kept_once_for_each_position(spark, sf0001, written):
    tables = written(competitors)
    competitors.nearest_competitors(read_table(spark, sf0001, "places")).count()
    positions = tables["open_places"].select(*competitors.SPOT).distinct().count()
    assert 0 < tables["competitor_searches"].count() <= positions


@pytest.mark.parametrize("few", [0, 300])
def test_nearest_competitors_by_shuffled_and_sent_searches(spark, sf0001, monkeypatch, few):
    monkeypatch.setattr(competitors, "FEW_SEARCHES", few)
    check_nearest(read_table(spark, sf0001, "places"))


def test_only_names_with_others_around_are_compared(spark, written):
    tables = written(duplicates)
    rows = [(f"far{i}", "Kiosk", 5.0 + i, 5.0) for i in range(50)] + [("a", "Stall", 5.0, 5.0), ("b", "Stall", 5.002, 5.0)]
    got = duplicates.duplicate_listings(make_places(spark, rows)).collect()
    assert {tuple(r) for r in got} == {("a", "a", 2), ("b", "a", 2)}
    assert tables["repeated_names_nearby"].select("name").distinct().collect() == [("stall",)]
