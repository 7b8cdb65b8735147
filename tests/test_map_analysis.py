"""Coverage, synergies, hot spots, adaptive cells and trade areas against plain loops over all places."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from compare import data_root
from placelens.operators import adaptive, coverage, trade_areas
from placelens.plans import sites
from placelens.schema import SYNERGY_MAP, TARGETS
from placelens.sources.tables import read_table

SCALES = ["sf0.001", "odd"]


def main_suburb(rows):
    counts = Counter(r["locality"] for r in rows if r["locality"] is not None)
    return min(counts, key=lambda x: (-counts[x], x)) if counts else None


def matches(row, terms) -> bool:
    return any(t.lower() in row["text"] for t in terms)


@cache
def plain_rows(spark, scale, on_map=True):
    """Located rows with labels as dictionaries; only those on the map by default."""
    found = []
    for r in read_table(spark, f"{data_root()}/{scale}", "places").collect():
        lat, lng, labels = r["latitude"], r["longitude"], r["fsq_category_labels"]
        if lat is None or lng is None or math.isnan(lat) or math.isnan(lng) or labels is None:
            continue
        if on_map and (abs(lat) > 90 or abs(lng) > 180 or lat == lng == 0):
            continue
        named = [x for x in labels if x is not None]
        cell = math.floor(lat / 0.01), math.floor(lng / 0.01)
        found.append({**r.asDict(), "cell": cell, "text": "|".join(named).lower(), "named": named})
    return found


def metres(a, b) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def by_cell(rows):
    cells = defaultdict(list)
    for r in rows:
        cells[r["cell"]].append(r)
    return cells


@pytest.mark.parametrize(("scale", "per_site"), [("sf0.001", 60), ("odd", 60), ("sf0.001", 1)])
def test_sites_equal_a_plain_greedy_choice(spark, monkeypatch, scale, per_site):
    monkeypatch.setattr(coverage, "CANDIDATES_PER_SITE", per_site)
    latest = {}
    ids = Counter((r["fsq_place_id"], r["date_refreshed"]) for r in plain_rows(spark, scale, False))
    assert ids
    for r in read_table(spark, f"{data_root()}/{scale}", "places").collect():
        if r["fsq_place_id"] not in latest or r["date_refreshed"] > latest[r["fsq_place_id"]]:
            latest[r["fsq_place_id"]] = r["date_refreshed"]
    current = {r["fsq_place_id"]: r for r in plain_rows(spark, scale) if r["date_refreshed"] == latest[r["fsq_place_id"]]}
    wanted = [r for r in current.values() if matches(r, SYNERGY_MAP["Cafe"])]
    reached = {}
    for cell, rows in by_cell(current.values()).items():
        if len(rows) > 5:
            centre = cell[0] * 0.01 + 0.005, cell[1] * 0.01 + 0.005
            reached[cell] = {r["fsq_place_id"] for r in wanted if metres(centre, (r["latitude"], r["longitude"])) <= 2000}
    expected, taken = [], set()
    while len(expected) < 50 and (cell := min(reached, key=lambda c: (-len(reached[c] - taken), c), default=None)) and reached[cell] - taken:
        new = len(reached[cell] - taken)
        taken |= reached[cell]
        expected.append((len(expected) + 1, *cell, new, len(taken)))
    got = coverage.cover_sites(read_table(spark, f"{data_root()}/{scale}", "places")).orderBy("rank").collect()
    assert [(r["rank"], r["cell_x"], r["cell_y"], r["new_places"], r["total_places"]) for r in got] == expected


@pytest.mark.parametrize("scale", SCALES)
def test_synergies_equal_plain_counts(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    labels = [r["label"] for r in read_table(spark, data_dir, "categories").collect() if r["label"]]
    cells = by_cell(plain_rows(spark, scale))

    def member(row, label):
        return any(x.lower() == label.lower() or x.lower().startswith(label.lower() + " > ") for x in row["named"])

    members = {label: {id(r) for rows in cells.values() for r in rows if member(r, label)} for label in labels}
    expected = {}
    for target in TARGETS:
        parts = [([r for r in rows if matches(r, [target])], [r for r in rows if not matches(r, [target])]) for rows in cells.values()]
        others, asked = sum(len(o) for _, o in parts), sum(len(t) for t, o in parts if o)
        for label in set(labels):
            inside = [(len(t), sum(id(r) in members[label] for r in o), len(o)) for t, o in parts]
            n_cells = sum(1 for t, c, _ in inside if t and c)
            if n_cells:
                near, overall = sum(t * c / o for t, c, o in inside if o) / asked, sum(c for _, c, _ in inside) / others
                in_map = any(s.lower() in label.lower() for s in SYNERGY_MAP[target])
                expected[target, label] = (n_cells, pytest.approx(near), pytest.approx(overall), pytest.approx(near / overall), in_map)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in sites.measure_synergies(spark, data_dir).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_hot_spots_equal_the_plain_statistic(spark, scale):
    cells = by_cell(plain_rows(spark, scale))
    n, expected = len(cells), {}
    for target in TARGETS:
        density = {c: sum(matches(r, [target]) for r in rows) for c, rows in cells.items()}
        mean = sum(density.values()) / n
        spread = math.sqrt(sum((x - mean) ** 2 for x in density.values()) / n)
        z = {}
        for x, y in cells:
            block = [density[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in density]
            w = len(block)
            z[x, y] = (sum(block) - mean * w) / (spread * math.sqrt((n * w - w * w) / (n - 1))) if spread else None
        p = {c: 1.0 if v is None else math.erfc(abs(v) / math.sqrt(2)) for c, v in z.items()}
        passed = [v for k, v in enumerate(sorted(p.values()), 1) if v <= 0.05 * k / n]
        for c, v in z.items():
            spot = "none" if not passed or p[c] > max(passed) * (1 + 1e-9) else "hot" if v > 0 else "cold"
            expected[target, *c] = (density[c], None if v is None else pytest.approx(v, abs=1e-9), spot)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sites.competition_hot_spots(spark, f"{data_root()}/{scale}").collect()}
    assert got == expected
    assert "hot" in {v[2] for v in got.values()}


@pytest.mark.parametrize(("scale", "most", "levels"), [("sf0.001", 20, 22), ("odd", 100, 22), ("sf0.001", 20, 11), ("sf0.001", 10**6, 22)])
def test_adaptive_cells_equal_plain_splitting(spark, scale, most, levels):
    expected = {}

    def split(rows, level, south, north, west, east):
        if len(rows) > most and level < levels:
            lat, lng = (south + north) / 2, (west + east) / 2
            for up in (False, True):
                for right in (False, True):
                    part = [r for r in rows if (r["latitude"] >= lat) == up and (r["longitude"] >= lng) == right]
                    split(part, level + 1, lat if up else south, north if up else lat, lng if right else west, east if right else lng)
        elif rows:
            counts = len(rows), sum(matches(r, SYNERGY_MAP["Cafe"]) for r in rows), sum(matches(r, ["Cafe"]) for r in rows)
            expected[level, south, north, west, east] = (*counts, main_suburb(rows))

    split(plain_rows(spark, scale), 0, -90.0, 90.0, -180.0, 180.0)
    got = adaptive.adaptive_cells(read_table(spark, f"{data_root()}/{scale}", "places"), most=most, levels=levels).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == expected


def test_adaptive_cells_of_one_crowded_point(spark):
    # Made-up places: a crowd at one point, partly without a locality, and one place far away.
    rows = [(10.0, 10.0, ["Mill", None, "Abbey"][i % 3]) for i in range(300)] + [(-45.0, -90.0, None)]
    places = spark.createDataFrame(rows, "latitude double, longitude double, locality string").withColumn("fsq_category_labels", F.array(F.lit("Cafe")))
    got = {(r["level"], r["activity"], r["target_density"], r["suburb"]) for r in adaptive.adaptive_cells(places).collect()}
    assert got == {(22, 300, 300, "Abbey"), (1, 1, 1, None)}


def test_adaptive_cells_write_no_row_for_each_level(spark, sf0001, written):
    tables = written(adaptive)
    places = read_table(spark, sf0001, "places")
    adaptive.adaptive_cells(places).collect()
    assert 0 < sum(t.count() for t in tables.values()) <= places.count()


def test_trade_areas(spark):
    # Made-up outlines over the busiest block, one far out at sea, and corners on places.
    rows = plain_rows(spark, "sf0.01", False)
    (x, y), _ = Counter(r["cell"] for r in rows).most_common(1)[0]
    south, west = x * 0.01, y * 0.01
    areas = {
        "square": [(south, west), (south, west + 0.01), (south + 0.01, west + 0.01), (south + 0.01, west)],
        "bent": [(south, west), (south + 0.02, west), (south + 0.005, west + 0.004), (south, west + 0.02)],
        "sea": [(-60.0, -120.0), (-60.0, -121.0), (-61.0, -120.0)],
    }
    places = read_table(spark, f"{data_root()}/sf0.01", "places")
    got = {(r["area"], r["target"]): r for r in trade_areas.compare_trade_areas(places, areas).collect()}
    assert len(got) == 3 * len(TARGETS)
    in_square = [r for r in rows if south <= r["latitude"] <= south + 0.01 and west <= r["longitude"] <= west + 0.01]
    for target in TARGETS:
        counts = len(in_square), sum(matches(r, SYNERGY_MAP[target]) for r in in_square), sum(matches(r, [target]) for r in in_square)
        score = 0.5 * counts[0] + 1.2 * counts[1] - 4.0 * counts[2]
        assert tuple(got["square", target])[2:] == (*counts, pytest.approx(score), main_suburb(in_square))
        assert tuple(got["sea", target])[2:] == (0, 0, 0, 0.0, None)
    turned = {name: corners[2:] + corners[:2] for name, corners in areas.items()}
    turned["bent"].reverse()
    assert {(r["area"], r["target"]): r for r in trade_areas.compare_trade_areas(places, turned).collect()} == got
    assert 0 < got["bent", "Cafe"]["activity"]


def test_points_on_an_outline_are_inside(spark):
    corners = [(0.0, 0.0), (0.0, 4.0), (2.0, 2.0), (4.0, 4.0), (4.0, 0.0)]
    points = {(0.0, 0.0): True, (0.0, 2.0): True, (1.0, 3.0): True, (2.0, 2.0): True, (2.0, 3.0): False, (3.0, 3.5): False, (3.0, 2.5): True, (4.0, 4.0): True, (2.0, 0.0): True, (2.0, -1.0): False, (4.0, 5.0): False}
    rows = spark.createDataFrame(list(points), "latitude double, longitude double")
    assert {tuple(r)[:2]: r["inside"] for r in rows.withColumn("inside", trade_areas.inside(corners)).collect()} == points
