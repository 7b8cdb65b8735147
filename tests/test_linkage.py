"""Links of misspelt list entries to their places, on invented businesses."""

from __future__ import annotations

import random

from placelens.operators import linkage
from placelens.operators.linkage import link_entries
from placelens.schema import PLACE_ID

PLACES = f"{PLACE_ID} string, name string, latitude double, longitude double, postcode string, tel string"
ENTRIES = PLACES.replace(PLACE_ID, "entry_id")
WORDS = ["Golden", "Harbour", "Corner", "Little", "Station", "Garden", "Bakery", "Books", "Coffee", "Tailor", "Dental", "Hotel"]


def misspelt(name: str, kind: int, rand: random.Random) -> str:
    at = rand.randrange(len(name))
    return (name[:at] + name[at + 1 :], name[:at] + "x" + name[at:], name[:at] + "x" + name[at + 1 :])[kind]


def test_misspelt_entries_find_their_places(spark):
    rand = random.Random(5)
    places, entries = [], []
    for i in range(600):
        # A third of the businesses share one block downtown.
        lat, lng = (51.5 + rand.random() / 500, rand.random() / 500) if i % 3 == 0 else (rand.uniform(-89, 89), rand.uniform(-179, 179))
        name = " ".join(rand.sample(WORDS, 3))
        tel = None if i % 5 == 0 else f"555-{i:05d}"
        places.append((f"p{i:03d}", name, lat, lng, f"N{i % 7}", tel))
        if i % 4:
            entries.append((f"p{i:03d}", misspelt(name, i % 3, rand).upper(), lat - 0.0003, lng, f"N{i % 7}", tel))
    strangers = [(f"s{i}", f"Unlisted {i} Nowhere", 51.5, 0.001, None, None) for i in range(20)]
    odd = [("none", None, 51.5, 0.0, None, None), ("blank", " ", 51.5, 0.0, "", ""), ("lost", "Golden Hotel", None, 0.0, None, None)]
    listed = spark.createDataFrame(entries + strangers + odd + entries[:5], ENTRIES)
    rows = link_entries(listed, spark.createDataFrame(places, PLACES)).collect()
    assert len(rows) == len(entries) + 28
    links = [(r["entry_id"], r[PLACE_ID]) for r in rows if r[PLACE_ID] is not None]
    right = sum(a == b for a, b in links)
    assert right >= 0.95 * len(entries) and len(links) - right <= 0.02 * len(links)
    found = {r["entry_id"]: r["match_probability"] for r in rows}
    assert found["none"] is None and found["blank"] is None and found["lost"] is None
    assert all(p is None or 0 <= p <= 1 for p in found.values())


def test_two_equal_places_leave_an_entry_unlinked(spark):
    twins = [(i, "Corner Books", 10.0, 10.0, "N1", "555-1") for i in ("a", "b")]
    others = [(f"c{i}", f"{WORDS[i % 12]} Works {i}", 10.0 + i / 100, 10.0, "N1", f"555-9{i}") for i in range(1, 40)]
    entries = spark.createDataFrame([("e", "Corner Boks", 10.0, 10.0, "N1", "555-1"), *[tuple(o) for o in others]], ENTRIES)
    found = {r["entry_id"]: r for r in link_entries(entries, spark.createDataFrame(twins + others, PLACES)).collect()}
    assert found["e"][PLACE_ID] is None and 0.4 < found["e"]["match_probability"] < 0.5
    assert all(found[o[0]][PLACE_ID] == o[0] for o in others)


def test_empty_tables_link_nothing(spark):
    entries = spark.createDataFrame([("e", "Corner Books", 10.0, 10.0, None, None)], ENTRIES)
    places = spark.createDataFrame([], PLACES)
    assert [tuple(r) for r in link_entries(entries, places).collect()] == [("e", None, None)]
    assert link_entries(entries.limit(0), places).collect() == []


def test_a_crowded_block_adds_no_row_for_each_pair(spark, written):
    tables = written(linkage)
    places = [(f"p{i:03d}", f"{i:03d}xx Kitchen", 10 + i * 1e-6, 10.0, None, f"555-{i:03d}") for i in range(200)]
    found = link_entries(spark.createDataFrame(places, ENTRIES), spark.createDataFrame(places, PLACES)).collect()
    assert all(r["entry_id"] == r[PLACE_ID] for r in found) and len(found) == 200
    links = tables["possible_links"]
    assert links.count() <= 5 * 200
    assert links.agg({"pairs": "sum"}).first()[0] == 200 * 200
