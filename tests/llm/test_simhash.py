from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from placelens.llm import simhash
from placelens.operators.components import connected_components


def plain_fingerprint(text: str) -> int:
    """Bit by bit, from the definition."""
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest reachable id of each id, comparing all pairs."""
    of = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if of[b] < of[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    of[a], changed = of[b], True
    return of


@pytest.mark.parametrize("text", ["", " \n", "One", "One two", "a b c", "The the THE the The", "é É x", "a\x0bb\x1cc d\x85e"])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_fingerprint_in_chunks(monkeypatch):
    text = " ".join(random.Random(3).choices("abcdefg", k=500))
    monkeypatch.setattr(simhash, "CHUNK", 37)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def made_up_prints(seed: int) -> dict[int, int]:
    """Random fingerprints and copies of them with up to five flipped bits."""
    rng = random.Random(seed)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0]
    for _ in range(150):
        flipped = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            flipped ^= 1 << bit
        prints.append(flipped)
    return dict(enumerate(prints))


@pytest.mark.parametrize(("distance", "anchor_rows"), [(3, 4096), (3, 4), (1, 4096), (5, 4096)])
def test_links_join_exactly_the_near_fingerprints(spark, monkeypatch, distance, anchor_rows):
    monkeypatch.setattr(simhash, "ANCHOR_ROWS", anchor_rows)
    prints = made_up_prints(distance)
    signed = {int(np.uint64(p).astype(np.int64)) for p in prints.values()}
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.near_links(df, distance)
    root = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = plain_components(prints, distance)
    groups: dict[int, set] = {}
    for i, p in prints.items():
        p = int(np.uint64(p).astype(np.int64))
        groups.setdefault(expected[i], set()).add(root.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_large_group_gives_a_spanning_forest():
    rng = random.Random(5)
    prints = np.unique(np.array([1 << rng.randrange(60) | 1 << rng.randrange(60) for _ in range(300)], np.int64))
    links = [x for pair in simhash._large_group_links(prints, 2) for x in zip(*pair, strict=True)]
    assert len(links) == len(prints) - 1
    assert all(int(a ^ b).bit_count() <= 2 for a, b in links)


def test_documents_with_odd_rows(spark):
    texts = [(5, None, 1), (4, "", 1), (7, " \t", 1), (3, "one two three four", 1), (3, "one two three four", 1), (2, "ONE two three four", 2), (None, "else where now then", 3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, component_id long")
    rows = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert rows == [(-1, None), (2, 2), (3, 2), (3, 2), (4, 4), (5, 4), (7, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 2, 4]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 200), (300, 301), (301, 300)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)} | {300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0
