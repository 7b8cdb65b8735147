from __future__ import annotations

import random

import pytest

from placelens.llm import decontaminate as d


def made_up(seed: int):
    """Items of many lengths; documents that hold whole, edited, halved or no items."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([1, 3, 5, 6, 9, 14, 20, 33, 40, 59, 90, 150])]
    # Items that repeat one word, a phrase, or themselves.
    start, end = (" ".join(rng.choices(vocabulary, k=60)) for _ in range(2))
    items += [(50, f"{start} {'ha ' * 200}{end}"), (51, f"{'one two three ' * 50}{end}"), (52, " ".join([start[:200]] * 4))]
    docs = []
    for doc_id in range(150):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 60, 700]))
        if doc_id % 3:
            planted = rng.choice(items)[1].split()
            if doc_id % 3 == 2:
                planted[rng.randrange(len(planted))] = "changed"
            if doc_id % 7 == 0:
                planted = planted[: len(planted) // 2]
            at = rng.randint(0, len(words))
            words[at:at] = planted
        docs.append((doc_id, " ".join(words).capitalize()))
    return docs, items


def plain_search(docs, items):
    """Every item against every stretch of its own length."""
    found = set()
    for doc_id, text in docs:
        shingles = d.shingles_of(d.words_of(text))
        for item_id, item in items:
            wanted = set(d.shingles_of(d.words_of(item)))
            length = len(d.shingles_of(d.words_of(item)))
            best = max((len(wanted.intersection(shingles[i : i + length])) for i in range(len(shingles))), default=0)
            if wanted and best >= d.MIN_CONTAINMENT * len(wanted):
                found.add((doc_id, item_id))
    return found


@pytest.mark.parametrize("block", [50_000, 5])
def test_finds_what_a_plain_search_finds(spark, monkeypatch, block):
    monkeypatch.setattr(d, "BLOCK_ITEMS", block)
    docs, items = made_up(11)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in d.contaminated_documents(df, benchmark).collect()}
    assert found == plain_search(docs, items)
    clean = {r["doc_id"] for r in d.drop_contaminated(df, benchmark).collect()}
    assert clean == {i for i, _ in docs} - {i for i, _ in found}


def test_stretches_hold_each_shingle_once():
    plain = [str(n) for n in range(30)]
    assert d.stretches(plain) == [(0, 30, plain)]
    repeated = plain + ["0"] * 50 + ["x", "1", "y"]
    assert d.stretches(repeated) == [(0, 30, plain), (80, 81, ["x"]), (82, 83, ["y"])]
    assert d.stretches([]) == []


def test_very_long_text(spark):
    item = " ".join(f"w{n}" for n in range(40))
    docs = spark.createDataFrame([(1, "so on and " * 200_000 + item), (2, "so on and " * 200_000)], "doc_id long, text string")
    found = d.contaminated_documents(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["containment"]) for r in found] == [(1, 1, 1.0)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b c d e f", 1), (3, "A b, c d e f", 1), (3, "A b, c d e f", 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, None), (3, ""), (None, "..."), (None, "b c d e f")], "item_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["item_id"] or 0) for r in d.contaminated_documents(docs, items).collect())
    assert rows == [(0, 0), (0, 1), (3, 0), (3, 0), (3, 1), (3, 1)]
    assert sorted(r["doc_id"] for r in d.drop_contaminated(docs, items).collect()) == [1, 2]
    assert d.contaminated_documents(docs, items.limit(0)).count() == 0
    assert d.contaminated_documents(docs.limit(0), items).count() == 0
    assert d.drop_contaminated(docs, items.limit(0)).count() == 5
