from __future__ import annotations

import hashlib
import random
import re

from placelens.llm import exact_dedup


def digest(n: int) -> bytes:
    return hashlib.sha256(str(n).encode()).digest()


def test_index_follows_a_dictionary_through_insertions_and_deletions():
    rng, index, plain = random.Random(1), exact_dedup.CuckooIndex(buckets=4), {}
    for _ in range(20_000):
        n = rng.randrange(3000)
        if n in plain and rng.random() < 0.4:
            assert index.remove(digest(n))
            del plain[n]
        elif n in plain:
            assert index.find(digest(n)) == [plain[n]]
        else:
            assert index.find(digest(n)) is None
            assert not index.remove(digest(n))
            index.insert(digest(n), [n])
            plain[n] = n
        assert len(index) == len(plain)
    assert index.mask > 3, "the table grew"
    assert {d: v[0] for d, v in index} == {digest(n): n for n in plain}


def test_equal_tags_are_told_apart_by_the_stored_digest():
    index = exact_dedup.CuckooIndex()
    same_tag = [b"\x01\x02" + bytes(8) + bytes([n]) * 22 for n in range(9)]
    index.insert(same_tag[0], [0])
    assert index.find(same_tag[1]) is None
    assert index.find(same_tag[0]) == [0]


def test_documents_with_odd_rows(spark):
    rows = [(1, "Same TEXT", True), (9, "same text", True), (4, "same text ", True), (2, None, True), (3, "", True), (5, "É", True), (6, "é", True), (7, "x", True), (7, "x", True), (None, "x", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean")
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {
        (1, 9, 2, False), (9, 9, 2, True), (4, 4, 1, True), (2, 3, 2, False), (3, 3, 2, True),
        (5, 5, 1, True), (6, 6, 1, True), (7, 7, 3, True), (None, 7, 3, False),
    }
    sha = {r["doc_id"]: r["text_sha256"] for r in exact_dedup.exact_duplicates(docs).collect()}
    assert sha[1] == hashlib.sha256(b"same text").hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 7, 9]
    no_ids = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (5, "b"), (None, "so " * 900_000), (8, "so " * 900_000)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["text"][0].lower()) for r in exact_dedup.drop_exact_duplicates(no_ids).collect()) == [(0, "a"), (5, "b"), (8, "s")]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_groups_equal_those_of_a_dictionary(spark):
    rng = random.Random(6)
    rows = [(n, rng.choice(["a", "A", "b", "é", "É", None, "", "ab " * rng.randint(1, 9)])) for n in range(300)]
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(doc_id)
    expected = {(n, max(g), len(g), n == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for n in g}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected


def test_removed_documents_take_their_copies_out(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "doc_id long, text string")
    digests = exact_dedup.text_digests(docs)
    live = exact_dedup.live_digests(digests, digests.where("doc_id in (1, 3)")).collect()
    assert sorted((r["keep_id"], r["copies"]) for r in live) == [(2, 1), (4, 1)]


def test_whole_texts_are_shuffled_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large for it
    try:
        exact_dedup.drop_exact_duplicates(docs).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("row#" in columns for columns in shuffles) == 1
