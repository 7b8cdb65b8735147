from __future__ import annotations

import numpy as np
import pytest

from placelens.llm import top_k
from placelens.llm.vectors import integer_vectors

SCHEMA = "vec_id long, vector array<long>"


def compared_with_all(queries: list, vectors: list, k: int) -> set[tuple]:
    """(query_id, rank, vec_id, score) by scoring every vector."""
    found = set()
    for query_id, query in queries:
        scored = sorted((-sum(map(int.__mul__, query, v)), i) for i, v in vectors if i != query_id)
        found.update((query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1))
    return found


def made_up_vectors(kind: str, n: int = 400, dims: int = 9) -> list:
    """Random vectors: spread evenly, in tight groups, or a third of them equal."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (n, dims))
    if kind == "groups":
        vectors = 40 * np.eye(dims, dtype=int)[rng.integers(0, dims, n)] * rng.choice([-1, 1], (n, 1)) + rng.integers(-2, 3, (n, dims))
    if kind == "copies":
        vectors[rng.random(n) < 0.33] = vectors[0]
    return list(zip(rng.permutation(n).tolist(), vectors.tolist(), strict=True))


@pytest.mark.parametrize("kind", ["even", "groups", "copies"])
def test_equals_scoring_every_vector(spark, monkeypatch, kind):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 16)
    monkeypatch.setattr(top_k, "QUERY_ENTRIES", 200)  # several passes over the vectors
    rows = made_up_vectors(kind)
    queries = [r for r in rows if r[0] % 10 == 0]
    got = top_k.exact_top_k(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == compared_with_all(queries, rows, 5)


def test_queries_skip_blocks_that_cannot_rank():
    rows = sorted(made_up_vectors("groups", 2000))
    keys = top_k._order_keys(np.array([v for _, v in rows]))
    rows = [rows[i] for i in np.argsort(keys, kind="stable")]
    blocks = [sorted(rows[at : at + 20]) for at in range(0, len(rows), 20)]
    ids, vectors = ([np.array([r[i] for r in b]) for b in blocks] for i in (0, 1))
    queries = [r for r in rows if r[0] % 50 == 0]
    ranking = top_k.Ranking(np.array([i for i, _ in queries]), np.array([v for _, v in queries]), 5)
    ranking.read(ids, vectors, np.array([v.max(axis=0) for v in vectors]), np.array([v.min(axis=0) for v in vectors]))
    assert ranking.blocks_read < len(queries) * len(blocks) / 4
    expected = compared_with_all(queries, rows, 5)
    assert {(q, i, s) for q, found, scores in zip(ranking.ids, ranking.found, ranking.scores, strict=True) for i, s in zip(found, scores, strict=True)} == {
        (q, i, s) for q, _, i, s in expected
    }


def test_large_products_are_exact():
    queries, vectors = np.array([[2**31, 3]]), np.array([[2**31 - 1, 1], [2**31, 0]])
    assert top_k._products(queries, vectors).tolist() == [[2**62 - 2**31 + 3, 2**62]]


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.5, 0.1]), (50, [0.5, 0.1]), (3, [0.5, -0.001]), (3, [0.5, -0.001]), (4, None), (5, [nan, 1.0]), (6, [None, 1.0]), (100, [inf, 1.0]), (7, []), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, rank int, vector int")
    vectors = integer_vectors(table, "embedding", 256)
    got = top_k.exact_top_k(vectors.where("vec_id % 50 = 0"), vectors).orderBy("query_id", "rank").collect()
    # Entries are 128 and 25, or 128 and -1.
    assert [tuple(r) for r in got] == [(0, 1, 50, 17009), (0, 2, 3, 16359), (0, 3, 3, 16359), (50, 1, 0, 17009), (50, 2, 3, 16359), (50, 3, 3, 16359)]
    assert top_k.exact_top_k(vectors.limit(0), vectors).collect() == []
    assert top_k.exact_top_k(vectors, vectors.limit(0)).collect() == []
