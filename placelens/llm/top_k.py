"""Exact search for the vectors with the highest inner products, by block-at-a-time pruning.

Dimensions are the terms and vectors the documents. Vectors are ordered by their largest
entries, so that alike ones stand together, and cut into ranges. A range is one block: its
forward index (every vector with its entries) and the highest and lowest entry of each
term. Summed over a query's terms these give a bound for the whole block. Each query reads
its blocks from the highest bound down and stops when the next bound can't reach its
k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.llm.arrow import arrow_schema, map_slices, slices
from placelens.llm.vectors import as_matrix
from placelens.sources.tables import publish

BLOCK_ROWS = 128
#: Entries of the queries that are sent to the executors at once (64 MB); more queries take more passes.
QUERY_ENTRIES = 8_000_000
#: Queries that a task scores side by side.
QUERY_ROWS = 1024
#: Vectors that a task searches, and blocks that it holds at a time.
TASK_ROWS = 100_000
BLOCKS_AT_ONCE = 256
BLOCK = "ids array<long>, forward binary, high array<long>, low array<long>"
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def _order_keys(vectors: np.ndarray) -> np.ndarray:
    """A number for each vector from its three entries farthest from zero: which they are, and their signs."""
    terms = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :3]
    signed = 2 * terms + (np.take_along_axis(vectors, terms, axis=1) < 0)
    return signed @ (2 * vectors.shape[1]) ** np.arange(signed.shape[1])[::-1]


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts ordered rows (vec_id, entries) into blocks; inside a block they go by vec_id."""
    out = arrow_schema(BLOCK)
    for batch in batches:
        rows, blocks = batch.column(1).to_pylist(), []
        for at in range(0, len(rows), BLOCK_ROWS):
            ids = batch.column(0).slice(at, BLOCK_ROWS).to_numpy()
            order = np.argsort(ids, kind="stable")
            vectors = np.frombuffer(b"".join(rows[at : at + BLOCK_ROWS]), "<i8").reshape(len(ids), -1)[order]
            blocks.append((ids[order], vectors.tobytes(), vectors.max(axis=0), vectors.min(axis=0)))
        if blocks:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*blocks, strict=True), out, strict=True)], schema=out)


def block_index(vectors: DataFrame) -> DataFrame:
    """The blocks of (vec_id, vector); ranges are cut by order and vec_id, so any number of equal vectors is spread."""

    def keyed(batch: pa.RecordBatch):
        entries = as_matrix(batch.column(1)).astype("<i8")
        return batch.column(0), [row.tobytes() for row in entries], _order_keys(entries)

    rows = map_slices(vectors.where("vec_id is not null"), lambda: keyed, "vec_id long, entries binary, place long")
    # Searching takes far more time than its bytes suggest, so tasks are sized by vectors.
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // TASK_ROWS))
    ordered = rows.repartitionByRange(tasks, "place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "entries")
    return ordered.mapInArrow(_blocks_of, BLOCK)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is much faster, where no sum can pass 2 ** 53."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


class Ranking:
    """The ``k`` best (score, vec_id) of each query so far; equal scores go to the smaller vec_id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), LOWEST)
        self.found = np.full((len(ids), k), HIGHEST)
        self.blocks_read = 0

    def _open(self, bounds: np.ndarray, first_ids: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Where scores up to ``bounds``, with ids from ``first_ids`` on, can still enter the queries ``of`` (one a row)."""
        last, last_id = self.scores[of, -1:], self.found[of, -1:]
        return (bounds > last) | ((bounds == last) & (first_ids < last_id))

    def read(self, ids: list[np.ndarray], vectors: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> None:
        """Search blocks, each query from its highest bound down; the number read between two looks at the bounds doubles."""
        bounds = _products(np.maximum(self.queries, 0), high) + _products(np.minimum(self.queries, 0), low)
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, 1)
        first_ids = np.array([x[0] for x in ids])
        every, at, width = np.arange(len(self.ids)), 0, 1
        while at < len(ids) and (bounds[:, at] >= self.scores[:, -1]).any():
            chosen = order[:, at : at + width]
            asked, rank = np.nonzero(self._open(bounds[:, at : at + width], first_ids[chosen], every))
            blocks = chosen[asked, rank]
            for block in np.unique(blocks):
                self._score(asked[blocks == block], ids[block], vectors[block])
            at, width = at + width, 2 * width

    def _score(self, of: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Put the vectors of one block into the rankings of the queries ``of``."""
        self.blocks_read += len(of)
        scores = _products(self.queries[of], vectors)
        enters = self._open(scores, ids, of) & (ids != self.ids[of, None])
        rows, columns = enters.any(axis=1), enters.any(axis=0)
        if not rows.any():
            return
        of, enters = of[rows], enters[rows][:, columns]
        scores = np.hstack([self.scores[of], np.where(enters, scores[rows][:, columns], LOWEST)])
        found = np.hstack([self.found[of], np.where(enters, ids[columns], HIGHEST)])
        best = np.lexsort((found, ~scores), axis=1)[:, : self.k]
        self.scores[of] = np.take_along_axis(scores, best, 1)
        self.found[of] = np.take_along_axis(found, best, 1)


def _search(ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best of a task's blocks for each query: (query_id, vec_id, score)."""
    rankings = [Ranking(ids[at : at + QUERY_ROWS], queries[at : at + QUERY_ROWS], k) for at in range(0, len(ids), QUERY_ROWS)]
    for part in slices(batches, BLOCKS_AT_ONCE):
        high, low = as_matrix(part.column(2)), as_matrix(part.column(3))
        of_block = [np.array(x) for x in part.column(0).to_pylist()]
        vectors = [np.frombuffer(x, "<i8").reshape(-1, high.shape[1]) for x in part.column(1).to_pylist()]
        for ranking in rankings:
            ranking.read(of_block, vectors, high, low)
    schema = arrow_schema("query_id long, vec_id long, score long")
    for ranking in rankings:
        filled = ranking.scores > LOWEST
        columns = np.broadcast_to(ranking.ids[:, None], filled.shape)[filled], ranking.found[filled], ranking.scores[filled]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=schema)


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: query_id, rank, vec_id, score.

    Both inputs are (vec_id, vector) with long entries of one length; products must fit in
    a long. A vector doesn't count for a query with its own vec_id. Of equal scores the
    smaller vec_id ranks first; a query has fewer rows if there are fewer vectors. Rows
    with a null vec_id take no part, a query that is repeated is answered once, a repeated
    vector takes several ranks. Empty tables give no rows; extra columns are ignored.
    """
    spark = vectors.sparkSession
    asked = queries.where("vec_id is not null").select("vec_id", "vector").dropDuplicates(["vec_id"])
    entries = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    passes = -(-entries // QUERY_ENTRIES)
    blocks = publish(block_index(vectors), spark, "vector_blocks") if passes else None
    for one in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == one).toArrow().combine_chunks()
        if not len(rows):
            continue
        shared = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), as_matrix(rows["vector"].chunk(0))))
        found = found.union(blocks.mapInArrow(lambda batches, shared=shared: _search(*shared.value, k, batches), found.schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
