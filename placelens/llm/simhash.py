"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

A fingerprint's 64 bits give two parts of 31 bits (two bits are left over and only
compared). Fingerprints that differ in at most ``d`` bits differ in at most ``d // 2``
bits of one part. In each part the codewords of the Hamming(31, 26) code are the
anchors: every value has exactly one codeword within one bit (the covering radius).
Each fingerprint is copied to every anchor within the radius plus ``d // 2`` bits, so
two linked fingerprints always meet at the nearest anchor of either one, and only
fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import arrow_schema, map_slices
from placelens.operators.components import connected_components
from placelens.sources.tables import publish

PART_BITS = 31
#: Shingles hashed at a time; bounds the memory that one very long text takes.
CHUNK = 200_000
#: Fingerprints of one anchor compared in one task; more are dealt out as pairs of chunks.
ANCHOR_ROWS = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words between ASCII white space, hashed word shingles.

    A text with fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = words[at : at + CHUNK + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(size)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs``; a null text counts as empty.

    The fingerprint is a signed long with the 64 bits of the hash.
    """

    def make():
        def apply(batch: pa.RecordBatch):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64)
            return batch.column(0), prints.view(np.int64)

        return apply

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_slices(rows, make, "doc_id long, fingerprint long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """XOR of the positions (1 to 31) of each value's set bits; 0 for a codeword."""
    out = np.zeros(len(values), np.int64)
    for bit in range(PART_BITS):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return out


def _flips(radius: int) -> list[np.ndarray]:
    """For each syndrome, the flips of at most ``radius`` bits that lead to a codeword."""
    found: list[list[int]] = [[] for _ in range(PART_BITS + 1)]
    for weight in range(radius + 1):
        for bits in combinations(range(PART_BITS), weight):
            syndrome = mask = 0
            for bit in bits:
                syndrome ^= bit + 1
                mask |= 1 << bit
            found[syndrome].append(mask)
    return [np.array(x, np.int64) for x in found]


def anchors(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint (int64) with every anchor it is copied to: (anchor, fingerprint)."""
    flips = _flips(1 + max_distance // 2)
    keys, copies = [], []
    for part in (0, 1):
        values = prints >> (32 * part) & ((1 << PART_BITS) - 1)
        syndromes = _syndromes(values)
        for syndrome, masks in enumerate(flips):
            own = syndromes == syndrome
            keys.append(((values[own, None] ^ masks) | part << PART_BITS).ravel())
            copies.append(np.repeat(prints[own], len(masks)))
    return np.concatenate(keys), np.concatenate(copies)


def _near(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance


def _small_group_links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links inside groups of equal keys (sorted), comparing rows 1, 2, ... places apart."""
    for step in range(1, len(keys)):
        same = keys[step:] == keys[:-step]
        if not same.any():
            return
        at = np.flatnonzero(same)
        at = at[_near(prints[at], prints[at + step], max_distance)]
        yield prints[at], prints[at + step]


def _large_group_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links inside one group, by breadth-first search."""
    rest = prints
    while len(rest):
        edge, rest = rest[:1], rest[1:]
        while len(edge) and len(rest):
            reached = np.zeros(len(rest), bool)
            for at in range(0, len(edge), 256):
                left = np.flatnonzero(~reached)
                near = _near(edge[at : at + 256, None], rest[left], max_distance)
                hit = near.any(axis=0)
                yield edge[at : at + 256][near.argmax(axis=0)[hit]], rest[left[hit]]
                reached[left[hit]] = True
            edge, rest = rest[reached], rest[~reached]


def _forest(links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[int], list[int]]:
    """The links reduced to a spanning forest; at most one link for each fingerprint."""
    parent: dict[int, int] = {}
    kept: tuple[list[int], list[int]] = ([], [])

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for left, right in links:
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            if (x := root(a)) != (y := root(b)):
                parent[max(x, y)] = min(x, y)
                kept[0].append(a)
                kept[1].append(b)
    return kept


def _compare(max_distance: int):
    """Task function: rows (anchor, lot, fingerprint) sorted by anchor and lot -> links (u, v)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema("u long, v long")
        held: list[np.ndarray] = []  # rows of the last anchor so far, which may go on in the next batch

        def links(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            sizes = np.diff(np.r_[starts, rows.shape[1]])
            large = sizes > 64
            small = np.repeat(~large, sizes)
            number = np.repeat(np.arange(len(sizes)), sizes)
            found = list(_small_group_links(number[small], rows[2][small], max_distance))
            for at, size in zip(starts[large], sizes[large], strict=True):
                found += _large_group_links(np.unique(rows[2][at : at + size]), max_distance)
            return pa.record_batch([pa.array(c, pa.int64()) for c in _forest(found)], schema=out)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            same = (rows[:2] == rows[:2, -1:]).all(axis=0)
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:
                yield links(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            elif held and (held[-1][:2, -1] != rows[:2, 0]).any():
                yield links(np.concatenate(held, axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield links(np.concatenate(held, axis=1))

    return run


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (u, v) that connect all fingerprints differing in at most ``max_distance`` bits.

    ``prints`` holds each fingerprint once. Within an anchor only a spanning forest of
    the links is returned, never all pairs. An anchor with over ``ANCHOR_ROWS``
    fingerprints is cut into chunks by hash and each pair of chunks is compared on its own.
    """

    def copy(batch: pa.RecordBatch):
        return anchors(batch.column(0).to_numpy(zero_copy_only=False), max_distance)

    copies = map_slices(prints.select("fingerprint"), lambda: copy, "anchor long, fingerprint long")
    busy = (
        copies.groupBy("anchor")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > ANCHOR_ROWS)
        .select("anchor", F.ceil(2 * F.col("n") / ANCHOR_ROWS).alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    low, high = F.least("chunk", "other"), F.greatest("chunk", "other")
    dealt = (
        copies.join(busy, "anchor", "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1).cast("long")))
        .select("anchor", "fingerprint", "chunks", chunk.alias("chunk"), other.alias("other"))
        .select("anchor", (low * F.col("chunks") + high).alias("lot"), "fingerprint")
    )
    return (
        dealt.repartition("anchor", "lot")
        .sortWithinPartitions("anchor", "lot")
        .mapInArrow(_compare(max_distance), "u long, v long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row for each document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are in one component when a chain of links of at most ``max_distance``
    differing bits joins them; component_id is its smallest doc_id. Documents without
    words have fingerprint 0 and are linked like any other. An empty table gives no
    rows; extra columns are ignored; repeated rows stay repeated.
    """
    spark = docs.sparkSession
    rows = publish(fingerprints(docs, shingle), spark, "simhash_fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints, max_distance))
    linked = prints.join(roots, F.col("fingerprint") == F.col("node")).select("fingerprint", "first_id", "root")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    of_linked = linked.join(smallest, "root").select("fingerprint", "smallest")
    components = prints.join(of_linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")
    )
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(components, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest doc_id stays.

    Rows that repeat a doc_id stay or go together. Documents without an id can't be told
    apart, so they stay.
    """
    found = near_duplicates(docs, shingle, max_distance)
    # Written first, so that Spark knows its size and broadcasts it while it is small.
    dropped = publish(found.where("doc_id != component_id").select("doc_id"), docs.sparkSession, "near_copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
