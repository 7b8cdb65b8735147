"""Exact duplicates through a cuckoo filter whose hits are verified against stored digests."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import arrow_schema, map_slices
from placelens.sources.tables import publish

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests with a value each.

    A bucket's slots hold 16-bit tags, and beside each tag the digest it stands for. A
    lookup reads the tags of two buckets and verifies a hit against the stored digest, so
    answers are exact. An insertion that finds no free slot after ``MAX_MOVES``
    displacements doubles the table and puts every stored digest back.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = bytearray(2 * SLOTS * buckets)
        self.view = memoryview(self.tags).cast("H")
        self.stored: dict[int, tuple[bytes, list]] = {}  # by slot

    def __len__(self) -> int:
        return len(self.stored)

    def __iter__(self) -> Iterator[tuple[bytes, list]]:
        return iter(self.stored.values())

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The digest's tag (never 0) and its two buckets."""
        tag = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return tag, first, first ^ (tag * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int | None:
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.view[slot] == tag and self.stored[slot][0] == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> list | None:
        """The value of a live digest, which the caller may change in place."""
        slot = self._slot(digest)
        return None if slot is None else self.stored[slot][1]

    def remove(self, digest: bytes) -> bool:
        """Delete a live digest; False if it isn't there."""
        slot = self._slot(digest)
        if slot is None:
            return False
        self.view[slot] = 0
        del self.stored[slot]
        return True

    def insert(self, digest: bytes, value: list) -> None:
        """Add a digest that isn't live yet."""
        entry = (digest, value)
        tag, bucket, _ = self._places(digest)
        for move in range(MAX_MOVES):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.view[slot]:
                    self.view[slot], self.stored[slot] = tag, entry
                    return
            if move:  # the first full bucket only sends the new digest to its other one
                slot = bucket * SLOTS + move % SLOTS
                self.view[slot], tag = tag, self.view[slot]
                self.stored[slot], entry = entry, self.stored[slot]
            bucket ^= tag * 0x5BD1E995 & self.mask
        entries = [*self.stored.values(), entry]
        self._clear(2 * (self.mask + 1))
        for digest, value in entries:
            self.insert(digest, value)


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each text with A-Z lower-cased, in UTF-8; null counts as empty."""

    def apply(batch: pa.RecordBatch):
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        return batch.column(0), [hashlib.sha256((t or b"").lower()).digest() for t in texts]

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_slices(rows, lambda: apply, "doc_id long, digest binary")


def _merge(batches: Iterator[pa.RecordBatch], last: bool = False) -> Iterator[pa.RecordBatch]:
    """Add up the copies of each digest in a task; ``last``: delete those left without copies."""
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (live := index.find(digest)) is None:
                index.insert(digest, [doc_id, copies])
                continue
            live[1] += copies
            if live[0] is None or doc_id is not None and doc_id > live[0]:
                live[0] = doc_id
    if last:
        for digest in [d for d, value in index if value[1] <= 0]:
            index.remove(digest)
    rows = [(digest, doc_id, copies) for digest, (doc_id, copies) in index]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    schema = arrow_schema("digest binary, keep_id long, copies long")
    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def live_digests(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """The index of live texts: digest, keep_id (largest doc_id seen) and copies.

    Both inputs are (doc_id, digest). Each row of ``removed`` takes one copy away; a text
    whose last copy goes is deleted. Rows are merged before the shuffle, so a text that
    makes up a third of all rows sends one row from each task.
    """
    schema = "digest binary, keep_id long, copies long"
    rows = added.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    if removed is not None:
        rows = rows.union(removed.select("digest", F.lit(None).cast("long"), F.lit(-1).cast("long")))
    return rows.mapInArrow(_merge, schema).repartition("digest").mapInArrow(partial(_merge, last=True), schema)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the row with the largest doc_id stays (null ids lose to any other). Repeated
    rows with one doc_id are each returned and counted; extra columns are ignored.
    """
    rows = publish(text_digests(docs), docs.sparkSession, "text_digests")
    return rows.join(live_digests(rows), "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: the one with the largest doc_id.

    A null text counts as empty. Of repeated rows, and of equal texts without an id, one stays.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    # Text and id together, so that the copies of a text spread over the tasks. The join and
    # the choice among repeated rows share this key: whole texts are shuffled only once.
    rows = docs.select(F.concat_ws(":", F.sha2(lowered, 256), "doc_id").alias("key"), F.struct("*").alias("row"))
    kept = exact_duplicates(docs).where("kept").select(F.concat_ws(":", "text_sha256", "doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
