"""Benchmark items inside long documents, by size-partitioned MinHash containment search.

A short item has a tiny Jaccard similarity with a whole document, so documents are read
as windows. Items are partitioned by their number of word shingles; for each size class
the windows are just long enough to hold any item of the class. A window's MinHash under
each of ``HASHES`` functions is one band; one shared band makes a candidate, which is
then verified by the exact share of the item's shingles that the window contains.

An item that repeats itself has few different shingles for its length, and its windows
would hold mostly others. It is therefore looked for by its stretches of new shingles. If
a share of an item is in a document, the same share of at least one stretch is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import map_slices, slices

SHINGLE = 5
MIN_CONTAINMENT = 0.8
#: Bands. An item with 80 % of its shingles in a window of its class has a similarity of
#: 0.4 or more with it, so all bands miss with a probability of at most 0.6 ** 16 = 0.0003.
HASHES = 16
CLASS_RATIO = 1.5
MIN_NEW = 0.8
#: Items searched for in one pass over the documents; more items take more passes.
BLOCK_ITEMS = 50_000
WORD = re.compile(r"[^\W_]+")
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return WORD.findall((text or "").lower())


def shingles_of(words: list[str], size: int = SHINGLE) -> list[str]:
    """Word shingles in order; a shorter text is one shingle, an empty one has none."""
    if not words:
        return []
    size = min(size, len(words))
    return [" ".join(s) for s in zip(*(words[i:] for i in range(size)))]


def _hashes(shingles: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)


def _permuted(hashes: np.ndarray, k: int) -> np.ndarray:
    mixed = hashes * _FACTORS[k]
    return mixed ^ (mixed >> np.uint64(29))


def size_class(shingles: int) -> int:
    """The smallest class bound (1, 2, 3, 5, 8, ... growing by ``CLASS_RATIO``) that holds the item."""
    bound = 1
    while bound < shingles:
        bound = int(np.ceil(bound * CLASS_RATIO))
    return bound


def stretches(shingles: list[str]) -> list[tuple[int, int, list[str]]]:
    """(start, end, shingles) of the parts in which at least ``MIN_NEW`` of the shingles are new to the item.

    Each different shingle is in one of them, so an item without repetitions is one stretch.
    """
    found: list[tuple[int, int, list[str]]] = []
    seen = set()
    for at, shingle in enumerate(shingles):
        if shingle in seen:
            continue
        seen.add(shingle)
        if found and len(found[-1][2]) + 1 >= MIN_NEW * (at + 1 - found[-1][0]):
            start, _, new = found.pop()
            found.append((start, at + 1, [*new, shingle]))
        else:
            found.append((at, at + 1, [shingle]))
    return found


@dataclass
class ItemIndex:
    """Shingles of a block of items, and for each size class and band their stretches by MinHash.

    ``parts`` has the item of each stretch and how far the item reaches beyond it on both sides.
    """

    shingles: dict[int, frozenset[str]]
    parts: list[tuple[int, int, int]]
    bands: dict[int, list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def build(cls, items: list[tuple[int, str | None]]) -> ItemIndex:
        """``items`` are (number, text); those without words can't be found and are left out."""
        sets, parts, classes = {}, [], defaultdict(list)
        for number, text in items:
            shingles = shingles_of(words_of(text))
            if shingles:
                sets[number] = frozenset(shingles)
            for start, end, new in stretches(shingles):
                classes[size_class(end - start)].append((len(parts), _hashes(new)))
                parts.append((number, start, len(shingles) - end))
        bands = {}
        for bound, members in classes.items():
            bands[bound] = []
            for k in range(HASHES):
                keys = np.array([_permuted(h, k).min() for _, h in members], np.uint64)
                order = np.argsort(keys, kind="stable")
                bands[bound].append((keys[order], np.array([n for n, _ in members])[order]))
        return cls(sets, parts, bands)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(item, start, end) of the windows of a row of shingles that share a band with an item, widened to hold all of it."""
        found = set()
        for k in range(HASHES):
            mixed = _permuted(hashes, k)
            for bound, bands in self.bands.items():
                step = max(1, bound // 6)
                steps = -(-bound // step) + (step > 1)  # a window starts at every step and holds the item wherever it begins
                least = np.minimum.reduceat(mixed, np.arange(0, len(mixed), step))
                windows = least.copy()
                for i in range(1, min(steps, len(least))):
                    np.minimum(windows[:-i], least[i:], out=windows[:-i])
                keys, items = bands[k]
                at = np.searchsorted(keys, windows)
                for w in np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == windows):
                    for part in items[at[w] : np.searchsorted(keys, windows[w], "right")].tolist():
                        item, before, after = self.parts[part]
                        found.add((item, max(0, int(w) * step - before), int(w) * step + steps * step + after))
        return found

    def matches(self, texts: list[str | None], min_containment: float) -> list[dict[int, tuple[float, int]]]:
        """For each text the items found in it: the best containment and the shingle where that window starts."""
        shingles = [shingles_of(words_of(text)) for text in texts]
        found: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        starts = np.cumsum([0, *map(len, shingles)])
        if not starts[-1] or not self.shingles:
            return found
        hashes = np.concatenate([_hashes(s) for s in shingles])  # windows may cross texts; verification doesn't
        for item, start, end in sorted(self.candidates(hashes)):
            wanted = self.shingles[item]
            first, last = np.searchsorted(starts, [start, min(end, starts[-1]) - 1], "right") - 1
            for n in range(first, last + 1):
                at = max(0, start - int(starts[n]))
                share = len(wanted.intersection(shingles[n][at : max(0, end - int(starts[n]))])) / len(wanted)
                if share >= min_containment and share > found[n].get(item, (0.0, 0))[0]:
                    found[n][item] = (share, at)
        return found


def _blocks(items: DataFrame) -> Iterator[list]:
    """The distinct items in blocks of about ``BLOCK_ITEMS``, by hash of their text."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    blocks = -(-rows.count() // BLOCK_ITEMS)
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()


def contaminated_documents(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Which documents contain which benchmark items: doc_id, item_id, containment, first_word.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item is found where a
    window of the document contains ``min_containment`` of its five-word shingles (an item
    of fewer words is one shingle). Null and empty texts match nothing, items without words
    are never found, repeated rows are each reported, and extra columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, containment double, first_word long"
    found = spark.createDataFrame([], schema)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in _blocks(items):
        ids = [r["item_id"] for r in block]
        shared = spark.sparkContext.broadcast(ItemIndex.build([(n, r["text"]) for n, r in enumerate(block)]))

        def make(ids=ids, shared=shared):
            def apply(batch: pa.RecordBatch):
                doc_ids, texts = (c.to_pylist() for c in batch.columns)
                out = [
                    (doc_id, ids[item], share, start)
                    for doc_id, found in zip(doc_ids, shared.value.matches(texts, min_containment), strict=True)
                    for item, (share, start) in sorted(found.items())
                ]
                return zip(*out, strict=True) if out else ([], [], [], [])

            return apply

        found = found.union(map_slices(rows, make, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, in one pass for each block of items."""
    spark, at = docs.sparkSession, docs.columns.index("text")
    for block in _blocks(items):
        shared = spark.sparkContext.broadcast(ItemIndex.build([(n, r["text"]) for n, r in enumerate(block)]))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = shared.value.matches(batch.column(at).to_pylist(), min_containment)
                yield batch.filter(pa.array([not items for items in found], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
