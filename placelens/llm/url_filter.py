"""Exact URL filtering through a cascade of Bloom filters.

The first filter encodes the listed keys. Tested on every other key that the corpus can
ask for, it gives some false positives; the next filter encodes those, the one after it
the listed keys that the second wrongly holds, and so on until no error is left. A key of
the corpus is listed exactly when an odd number of filters hold it before the first that
misses it, so pages are judged without a join, and the filters' size follows the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import map_slices
from placelens.sources.tables import publish

#: Share of wrong keys that a filter may hold. The first one's share is at most that of the
#: listed keys among all keys, so later filters encode no more keys than the list has.
FALSE_POSITIVES = 0.01
_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host with A-Z lower-cased, the path without query and fragment.

    Both are empty for a null url or one without ``://``.
    """
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


@dataclass(frozen=True)
class KeyShape:
    """How many labels and path characters the listed rules have; only such keys can match."""

    labels: frozenset[int]
    path_chars: frozenset[int]

    def keys(self, host: str, path: str) -> list[str]:
        """The url's possible rules (host and its parents, followed by a path beginning).

        The longest comes first, of equally long ones that with the longer host.
        """
        labels = host.split(".")
        hosts = [".".join(labels[-n:]) for n in self.labels if n <= len(labels)]
        found = [(n + len(h), len(h), h + path[:n]) for h in hosts for n in self.path_chars if n <= len(path)]
        return [key for _, _, key in sorted(found, reverse=True)]


class BloomFilter:
    """A bit array with ``hashes`` positions for each key, salted by its level in the cascade."""

    def __init__(self, keys: int, level: int, false_positives: float = FALSE_POSITIVES) -> None:
        self.level = level
        self.hashes = math.ceil(-math.log2(false_positives))
        self.size = max(64, 64 * math.ceil(keys * self.hashes / math.log(2) / 64))
        self.words = np.zeros(self.size // 64, np.uint64)

    def positions(self, key: str) -> list[int]:
        first = xxhash.xxh64_intdigest(key, 2 * self.level)
        second = xxhash.xxh64_intdigest(key, 2 * self.level + 1) | 1
        return [(first + i * second) % (1 << 64) % self.size for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(int(self.words[p >> 6]) >> (p & 63) & 1 for p in self.positions(key))


class Cascade:
    """Bloom filters that together tell exactly which keys of a closed set are listed."""

    def __init__(self) -> None:
        self.filters: list[BloomFilter] = []

    def __contains__(self, key: str) -> bool:
        for level, one in enumerate(self.filters):
            if key not in one:
                return level % 2 == 1
        return len(self.filters) % 2 == 1


def _fill(one: BloomFilter, keys: DataFrame) -> None:
    """Set the filter's bits for every key; tasks hash the keys and Spark merges the words."""

    def apply(batch: pa.RecordBatch):
        at = np.array([one.positions(k) for k in batch.column(0).to_pylist()], np.int64).ravel()
        return at >> 6, at & 63

    bits = map_slices(keys.select("key"), lambda: apply, "word long, bit long")
    merged = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits"))
    for row in merged.toLocalIterator():
        one.words[row["word"]] = row["bits"] & (1 << 64) - 1


def _held_by(one: BloomFilter, keys: DataFrame) -> DataFrame:
    """The keys that the filter holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([k in one for k in batch.column(0).to_pylist()], pa.bool_()))

    return keys.select("key").mapInArrow(run, "key string")


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that holds every key of ``listed`` and none of ``others`` (columns key, disjoint)."""
    spark, cascade = listed.sparkSession, Cascade()
    encode, test = listed, others
    while (count := encode.count()) or not cascade.filters:
        rate = FALSE_POSITIVES if cascade.filters else min(FALSE_POSITIVES, (count + 1) / (test.count() + 1))
        one = BloomFilter(count, len(cascade.filters), rate)
        _fill(one, encode)
        cascade.filters.append(one)
        encode, test = publish(_held_by(one, test), spark, "url_filter_errors"), encode
    return cascade


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every page's url: page_id, host, path, rule and verdict (allow or block).

    ``rules`` has host, path and verdict; a rule fits its host and all subdomains when the
    url's path starts with the rule's path. The longest fitting rule decides and is
    returned as host and path together; a url without one is allowed. Null urls and those
    without ``://`` have an empty host and path and no rule. Every row is answered,
    repeated ones too; extra columns are ignored. Of contradicting rules for the same host
    and path, block wins.
    """
    spark = pages.sparkSession
    known = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"))
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    shape = KeyShape(frozenset(shapes[0]), frozenset(shapes[1]))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), "url")

    def possible(batch: pa.RecordBatch):
        return [sorted({key for url in batch.column(1).to_pylist() for key in shape.keys(*split_url(url))})]

    universe = map_slices(urls, lambda: possible, "key string").distinct()
    universe = publish(universe.join(known, "key", "left"), spark, "url_keys")
    listed = build_cascade(universe.where("verdict is not null"), universe.where("verdict is null"))
    blocked = build_cascade(universe.where("verdict = 'block'"), universe.where("verdict != 'block'"))
    shared = spark.sparkContext.broadcast((listed, blocked))

    def judge(batch: pa.RecordBatch):
        in_list, in_blocked = shared.value
        parts = [split_url(url) for url in batch.column(1).to_pylist()]
        rule = [next((k for k in shape.keys(*p) if k in in_list), None) for p in parts]
        verdict = ["block" if k is not None and k in in_blocked else "allow" for k in rule]
        return batch.column(0), [p[0] for p in parts], [p[1] for p in parts], rule, verdict

    return map_slices(urls, lambda: judge, "page_id long, host string, path string, rule string, verdict string")
