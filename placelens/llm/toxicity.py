"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits or
signs that stand for letters become plain letters, punctuation becomes a space. As 1 and !
stand for both i and l, all four become i. Numbers without a letter stay as they are. The
lexicon holds whole words, and beginnings that several toxic words share, with weights
learned from labelled documents. A document's density is the weight it matches, less what exception phrases
cover, divided by its number of words.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import arrow_schema, map_slices, slices
from placelens.sources.tables import publish

#: Labelled documents that a lexicon is learned from, and the longest of them in characters.
SAMPLE_DOCS = 12_000
SAMPLE_CHARS = 20_000
MIN_TOXIC_DOCS = 5
#: How many times likelier an entry must be in a toxic document than in a clean one.
MIN_RATIO = 20
PREFIXES = range(4, 9)
COUNTED = 300_000  # features that a task counts before it passes them on

#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "pond scum", "soap scum", "clown fish", "circus clown", "pathetic fallacy")

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝαεικνορτυχ", "aeopcyxijsdhqwaeikvoptux", strict=True))
SUBSTITUTES = dict(zip("01345789@$l", "oieastbgasi", strict=True))
#: A number on its own; put in marks that no entry has, so that its digits don't become letters.
NUMBER = re.compile(r"(?<![\w@$])\d+(?![\w@$])")
_SPACES = {c: " " for c in string.punctuation + string.whitespace if c not in SUBSTITUTES}
FOLD = str.maketrans({**_SPACES, **LOOKALIKES, **SUBSTITUTES})
#: An exclamation mark inside a word is a letter or, where a space was left out, ends a sentence.
INNER_MARK = re.compile(r"(?<=[\w@$])!(?=[\w@$])")
MARKED_WORD = re.compile(r"(?<![\w@$])[\w@$]+(?:![\w@$]+)+")


def fold(text: str | None) -> str:
    """The folded text with a space before and after each word."""
    return f" {NUMBER.sub('№', (text or '').lower()).translate(FOLD)} "


def features(text: str | None) -> set[str]:
    """Candidate lexicon entries: each word (with the spaces around it) and its beginnings."""
    words = set(fold(text).split())
    words.update(*(fold(INNER_MARK.sub("i", w)).split() for w in MARKED_WORD.findall(text or "")))
    found = {f" {w} " for w in words if len(w) > 2}
    found.update(f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n)
    return found


@dataclass
class Lexicon:
    """Entries with weights, exception phrases and the density at which the score is 0.5."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    threshold: float = 1.0

    def matcher(self):
        """A function from a text to its density."""
        automaton = ahocorasick.Automaton()
        weights = {entry.lower().translate(FOLD): weight for entry, weight in self.weights.items()}
        for entry, weight in weights.items():
            automaton.add_word(entry, weight)
        for phrase in self.exceptions:
            phrase = fold(phrase)
            automaton.add_word(phrase, -sum(w for e, w in weights.items() if e in phrase))
        automaton.make_automaton()

        def matched(folded: str) -> float:
            return sum(weight for _, weight in automaton.iter(folded))

        def read_mark(word: re.Match) -> str:
            """The word with its marks as letters if more is matched so."""
            joined = INNER_MARK.sub("i", word[0])
            return joined if matched(fold(joined)) > matched(fold(word[0])) else word[0]

        def density(text: str | None) -> float:
            if not len(automaton):
                return 0.0
            folded = fold(MARKED_WORD.sub(read_mark, text) if text and "!" in text else text)
            if not (words := len(folded.split())):
                return 0.0
            return max(0.0, matched(folded)) / words

        return density


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, toxic documents, clean documents) for a task's documents of (text, toxic)."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    schema = arrow_schema("feature string, toxic long, clean long")

    def flush() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        out = pa.record_batch([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (counts[1], counts[0]))], schema=schema)
        counts[0].clear()
        counts[1].clear()
        return out

    for part in slices(batches, 100):
        for text, toxic in zip(*(c.to_pylist() for c in part.columns), strict=True):
            counts[toxic].update(features(text))
        if len(counts[0]) + len(counts[1]) > COUNTED:
            yield flush()
    yield flush()


def _best_threshold(scored: Iterable[tuple[float, int]]) -> float:
    """The density that separates clean from toxic documents with the fewest errors."""
    ordered = sorted(scored)
    errors = sum(1 - toxic for density, toxic in ordered if density > 0)
    best, threshold = errors, None
    positive = [x for x in ordered if x[0] > 0]
    for n, (density, toxic) in enumerate(positive):
        errors += 1 if toxic else -1
        above = positive[n + 1][0] if n + 1 < len(positive) else 2 * density
        if above > density and errors < best:
            best, threshold = errors, math.sqrt(density * above)
    return threshold if threshold is not None else (positive[0][0] / 2 if positive else 1.0)


def choose_entries(listed: dict[str, tuple[int, float]]) -> dict[str, float]:
    """The weights of the entries to keep, out of features with (toxic documents, weight).

    A beginning is kept only if several listed words share it and no longer feature is in as
    many toxic documents; otherwise everyday words with the same first letters would count.
    """
    ordered, weights = sorted(listed), {}
    for n, entry in enumerate(ordered):  # a beginning comes before all that it begins
        if any(entry[:size] in weights for size in range(5, len(entry))):
            continue  # a kept beginning already counts the word
        if not entry.endswith(" "):
            longer = list(itertools.takewhile(lambda x, entry=entry: x.startswith(entry), ordered[n + 1 :]))
            if sum(x.endswith(" ") for x in longer) < 2 or max(listed[x][0] for x in longer) >= listed[entry][0]:
                continue
        weights[entry] = listed[entry][1]
    return weights


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1, others are ignored).

    At most ``SAMPLE_DOCS`` labels are used, chosen by the hash of their doc_id, and of
    their documents those of up to ``SAMPLE_CHARS`` characters. Without toxic examples the
    lexicon is empty and every score is 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") <= SAMPLE_CHARS)
    # Copies count once: a few documents that are copied often would fill the lexicon with their own words.
    sample = publish(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct(), docs.sparkSession, "toxicity_sample")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = totals.get(1, 0), totals.get(0, 0)
    counts = sample.mapInArrow(_count_features, "feature string, toxic long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = ((F.col("toxic") + 0.5) / (toxic_docs + 1)) / ((F.col("clean") + 0.5) / (clean_docs + 1))
    listed = counts.select("feature", "toxic", F.log(ratio).alias("weight")).where((F.col("toxic") >= MIN_TOXIC_DOCS) & (F.col("weight") >= math.log(MIN_RATIO)))
    lexicon = Lexicon(choose_entries({r["feature"]: (r["toxic"], r["weight"]) for r in listed.collect()}), exceptions)
    scored = score_density(sample, lexicon, "toxic").collect()
    lexicon.threshold = _best_threshold((r["density"], r["toxic"]) for r in scored)
    return lexicon


def score_density(docs: DataFrame, lexicon: Lexicon, key: str) -> DataFrame:
    """(key, density) of each row; ``key`` is an integer column that is passed through."""

    def make():
        density = lexicon.matcher()
        return lambda batch: (batch.column(0), [density(t) for t in batch.column(1).to_pylist()])

    return map_slices(docs.select(F.col(key).cast("long").alias(key), "text"), make, f"{key} long, density double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row for each document: doc_id, score (0 to 1), predicted (1 from 0.5) and density.

    Null and empty texts, and texts without a listed word, score 0. Repeated rows are
    scored alike; extra columns are ignored.
    """
    found = score_density(docs, lexicon, "doc_id")
    score = F.col("density") / (F.col("density") + F.lit(lexicon.threshold))
    return found.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "density")
