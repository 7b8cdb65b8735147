"""Language of documents by a linear-chain conditional random field over their words.

Each word has affix, letter n-gram and lexicon features; their weights and the weights of
moving from one word's language to the next are learned together. The forward-backward
algorithm gives every word's language probabilities in its context, so a text that
switches between languages is labelled word by word; a document's language is the one
with the largest share of its letters.

The shares say only which known language fits best. Whether any fits at all is told by the
letter trigrams: how common those of a text's words are in the languages they are labelled
with, compared with held-back documents of these languages.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.llm.arrow import kept_in_worker, map_slices, slices

#: Documents of each language that the model is fitted on, and the longest of them in characters.
SAMPLE_DOCS = 80
SAMPLE_CHARS = 8_000
MAX_LANGUAGES = 200
MIN_COUNT = 3
STEPS = 40
REMEMBERED = 6_000_000  # letters of the words whose weights a worker keeps
SLICE_ROWS = 200  # documents labelled side by side
UNKNOWN = "und"
#: How many standard deviations a text may be less familiar than documents of its language.
#: A short text with one quoted sentence of another style reaches 7.
MAX_STRANGENESS = 8.0
#: Letters with their marks; number signs such as ½ are no letters.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Keys, hashes and names with digits, whose letters belong to no language.
CODE = re.compile(r"\w*\d\w*")


def word_features(word: str) -> list[str]:
    """The word itself, its beginnings and endings of 1 to 3 letters, and its letter trigrams."""
    marked = f"<{word}>"
    found = [f"={word}", *(f"^{word[:n]}" for n in (1, 2, 3)), *(f"{word[-n:]}$" for n in (1, 2, 3))]
    return found + [marked[i : i + 3] for i in range(len(marked) - 2)]


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def forward_backward(emissions: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward vectors of many chains laid end to end.

    ``emissions`` (words, labels) and ``moves`` (labels, labels) are positive weights;
    ``starts`` marks each chain's first word. The row of words is cut into blocks that are
    stepped through side by side: first each block's product of transfer matrices, then the
    vectors between blocks, then the vectors inside them. The result is exact.
    """
    n, labels = emissions.shape
    steps = max(1, int(np.sqrt(n)))
    blocks = -(-n // steps)
    weights = np.ones((blocks * steps, labels))
    weights[:n] = emissions
    first = np.ones(blocks * steps, bool)
    first[:n] = starts
    weights, first = weights.reshape(blocks, steps, labels), first.reshape(blocks, steps)
    transfer = np.where(first[:, :, None, None], 1.0, moves) * weights[:, :, None, :]
    product = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for t in range(steps):
        product = product @ transfer[:, t]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        enter[b] = _scaled(enter[b - 1] @ product[b - 1])
        leave[-b - 1] = _scaled(product[-b] @ leave[-b])
    forward, backward = np.empty((blocks, steps, labels)), np.empty((blocks, steps, labels))
    ahead, behind = enter, leave
    for t in range(steps):
        ahead = forward[:, t] = _scaled((ahead[:, None, :] @ transfer[:, t])[:, 0])
        backward[:, -t - 1] = behind
        behind = _scaled((transfer[:, -t - 1] @ behind[:, :, None])[:, :, 0])
    return forward.reshape(-1, labels)[:n], backward.reshape(-1, labels)[:n]


@dataclass
class LanguageModel:
    """Languages, feature weights (features, languages) and log weights of moves between languages."""

    languages: list[str]
    features: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    #: Log frequency of letter trigrams (features, languages), 0 for all other features.
    trigrams: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    #: Mean and spread of the familiarity of each language's words, and its spread between documents.
    usual: np.ndarray = field(default_factory=lambda: np.zeros(0))
    word_spread: np.ndarray = field(default_factory=lambda: np.ones(0))
    text_spread: float = 0.0

    def feature_rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word number, feature number) of every known feature of the words."""
        found = [(n, f) for n, w in enumerate(words) for x in word_features(w) if (f := self.features.get(x)) is not None]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]

    def word_scores(self, words: list[str], judge: bool) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores of the words in each language, and with ``judge`` their strangeness there."""
        at, known = self.feature_rows(words)
        scores = _summed(self.weights, at, known, len(words))
        if not judge:
            return scores, np.zeros_like(scores)
        return scores, (self.usual - _familiarity(self.trigrams, at, known, words)) / self.word_spread


def _summed(values: np.ndarray, at: np.ndarray, known: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` words and each language the sum of its features' values."""
    return np.stack([np.bincount(at, values[known, k], n) for k in range(values.shape[1])], axis=1)


def _familiarity(trigrams: np.ndarray, at: np.ndarray, known: np.ndarray, words: list[str]) -> np.ndarray:
    """Mean log frequency of each word's letter trigrams in each language."""
    return _summed(trigrams, at, known, len(words)) / np.array([len(w) for w in words])[:, None]


def _emissions(scores: np.ndarray) -> np.ndarray:
    """Positive weights of words from their scores; the best label of each gets 1."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def _learn_familiarity(model: LanguageModel, distinct: list[str], seen: np.ndarray, truth: np.ndarray, text_of: np.ndarray) -> None:
    """Sets the model's trigram frequencies, and what is usual for texts that they weren't counted in.

    ``seen``, ``truth`` and ``text_of`` give each word's number in ``distinct``, language and text.
    """
    at, rows = model.feature_rows(distinct)
    k = len(model.languages)
    is_trigram = np.array([len(f) == 3 and f[0] not in "=^" and f[-1] != "$" for f in model.features], bool)

    def frequencies(used: np.ndarray) -> np.ndarray:
        found = np.zeros((len(is_trigram), k))
        for j in range(k):
            times = np.bincount(seen[used & (truth == j)], minlength=len(distinct))
            counts = np.bincount(rows, times[at], len(is_trigram)) * is_trigram
            found[:, j] = np.log1p(1e5 * counts / max(counts.sum(), 1))
        return found

    model.trigrams = frequencies(np.ones(len(seen), bool))
    _, once = np.unique(text_of * len(distinct) + seen, return_index=True)
    familiar = np.zeros(len(once))
    for half in (0, 1):
        held_back = text_of[once] % 2 == half
        of_word = _familiarity(frequencies(text_of % 2 != half), at, rows, distinct)
        familiar[held_back] = of_word[seen[once], truth[once]][held_back]
    sizes = np.maximum(np.bincount(truth[once], minlength=k), 1)
    model.usual = np.bincount(truth[once], familiar, k) / sizes
    strange = model.usual[truth[once]] - familiar
    model.word_spread = np.sqrt(np.bincount(truth[once], strange**2, k) / sizes) + 1e-3
    words_in = np.bincount(text_of[once])
    means = np.bincount(text_of[once], strange / model.word_spread[truth[once]]) / words_in
    model.text_spread = float(np.sqrt(max(0.0, np.mean(means**2 - 1 / words_in))))


def fit(texts: list[tuple[str, str]], steps: int = STEPS) -> LanguageModel:
    """A model from (text, language) pairs, by gradient ascent on the conditional likelihood.

    The texts follow each other in one chain, so that moves between languages occur in it.
    """
    chains = [(WORD.findall(text.lower()), language) for text, language in texts]
    chains = [c for c in chains if c[0]]
    languages = sorted({language for _, language in chains})
    if not languages:
        return LanguageModel(languages)
    words = [w for c in chains for w in c[0]]
    truth = np.repeat([languages.index(x) for _, x in chains], [len(w) for w, _ in chains])
    distinct = Counter(words)
    index = {w: n for n, w in enumerate(distinct)}
    seen = np.array([index[w] for w in words])
    counts = Counter(f for w in distinct for f in word_features(w))
    for word, n in distinct.items():  # the lexicon holds frequent words, however few forms they have
        counts[f"={word}"] = n
    known = {f: n for n, f in enumerate(f for f, c in counts.items() if c >= MIN_COUNT)}
    k = len(languages)
    model = LanguageModel(languages, known, np.zeros((len(known), k)), np.zeros((k, k)))
    text_of = np.repeat(np.arange(len(chains)), [len(w) for w, _ in chains])
    _learn_familiarity(model, list(distinct), seen, truth, text_of)
    if k == 1:
        return model
    at, rows = model.feature_rows(list(distinct))
    starts = np.arange(len(words)) == 0
    right = np.zeros((len(words), k))
    right[np.arange(len(words)), truth] = 1
    real_moves = np.bincount(truth[:-1] * k + truth[1:], minlength=k * k).reshape(k, k)
    squares = [np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)]
    for _ in range(steps):
        scores = np.stack([np.bincount(at, model.weights[rows, j], len(distinct)) for j in range(k)], axis=1)
        emissions, moves = _emissions(scores)[seen], np.exp(model.moves)
        forward, backward = forward_backward(emissions, moves, starts)
        error = right - _scaled(forward * backward)
        of_word = np.stack([np.bincount(seen, error[:, j], len(distinct)) for j in range(k)], axis=1)
        up = np.stack([np.bincount(rows, of_word[at, j], len(known)) for j in range(k)], axis=1)
        pairs = forward[:-1, :, None] * moves * (emissions[1:] * backward[1:])[:, None, :]
        across = real_moves - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        for value, gradient, square in zip((model.weights, model.moves), (up - 0.1 * model.weights, across - 0.1 * model.moves), squares, strict=True):
            square += gradient**2
            value += 0.5 * gradient / np.sqrt(square)
    return model


class Labeller:
    """Applies a model to whole texts; remembers the weights of words it has met.

    With ``judge`` it also tells how strange texts are to all languages of the model.
    """

    def __init__(self, model: LanguageModel, judge: bool = False) -> None:
        self.model, self.judge = model, judge
        self.moves = np.exp(model.moves)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.letters = 0
        self.emissions = self.strangeness = np.zeros((0, len(self.model.languages)))

    def _numbers_of(self, words: list[str]) -> np.ndarray:
        """The words' rows in the tables of emissions and strangeness."""
        if self.letters > REMEMBERED:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self.numbers]
        if new:
            scores, strangeness = self.model.word_scores(new, self.judge)
            self.emissions = np.concatenate([self.emissions, _emissions(scores)])
            self.strangeness = np.concatenate([self.strangeness, strangeness])
            self.letters += sum(map(len, new))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """For each text the share of its letters in each language; zeros without letters."""
        return self.label(texts)[0]

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The shares of each text, and how strange its words are in standard deviations (0 without ``judge``)."""
        chains = [WORD.findall((t or "").lower()) for t in texts]
        sizes = np.array([len(c) for c in chains])
        words = [w for c in chains for w in c]
        k = len(self.model.languages)
        if not words or not k:
            return np.zeros((len(texts), k)), np.zeros(len(texts))
        text_of = np.repeat(np.arange(len(texts)), sizes)
        letters = np.fromiter(map(len, words), np.float64, len(words))
        numbers = self._numbers_of(words)
        if k == 1:
            each = np.ones((len(words), 1))
        else:
            starts = np.r_[True, text_of[1:] != text_of[:-1]]
            forward, backward = forward_backward(self.emissions[numbers], self.moves, starts)
            each = _scaled(forward * backward)
        sums = np.stack([np.bincount(text_of, each[:, j] * letters, len(texts)) for j in range(k)], axis=1)
        shares = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-300)
        return shares, self._strangeness_of(text_of, numbers, each, len(texts)) if self.judge else np.zeros(len(texts))

    def _strangeness_of(self, text_of: np.ndarray, numbers: np.ndarray, each: np.ndarray, n: int) -> np.ndarray:
        """How much less familiar each text is than documents of its languages; a repeated word counts once."""
        _, once = np.unique(text_of * len(self.numbers) + numbers, return_index=True)
        strangeness = (each[once] * self.strangeness[numbers[once]]).sum(axis=1)
        words = np.maximum(np.bincount(text_of[once], minlength=n), 1)
        return np.bincount(text_of[once], strangeness, n) / words / np.sqrt(self.model.text_spread**2 + 1 / words)

    def known(self, texts: list[str | None], min_share: float) -> tuple[np.ndarray, list[str]]:
        """Whether each text is in languages of the model, and its best one; texts that seem strange are read again without codes."""
        shares, strangeness = self.label(texts)
        names = best_language(shares, self.model.languages)[0]
        found = (shares.max(axis=1, initial=0) >= min_share) & (shares.sum(axis=1) > 0)
        again = np.flatnonzero(found & (strangeness > MAX_STRANGENESS))
        if len(again):
            shares, strangeness = self.label([CODE.sub(" ", texts[i]) for i in again])
            found[again] = (shares.sum(axis=1) > 0) & (strangeness <= MAX_STRANGENESS)
        return found, names


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from documents with text and lang; rows with a null in either are ignored.

    Up to ``SAMPLE_DOCS`` documents of each language with at most ``SAMPLE_CHARS``
    characters are used, chosen by the hash of their text, for the ``MAX_LANGUAGES``
    languages with the most texts.
    """
    key = F.xxhash64("text")
    usable = labelled.select("text", "lang", key.alias("key")).where((F.length("text") <= SAMPLE_CHARS) & F.col("lang").isNotNull())
    # Only hashes below a language's share are ranked, so that its rows never meet in one task.
    counts = usable.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).orderBy(F.desc("texts"), "lang")
    shares = [(r["lang"], min(1.0, 4 * SAMPLE_DOCS / r["texts"])) for r in counts.limit(MAX_LANGUAGES).collect()]
    bounds = [(language, int(2**64 * share) - 2**63 - 1) for language, share in shares]
    below = labelled.sparkSession.createDataFrame(bounds, "lang string, highest long")
    few = usable.join(F.broadcast(below), "lang").where("key <= highest").dropDuplicates(["lang", "key"])
    order = Window.partitionBy("lang").orderBy("key")
    rows = few.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS).select("text", "lang", "key").collect()
    return fit([(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["key"], r["lang"]))])


def _shared_labeller(docs: DataFrame, model: LanguageModel, judge: bool = False) -> tuple[Callable[[], Labeller], str]:
    """Sends the model to the workers; the function returned builds a worker's labeller once, of the version returned."""
    shared, version = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    return lambda: kept_in_worker(version, lambda: Labeller(shared.value, judge)), version


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each document: doc_id, lang_pred and score (that language's share of the letters).

    A null text, or one without letters, is ``und`` with score 0. Repeated rows are
    answered alike; extra columns are ignored.
    """
    labeller_of, version = _shared_labeller(docs, model)

    def make():
        labeller = labeller_of()

        def apply(batch: pa.RecordBatch):
            shares = labeller.shares(batch.column(1).to_pylist())
            names, scores = best_language(shares, labeller.model.languages)
            return batch.column(0), names, scores

        return apply

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_slices(rows, make, "doc_id long, lang_pred string, score double", SLICE_ROWS, version)


def best_language(shares: np.ndarray, languages: list[str]) -> tuple[list[str], np.ndarray]:
    if not languages:
        return [UNKNOWN] * len(shares), np.zeros(len(shares))
    scores = shares.max(axis=1)
    return [languages[i] if s > 0 else UNKNOWN for i, s in zip(shares.argmax(axis=1), scores, strict=True)], np.minimum(scores, 1.0)


def keep_identified(docs: DataFrame, model: LanguageModel, min_share: float = 0.3) -> DataFrame:
    """``docs`` without documents of no known language.

    These have no letters, no language with ``min_share`` of them, or words that are strange
    to every language of the model: other languages and random letters. Texts of a few words
    are kept when in doubt. The default share keeps texts that switch between two or three languages.
    A string column ``lang``, where there is one, gets the language found where it is null.
    """
    labeller_of, _ = _shared_labeller(docs, model, judge=True)
    at = docs.columns.index("text")
    named = docs.columns.index("lang") if ("lang", "string") in docs.dtypes else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = labeller_of()
        for part in slices(batches, SLICE_ROWS):
            known, names = labeller.known(part.column(at).to_pylist(), min_share)
            if named is not None:
                part = part.set_column(named, part.schema.field(named), pc.coalesce(part.column(named), pa.array(names, part.column(named).type)))
            yield part.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
