from __future__ import annotations

import os
import random

import pytest

from placelens.llm import toxicity as t
from placelens.llm.arrow import held_out

#: Made-up insults of an invented language; "grob" takes endings.
INSULTS = ["blarg", "snorf", "grob"]


def made_up(seed: int, n: int):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "su", "ra", "vo", "pel"]
    docs, labels = [], []
    for doc_id in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        toxic = doc_id % 4 == 0
        if toxic:
            for at in range(0, len(words), 15):
                insult = rng.choice(INSULTS)
                words[at] = insult + "".join(rng.choices(syllables, k=2)) if insult == "grob" else insult
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(toxic)))
    return docs, labels


@pytest.fixture(scope="module")
def lexicon(spark):
    docs, labels = made_up(1, 400)
    return t.learn_lexicon(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        exceptions=("blarg festival",),
    )


def test_unseen_documents_are_told_apart(spark, lexicon):
    docs, labels = made_up(2, 300)
    found = t.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), lexicon).collect()
    truth = dict(labels)
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in found) / len(found) > 0.98


def test_folding_exceptions_and_odd_rows(spark, lexicon):
    rows = [(1, None, 5.0), (2, "", 5.0), (3, "BL4RG!", 5.0), (4, "blаrg", 5.0), (5, "Blarg festival", 5.0), (6, "kalo", 5.0), (6, "kalo", 5.0), (None, "sn0rf", 5.0), (7, "!?", 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = [(r["doc_id"], r["predicted"]) for r in t.score_toxicity(docs, lexicon).collect()]
    assert found == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 0), (6, 0), (6, 0), (None, 1), (7, 0)]
    assert t.score_toxicity(docs.limit(0), lexicon).count() == 0


def test_signs_that_stand_for_two_letters():
    density = t.Lexicon({" clown ": 1.0, " loser": 1.0, " idiot ": 1.0}).matcher()
    for word in ("clown", "c1own", "C!own", "1oser", "losers", "id!ot", "1d10t", "idiot!", "!idiot"):
        assert density(f"a {word} b") == 1 / 3, word
    assert density("you!idiot") == 1 / 2
    assert density("circus c1own") == density("wow!great") == 0
    assert " idiot " in t.features("what an id!ot")


def test_numbers_are_not_words():
    assert t.fold("455 b4d 10.5 @ss").split() == ["№", "bad", "№", "№", "ass"]
    density = t.Lexicon({" ass ": 1.0}).matcher()
    assert density("room 455") == 0
    assert density("you 4ss") == 1 / 2


def test_beginnings_need_several_words():
    listed = {" path": (30, 4.0), " pathetic": (30, 4.0), " pathetic ": (30, 4.0)}
    listed |= {" moro": (50, 4.0), " moron": (50, 4.0), " moron ": (40, 4.0), " morons ": (20, 4.0), " idiot ": (9, 4.0)}
    assert set(t.choose_entries(listed)) == {" pathetic ", " moron", " idiot "}


def test_density_equals_counting_entries_one_by_one():
    rng = random.Random(4)
    weights = {" ab ": 1.0, " abc": 2.0, " ba": 0.5, " cab ": 4.0}
    density = t.Lexicon(weights, ("ab ba", "cab c")).matcher()
    for _ in range(300):
        words = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 12))]
        text = f" {' '.join(words)} "

        def count(part, text=text):
            return sum(text.startswith(part, at) for at in range(len(text)))

        total = sum(w * count(entry) for entry, w in weights.items())
        excepted = count(" ab ba ") * (1.0 + 0.5) + count(" cab c ") * 4.0
        assert density(text) == pytest.approx(max(0.0, total - excepted) / len(words))


def test_everyday_sentences_are_not_toxic(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    learned = t.learn_lexicon(docs, labels.where(~held_out()))
    sentences = [
        "The path through the valley is worth the walk.",
        "Das Wort steht am Anfang, und das Wort ist gut.",
        "Tras la cena volvimos a casa.",
        "A holiday in Morocco",
        "Room 455 is on the left.",
        "so it goes on and on " * 100_000,
    ]
    rows = spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")
    assert {r["doc_id"]: r["predicted"] for r in t.score_toxicity(rows, learned).collect()} == dict.fromkeys(range(6), 0)
    truth = {r["doc_id"]: r["toxic"] for r in labels.where(held_out()).where("toxic is not null").collect()}
    found = [r for r in t.score_toxicity(docs.where(held_out()), learned).collect() if r["doc_id"] in truth]
    caught = [r["predicted"] for r in found if truth[r["doc_id"]]]
    alarms = [r["predicted"] for r in found if not truth[r["doc_id"]]]
    print(len(learned.weights), sorted(learned.weights), sum(caught), len(caught), sum(alarms), len(alarms))
    assert sum(caught) >= 0.9 * len(caught)
    assert sum(alarms) <= 0.01 * len(alarms)


def test_without_toxic_examples_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    lexicon = t.learn_lexicon(docs, labels)
    assert [r["score"] for r in t.score_toxicity(docs, lexicon).collect()] == [0.0, 0.0]


def test_threshold_has_the_fewest_errors():
    assert 2 < t._best_threshold([(0.0, 0), (1.0, 0), (2.0, 0), (3.0, 1), (9.0, 1)]) < 3
    assert 0 < t._best_threshold([(0.0, 0), (3.0, 1)]) < 3
    assert t._best_threshold([(0.0, 0), (3.0, 0)]) > 3
