from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placelens.llm import middle


def plain_example(doc_id: int, text: str) -> tuple:
    """The example of a text, cut as a plain string."""
    n = len(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, inner, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{inner}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{inner}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=60), st.integers(1, 9), st.data())
def test_any_part_of_a_framed_text(text, frame_units, data):
    start = data.draw(st.integers(0, len(text)))
    end = data.draw(st.integers(start, len(text)))
    packed = middle.FramedText.pack(text, frame_units)
    assert b"".join(middle.read_frames(packed.part(start, end))).decode() == text[start:end]


def test_uncut_frames_are_not_opened(monkeypatch):
    packed = middle.FramedText.pack("abcdefghij" * 10, 10)
    opened = []
    real = middle.zstandard.ZstdDecompressor

    class Counted:
        def decompress(self, frame):
            opened.append(frame)
            return real().decompress(frame)

    monkeypatch.setattr(middle.zstandard, "ZstdDecompressor", Counted)
    packed.part(13, 88)
    assert len(opened) == 2


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_half_marks_beside_the_cuts_are_restored(form):
    for text in ("<", "P><", "S><M", "<P<S<M"):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                output = b"".join(middle.read_frames(middle.rearrange(middle.FramedText.pack(text, 2), form, a, b)))
                assert middle.restore(output, form).decode() == text


def test_examples_equal_plain_cuts(spark):
    # Made-up texts: empty, with marks, other scripts, longer than many frames, repeated rows.
    texts = [(n, f"wörd {n} 😀 " * (n % 7)) for n in range(200)]
    texts += [(900, None), (901, "a <M> b"), (902, "😀é" * 100_000), (903, "x" * 8192), (1, texts[1][1]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, form string, n int")
    examples = middle.fill_in_middle(middle.store_texts(docs))
    expected = [plain_example(i, t or "") for i, t in texts]
    got = [tuple(r)[:5] + (b"".join(middle.read_frames(r["output"])).decode(),) for r in examples.collect()]
    assert Counter(got) == Counter(expected)
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}
    digests = {tuple(r) for r in middle.example_digests(examples).collect()}
    assert digests == {(*r[:5], sha(r[5]), sha(t or "")) for r, (_, t) in zip(expected, texts, strict=True)}


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert middle.example_digests(middle.fill_in_middle(middle.store_texts(docs))).collect() == []
