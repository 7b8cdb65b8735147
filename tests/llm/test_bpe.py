from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from placelens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
with open(PATH, encoding="ascii") as f:
    RANKS = bpe.read_ranks(f)
REFERENCE = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER = bpe.Encoder(RANKS)


def check(text: str) -> None:
    ids = ENCODER.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == REFERENCE.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs", "Cn"]), st.sampled_from(" \n\t'sdt.aé1\x1c\x85\xa0​　")), max_size=60))
def test_ids_equal_the_common_encoder(text):
    check(text)


@pytest.mark.parametrize("text", ["", " ", "  a", "a  b ", "it's  'll 's\n\n x", "<|endoftext|>", "a" * 3000, "ab " * 500 + "ñ" * 700, "x\n y\n  z \n"])
def test_odd_texts(text):
    check(text)


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    encoder = bpe.Encoder(RANKS)
    text = "some words that some encoder forgets between some words"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == REFERENCE.encode_ordinary(text)


def test_documents(spark):
    rows = [(1, "Hello world", 5), (1, "Hello world", 5), (2, None, None), (None, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = bpe.encode_documents(docs, bpe.load_ranks(spark, PATH)).collect()
    assert [(r["doc_id"], r["n_tokens"]) for r in found] == [(1, 2), (1, 2), (2, 0), (None, 0)]
    assert found[0]["decoded_sha256"] == hashlib.sha256(b"Hello world").hexdigest()
    assert bpe.encode_documents(docs.limit(0), RANKS, keep_ids=False).count() == 0


def test_ranks_from_a_location_of_spark(spark):
    assert bpe.load_ranks(spark, f"file://{PATH}") == RANKS
