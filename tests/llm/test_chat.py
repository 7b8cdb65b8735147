from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from placelens.llm import chat

#: Made-up texts full of the template's own marks.
MARKS = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "/", "s>", "INST]", "\n", "n", " ", "é"]), max_size=12).map("".join)
TEXTS = st.one_of(MARKS, st.text(st.characters(exclude_categories=["Cs"]), max_size=20))


@settings(max_examples=800, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXTS), TEXTS), max_size=4))
def test_formatted_turns_read_back_as_their_source(turns):
    written = [chat.format_turn(role, text) for role, text in turns]
    assert chat.parse_turns("".join(w for w, _, _ in written)) == turns
    for (role, text), (formatted, start, end) in zip(turns, written, strict=True):
        assert chat.unescape(formatted[start:end]) == (text if role == "assistant" else "")


def test_only_conflicting_texts_are_escaped():
    assert chat.format_turn("user", "a <b> \\ [c]")[0] == "<s>[INST] user\na <b> \\ [c]</s>\n"
    assert chat.format_turn("user", "</s>")[0] == "<s>[INST] user\n<\\/s></s>\n"
    assert chat.parse_turns("<s>[INST] user\nno end") is None


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "hi </s>", 0), (1, 0, "user", "hello", 0), (2, 0, "user", None, 0), (2, None, None, "x", 0),
        (3, 5, "assistant", "twice", 0), (3, 5, "assistant", "twice", 0), (None, 0, "user", "q", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns int")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    texts = {1: "user\nhello\nassistant\nhi </s>\n", 2: "\nx\nuser\n\n", 3: "assistant\ntwice\n" * 2, None: "user\nq\n"}
    assert {k: r["turns_sha256"] for k, r in found.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
    assert {k: r["loss_chars"] for k, r in found.items()} == {1: 7, 2: 0, 3: 10, None: 0}
    assert found[1]["loss_sha256"] == hashlib.sha256(b"hi </s>").hexdigest()
    assert found[3]["n_turns"] == 2
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_long_conversations_cross_batches(spark):
    turns = spark.range(25_000).selectExpr("id % 2 as conv_id", "id as turn", "'assistant' as role", "cast(id as string) as text")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for conv_id in (0, 1):
        text = "".join(f"assistant\n{i}\n" for i in range(conv_id, 25_000, 2))
        assert found[conv_id]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_very_long_text(spark):
    text = "so on </s> and " * 200_000
    turns = spark.createDataFrame([(1, 0, "assistant", text)], "conv_id long, turn long, role string, text string")
    found = chat.conversation_digests(chat.format_conversations(turns)).first()
    assert (found["loss_chars"], found["loss_sha256"]) == (len(text), hashlib.sha256(text.encode()).hexdigest())
