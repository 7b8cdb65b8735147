"""Chat formatting that is read back and compared with its source.

One turn is written as ``<s>[INST] role`` newline, the text, ``</s>`` newline; assistant
turns open with ``<s>[/INST] role`` instead. A deterministic parser reads the output
again. When what it recovers differs from the source, control strings inside the text
are escaped: a backslash goes behind their opening bracket (``<\\s>``), and strings that
already have backslashes there get one more, so unescaping gives back the exact text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import arrow_schema, map_slices

ANSWERING_ROLE = "assistant"
#: Control strings as a tokenizer reads them; then those with any number of escapes, and with at least one.
CONTROL_PLAIN = re.compile(r"</?s>|\[/?INST\]")
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>\[(/?)INST\] ([^\n]*)\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as written, and where its text begins and ends if a model learns from it (else 0, 0)."""
    head = f"<s>[{'/' * (role == ANSWERING_ROLE)}INST] {_escape_role(role)}\n"
    written = f"{head}{text}</s>\n"
    return (written, len(head), len(head) + len(text)) if role == ANSWERING_ROLE else (written, 0, 0)


def parse_turns(written: str) -> list[tuple[str, str]] | None:
    """(role, text) of each turn in a formatted conversation; None if it breaks the grammar."""
    turns, at = [], 0
    while at < len(written):
        turn = TURN.match(written, at)
        if not turn or CONTROL_PLAIN.search(turn[3]):
            return None
        turns.append((_unescape_role(turn[2]), unescape(turn[3])))
        at = turn.end()
    return turns


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """``render_turn`` with the text escaped if the plain rendering doesn't read back as the source."""
    role, text = role or "", text or ""
    plain = render_turn(role, text)
    if parse_turns(plain[0]) == [(role, text)]:
        return plain
    escaped = render_turn(role, escape(text))
    if parse_turns(escaped[0]) != [(role, text)]:
        raise ValueError("a formatted turn doesn't read back as its source")
    return escaped


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each turn: conv_id, turn, position keys role and text, formatted, loss_start, loss_end.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as empty. A
    conversation is the ``formatted`` strings of its rows in the order of turn (nulls
    first), role and text; it is never gathered in one string, so its length has no
    bound. loss_start and loss_end mark the assistant's text inside ``formatted``.
    """

    def apply(batch: pa.RecordBatch):
        conv_ids, numbers, roles, texts = batch.columns
        written = [format_turn(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]
        formatted, starts, ends = zip(*written, strict=True)
        return conv_ids, numbers, formatted, starts, ends

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return map_slices(rows, lambda: apply, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Conversation:
    """Running digests over the formatted turns of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in parse_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars
    and loss_sha256 (the text under the loss mask), formatted_chars. Rows are sorted and
    read as a stream, so one conversation may hold any share of all rows without being held
    in memory; turns with equal numbers follow in the order of their formatted text.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        now: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Conversation(conv_id)
                now.add(*turn)
            if done:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), out, strict=True)], schema=out)
        if now:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(now.row(), out, strict=True)], schema=out)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)
