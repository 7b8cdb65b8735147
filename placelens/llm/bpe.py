"""Byte-level BPE encoding and decoding with a segment tree over byte positions."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.arrow import kept_in_worker, map_slices

#: Cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between visible characters: no piece crosses it, so each side is encoded alone.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: Encoded words, and pieces of words, that a worker remembers; it starts afresh beyond this number.
REMEMBERED = 700_000
NO_PAIR = 1 << 62


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank table at ``path``: a local file of the driver, or any location Spark can read.

    A vocabulary is small (about 50,000 tokens), so it is read whole.
    """
    if "://" in path:
        return read_ranks(r.value for r in spark.read.text(path).collect())
    with open(path, encoding="ascii") as f:
        return read_ranks(f)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece.

    Leaf i of the segment tree holds the rank of the token pair that starts at byte i,
    with i in the low bits, so the root names the leftmost pair of lowest rank. A merge
    changes three leaves: the pair itself, the pair to its left and the one consumed.
    """
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    bits = (n - 1).bit_length()
    leaves = 1 << bits
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        if (rank := ranks.get(piece[i : i + 2])) is not None:
            tree[leaves + i] = rank << bits | i
    for i in range(leaves - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    end = list(range(1, n + 1))  # end of the live token that starts at i
    before = list(range(-1, n))  # start of the live token before the one at i

    def put(i: int, value: int) -> None:
        i += leaves
        tree[i] = value
        while i > 1:
            a, b = tree[i], tree[i ^ 1]
            i >>= 1
            if a > b:
                a = b
            if tree[i] == a:  # nothing changes further up
                return
            tree[i] = a

    def pair(i: int) -> int:
        """What leaf i holds for the live token at i and the one after it."""
        if (middle := end[i]) < n and (rank := ranks.get(piece[i : end[middle]])) is not None:
            return rank << bits | i
        return NO_PAIR

    while (top := tree[1]) != NO_PAIR:
        i = top & (leaves - 1)
        gone = end[i]
        end[i] = end[gone]
        if end[i] < n:
            before[end[i]] = i
        put(gone, NO_PAIR)
        put(i, pair(i))
        if (left := before[i]) >= 0:
            put(left, pair(left))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class Encoder:
    """Encodes and decodes whole texts; remembers the ids of words and pieces it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.seen: dict[str, bytes] = {}
        self.seen_pieces: dict[str, bytes] = {}

    def _merged(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_piece(self, piece: str) -> bytes:
        return self._remember(self.seen_pieces, piece, self._merged(piece))

    def _encode_word(self, word: str) -> bytes:
        seen, pieces = self.seen_pieces.get, self.pieces(word)
        if len(pieces) == 1:  # remembered once, as a word
            return self._remember(self.seen, word, seen(pieces[0]) or self._merged(pieces[0]))
        return self._remember(self.seen, word, b"".join([seen(p) or self._encode_piece(p) for p in pieces]))

    @staticmethod
    def _remember(seen: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if len(seen) >= REMEMBERED:
            seen.clear()
        if len(text) < 100:
            seen[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        seen = self.seen.get
        return b"".join([seen(word) or self._encode_word(word) for word in WORD_START.split(text)])

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """Encode each document's whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the decoded bytes) and, with ``keep_ids``, token_ids
    (those integers as bytes). A null text counts as empty: no tokens. Rows are handled
    one by one, so repeated rows stay and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    version = uuid.uuid4().hex

    def make():
        encoder = kept_in_worker(version, lambda: Encoder(shared.value))

        def apply(batch: pa.RecordBatch):
            counts, ids_sha, text_sha, packed = [], [], [], []
            for text in batch.column(1).to_pylist():
                ids = encoder.encode(text or "")
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                packed.append(ids)
            found = [batch.column(0), counts, ids_sha, text_sha]
            return [*found, packed] if keep_ids else found

        return apply

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * keep_ids
    return map_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), make, schema, version=version)
