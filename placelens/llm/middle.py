"""Fill-in-the-middle examples from texts kept as seekable compressed frames.

A text is stored as independent zstandard frames, with the number of code points and of
compressed bytes before each of them. To cut it into prefix, middle and suffix, only the
frames that hold a cut are decompressed; all others are laid in their new order as they
are. Frames laid end to end are a zstandard stream again, so any decoder reads the result.
"""

from __future__ import annotations

import hashlib
import io
import struct
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import map_slices

#: Code points in a frame.
FRAME_UNITS = 8192
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of texts left plain, and of the others those that begin with their suffix.
PLAIN_SHARE = 10
SUFFIX_FIRST_SHARE = 20
SLICE_ROWS = 500

STORED = "doc_id long, frames binary, units array<long>, offsets array<long>, marked boolean"
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def compress(text: str) -> bytes:
    """One zstandard frame; nothing for an empty text."""
    return zstandard.ZstdCompressor().compress(text.encode()) if text else b""


def read_frames(frames: bytes) -> Iterator[bytes]:
    """The bytes of a row of frames, a piece at a time."""
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(frames), read_across_frames=True) as stream:
        while piece := stream.read(1 << 20):
            yield piece


@dataclass(frozen=True)
class FramedText:
    """Frames laid end to end; ``units`` and ``offsets`` count code points and bytes before each, and in all."""

    frames: bytes
    units: list[int]
    offsets: list[int]

    @classmethod
    def pack(cls, text: str, frame_units: int = FRAME_UNITS) -> FramedText:
        packed, units, offsets = [], [0], [0]
        for at in range(0, len(text), frame_units):
            packed.append(compress(text[at : at + frame_units]))
            units.append(min(at + frame_units, len(text)))
            offsets.append(offsets[-1] + len(packed[-1]))
        return cls(b"".join(packed), units, offsets)

    def part(self, start: int, end: int) -> bytes:
        """The code points from ``start`` to ``end`` as frames; only frames that are cut are opened."""
        out = []
        while start < end:
            n = bisect_right(self.units, start) - 1
            first, last = self.units[n], self.units[n + 1]
            frame = self.frames[self.offsets[n] : self.offsets[n + 1]]
            if start > first or end < last:
                text = zstandard.ZstdDecompressor().decompress(frame).decode()
                frame = compress(text[start - first : end - first])
            out.append(frame)
            start = last
        return b"".join(out)


def choose(doc_id: int | None, n: int, marked: bool, seed: int) -> tuple[str, int, int]:
    """(form, first cut, second cut) of a text of ``n`` code points; the same for the same seed and doc_id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    one, two, plain, order = struct.unpack(">4I", digest[:16])
    if not n or marked or plain % 100 >= 100 - PLAIN_SHARE:
        return "plain", n, n
    first, second = sorted((one % (n + 1), two % (n + 1)))
    return "spm" if order % 100 < SUFFIX_FIRST_SHARE else "psm", first, second


def rearrange(text: FramedText, form: str, first: int, second: int) -> bytes:
    """The frames of a text in the order of ``form``, with its marks between them."""
    if form == "plain":
        return text.frames
    prefix = compress(PREFIX) + text.part(0, first)
    suffix = compress(SUFFIX) + text.part(second, text.units[-1])
    middle = compress(MIDDLE) + text.part(first, second)
    return (prefix + suffix if form == "psm" else suffix + prefix) + middle


def restore(output: bytes, form: str) -> bytes:
    """The text that an example was made from, out of its decompressed output and its form."""
    if form == "plain":
        return output
    one, two = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    before, middle = output[len(one) :].split(MIDDLE.encode())
    parts = dict(zip((one, two), before.split(two.encode()), strict=True))
    return parts[PREFIX] + middle + parts[SUFFIX]


def store_texts(docs: DataFrame) -> DataFrame:
    """Each text as frames: doc_id, frames, units, offsets, and whether the text holds one of the marks.

    A null text is stored as an empty one, which has no frames. Repeated rows stay
    repeated; extra columns are left out.
    """

    def apply(batch: pa.RecordBatch):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        packed = [FramedText.pack(t) for t in texts]
        marked = [any(mark in t for mark in (PREFIX, SUFFIX, MIDDLE)) for t in texts]
        return batch.column(0), [p.frames for p in packed], [p.units for p in packed], [p.offsets for p in packed], marked

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_slices(rows, lambda: apply, STORED, SLICE_ROWS)


def fill_in_middle(stored: DataFrame, seed: int = 1) -> DataFrame:
    """One example for each stored text: doc_id, n, form, prefix_chars, middle_chars and output.

    The cuts and the form follow from ``seed`` and doc_id, so another seed gives other
    examples of the same texts, and documents without an id are all cut alike.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``; an empty text, or one that already holds a mark, is always plain, and its
    lengths are null. ``output`` is a zstandard stream.
    """

    def apply(batch: pa.RecordBatch):
        rows = []
        for doc_id, frames, units, offsets, marked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            form, first, second = choose(doc_id, units[-1], marked, seed)
            sizes = (None, None) if form == "plain" else (first, second - first)
            rows.append((doc_id, units[-1], form, *sizes, rearrange(FramedText(frames, units, offsets), form, first, second)))
        return zip(*rows, strict=True)

    return map_slices(stored, lambda: apply, EXAMPLES, SLICE_ROWS)


def example_digests(examples: DataFrame) -> DataFrame:
    """``examples`` with output_sha256 and restored_sha256 in place of the output.

    Both are read from the output: its own digest, and that of the text rebuilt from it.
    """

    def apply(batch: pa.RecordBatch):
        digests = []
        for form, frames in zip(batch.column(2).to_pylist(), batch.column(5).to_pylist(), strict=True):
            output, pieces = hashlib.sha256(), []
            for piece in read_frames(frames):
                output.update(piece)
                pieces.append(piece)
            digests.append((output.hexdigest(), hashlib.sha256(restore(b"".join(pieces), form)).hexdigest()))
        return *batch.columns[:5], *zip(*digests, strict=True)

    schema = EXAMPLES.replace("output binary", "output_sha256 string, restored_sha256 string")
    return map_slices(examples, lambda: apply, schema, SLICE_ROWS)
