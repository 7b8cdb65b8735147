"""Running a Python function over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows handled at a time, so that a batch of very long texts is not copied whole.
SLICE_ROWS = 1000

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a flat Spark DDL string such as ``"doc_id long, score double"``."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches, cut to at most ``rows`` rows each; empty ones are left out."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


_KEPT: dict[str, object] = {}  # of this Python worker


def let_go(version: str = "") -> None:
    """Frees what a worker keeps, unless it is of ``version``."""
    if version not in _KEPT:
        _KEPT.clear()


def kept_in_worker(version: str, build: Callable[[], object]) -> object:
    """What ``build`` makes, kept between the tasks of a worker until it does another step.

    Spark hands workers from one step to the next, so they would otherwise hold the objects of all of them.
    """
    let_go(version)
    if version not in _KEPT:
        _KEPT[version] = build()
    return _KEPT[version]


def map_slices(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], Iterable]],
    schema: str,
    rows: int = SLICE_ROWS,
    version: str = "",
) -> DataFrame:
    """Apply a function to slices of ``df``; ``make`` builds it once in each task.

    The function returns the output columns in the order of ``schema``. ``version`` is that
    of what ``make`` keeps in the workers, if anything.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        let_go(version)
        apply = make()
        for part in slices(batches, rows):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(apply(part), out, strict=True)], schema=out)

    return df.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from (a null id counts as learnable)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
