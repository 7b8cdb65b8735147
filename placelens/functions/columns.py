"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the JVM,
inside whole-stage code generation, and - for plain comparisons on stored
columns - can be pushed down into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelens.schema import (
    GRID_DEGREES,
    LABELS,
    LEVEL_SEPARATOR,
    MATCH_JOINER,
    DISPLAY_JOINER,
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """A coordinate that is present: not null and not NaN (out-of-range values pass)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def located(lat: str = "latitude", lng: str = "longitude") -> Column:
    """Both coordinates present."""
    return usable(lat) & usable(lng)


def all_of(conds: list[Column]) -> Column:
    """AND of a list of predicates; an empty list is true."""
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def any_of(conds: list[Column]) -> Column:
    """OR of a list of predicates; an empty list is false."""
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def joined_labels(labels: str | Column = LABELS, sep: str = MATCH_JOINER) -> Column:
    """The non-null labels joined with ``sep`` in list order.

    An empty list gives the empty string; a null list, or one holding only nulls,
    gives null.
    """
    labels = col(labels)
    return F.when(F.size(labels) == 0, F.lit("")).when(
        F.exists(labels, lambda v: v.isNotNull()), F.array_join(labels, sep)
    )


def display_labels(labels: str | Column = LABELS) -> Column:
    """Labels as shown in a search result: joined with `` | ``."""
    return joined_labels(labels, DISPLAY_JOINER)


def contains_ci(text: Column, term: str) -> Column:
    """Case-insensitive substring test of a fixed term; null text never matches.

    Accents are significant: 'Café' does not contain 'cafe'.
    """
    return F.coalesce(F.lower(text).contains(term.lower()), F.lit(False))


def like_ci(text: Column, pattern_text: str) -> Column:
    """Case-insensitive LIKE '%text%' where '_' in the text matches any one character.

    Callers validate the text first, so it holds no '%' or backslash.
    """
    return F.coalesce(text.ilike(f"%{pattern_text}%"), F.lit(False))


def top_category(label: str | Column) -> Column:
    """Text before the first ' > ' of a category path, or the whole label."""
    return F.split_part(col(label), F.lit(LEVEL_SEPARATOR), F.lit(1))


def cell_index(c: str | Column) -> Column:
    """Grid cell index of a coordinate: floor(value / 0.01), division in double, as bigint."""
    return F.floor(col(c) / F.lit(GRID_DEGREES)).cast("bigint")


def cell_center(idx: str | Column) -> Column:
    """Centre of a grid cell in degrees: index * 0.01 + 0.005, in double."""
    return col(idx).cast("double") * F.lit(GRID_DEGREES) + F.lit(GRID_DEGREES / 2)


def upper_key(c: str | Column) -> Column:
    """Upper-cased stored value used as a search key (not trimmed)."""
    return F.upper(col(c))


# Search keys a prepared place table stores next to the raw columns (see
# ``placelens.operators.release.prepared_places``).
PREPARED_KEYS = {"country": "country_uc", "region": "region_uc"}


def search_key(columns: list[str], c: str) -> Column:
    """The upper-cased key of column ``c``: its stored copy in a prepared table
    (a partition column there, so equality prunes folders), else computed."""
    stored = PREPARED_KEYS.get(c)
    return F.col(stored) if stored in columns else upper_key(c)


def label_text(columns: list[str]) -> Column:
    """Labels joined with '|': the stored ``label_text`` of a prepared table, else computed."""
    return F.col("label_text") if "label_text" in columns else joined_labels(LABELS)


def in_box(
    min_lat: float | Column | None = None,
    max_lat: float | Column | None = None,
    min_lng: float | Column | None = None,
    max_lng: float | Column | None = None,
    lat: str = "latitude",
    lng: str = "longitude",
) -> Column:
    """Inclusive bounding-box test; each bound is optional.

    Python floats become literals that Catalyst pushes into the Parquet scan.
    Column bounds that evaluate to null mean "no bound". A box whose minimum lies
    above its maximum matches nothing; there is no wrap at +-180 degrees.
    """
    conds = []
    for bound, c, op in (
        (min_lat, lat, "ge"),
        (max_lat, lat, "le"),
        (min_lng, lng, "ge"),
        (max_lng, lng, "le"),
    ):
        if bound is None:
            continue
        cmp = (F.col(c) >= bound) if op == "ge" else (F.col(c) <= bound)
        if isinstance(bound, Column):
            cmp = bound.isNull() | cmp
        conds.append(cmp)
    return all_of(conds)
