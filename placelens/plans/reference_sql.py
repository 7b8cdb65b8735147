"""DuckDB SQL that states what some jobs return, for checking them in a second engine.

Each statement lives in ``sql/<job>.sql`` beside the job code and reads the input
tables as views named places, place_updates, site_requests and categories.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Continuous jobs whose final result, once every landed file is processed, is
# the result of a batch job; they share its statement.
SAME_AS = {
}


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted({p.stem for p in SQL_DIR.glob("*.sql")} | set(SAME_AS))


def statement(name: str) -> str:
    """The reference statement of job ``name``."""
    return (SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text()
