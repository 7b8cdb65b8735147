"""Change-feed jobs: merge, point-in-time rebuild, late-change audit, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators import changes, history
from placelens.sources.tables import publish, read_table

# Moment at which places_as_of rebuilds the merged table.
AS_OF = "2026-01-01 00:00:00"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "places"), read_table(spark, data_dir, "place_updates")


def apply_place_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release with every valid change applied, written and read back."""
    places, updates = _inputs(spark, data_dir)
    return publish(changes.apply_updates(places, updates), spark, "merged_places")


def places_as_of(spark: SparkSession, data_dir: str, moment: str = AS_OF) -> DataFrame:
    """The merged table as it stood when only changes landed before ``moment`` were known."""
    places, updates = _inputs(spark, data_dir)
    return changes.apply_updates(places, updates, before=moment)


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes that arrived after a newer version of their place, written and read back."""
    places, updates = _inputs(spark, data_dir)
    return publish(changes.late_updates(places, updates), spark, "late_updates")


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which version of every place was current from when to when, written and read back."""
    return publish(history.place_history(*_inputs(spark, data_dir)), spark, "place_history")


def update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with an unknown operation, written and read back."""
    updates = read_table(spark, data_dir, "place_updates")
    return publish(changes.update_rejects(updates), spark, "update_rejects")


JOBS_WITH_SQL = {
    "apply_place_updates": apply_place_updates,
    "places_as_of": places_as_of,
    "late_update_audit": late_update_audit,
    "update_rejects": update_rejects,
}
