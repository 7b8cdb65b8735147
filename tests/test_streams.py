"""Continuous jobs: final results equal the batch jobs, and restarts neither lose nor repeat."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_root
from placelens.plans import sites
from placelens.sources.tables import current_table, read_table


# The jobs below take one file per micro-batch, so results are merged across many batches.


def _land(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` more Parquet files (appended)."""
    df.repartition(parts).write.mode("append").parquet(folder)


def _drop_last_commit(state_dir):
    """Forget that the last batch was committed, as if the stream stopped right after writing it."""
    commits = os.path.join(state_dir, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def places(spark):
    return read_table(spark, f"{data_root()}/sf0.01", "places")


def _country_counts(places):
    return (
        places.where(F.col("country").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude"))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("place_count"))
    )


def test_refreshed_rankings_replace_the_former_ones(spark):
    data_dir = f"{data_root()}/sf0.001"
    first = sites.refresh_rankings(spark, data_dir)
    again = sites.refresh_rankings(spark, data_dir)
    current = current_table(spark, "ranking_moves", again.schema)
    assert current.inputFiles() == again.inputFiles() != first.inputFiles()
