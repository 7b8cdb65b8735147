"""Reading the input tables and writing result tables.

Inputs are Parquet: a single file or a folder of landed shards. ``read_table``
checks the file schema against the expected one before any job runs, so a
missing column or a changed type fails fast instead of silently reading nulls.

Result tables are written under the session's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh folder per run: a rerun produces a complete
new table and never appends to, or deletes, an earlier one. ``replace_table`` also
records the finished run as the table's current version, which ``current_table`` reads.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """An input table lacks a column or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, expected: T.StructType, what: str = "table") -> None:
    """Raise SchemaMismatch unless every expected column is present with its type.

    Nullability is ignored; extra columns are allowed.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name].simpleString() != f.dataType.simpleString():
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path``, check it against ``schema`` and return the schema's columns in order."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables (places, place_updates, site_requests, categories)."""
    return read_parquet_checked(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], name)


def load_places(spark: SparkSession, path: str) -> DataFrame:
    """Load a place release from a Parquet file or folder of shards, schema-checked."""
    return read_parquet_checked(spark, path, TABLE_SCHEMAS["places"], "places")


# -- result tables ----------------------------------------------------------


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of result table ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/placelens/{name}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path.

    The default mode refuses to touch an existing folder; pass ``mode`` to choose
    otherwise.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def export_places(places: DataFrame, path: str) -> str:
    """Write a whole place table to Parquet at ``path`` (refusing an existing folder)."""
    return write_parquet(places, path)


def export_subset(subset: DataFrame, path: str) -> str:
    """Write a subset of places (such as one country's rows) to Parquet at ``path``.

    Parquet keeps no row index, so nothing but the columns is written.
    """
    return write_parquet(subset, path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a one-column string DataFrame as text lines (one JSON object per line)."""
    df.write.mode(mode).text(path)
    return path


def publish(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh run folder of table ``name`` and return it as read back."""
    path = write_parquet(df, run_folder(spark, name), partition_by)
    schema = df.schema
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _versions(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/placelens/{name}/versions"


def replace_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new current version of table ``name`` and return it as read back.

    The version is recorded after its last file, so readers see the former table until the
    new one is complete, and a run that stops half-way changes nothing.
    """
    path = write_parquet(df, run_folder(spark, name), partition_by)
    version = spark.range(1).select(F.lit(path).alias("path"), F.lit(time.time_ns()).alias("finished"))
    version.write.mode("append").parquet(_versions(spark, name))
    return current_table(spark, name, df.schema)


def current_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The version of table ``name`` that was finished last."""
    latest = spark.read.parquet(_versions(spark, name)).agg(F.max_by("path", "finished")).first()[0]
    return spark.read.schema(schema).parquet(latest).select(*schema.fieldNames())
