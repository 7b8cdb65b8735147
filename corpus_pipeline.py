"""Prepares documents for language-model training: five stages from raw texts to token ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from placelens.llm import bpe, decontaminate, exact_dedup, language_id, simhash
from placelens.llm.queries import RANKS_FILE
from placelens.sources.tables import publish, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no known language, null and empty ones too; a null ``lang`` gets the language found."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text: the largest doc_id; of repeated rows, or equal texts without an id, any one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies; documents without an id stay."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table; null and empty texts contain none."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text (null: empty) with the rank file in the folder that TOKENIZER_DIR names."""
    return bpe.encode_documents(docs, bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each reads what the one before it wrote."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, data_dir), spark, f"corpus_{name.replace(' ', '_')}")
    return docs
