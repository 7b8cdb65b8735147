"""Corpus jobs over the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm import bpe, decontaminate, exact_dedup, language_id, licenses, middle, pii, simhash, top_k, toxicity, whitening
from placelens.llm.arrow import held_out
from placelens.llm.vectors import integer_vectors
from placelens.sources.tables import publish, table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on documents that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, language_id.learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of their decoding.

    The rank file is looked for in the folder that TOKENIZER_DIR names.
    """
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return bpe.encode_documents(_table(spark, data_dir, "documents"), ranks, keep_ids=False)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and digests of the personal data in every document."""
    return pii.span_summary(pii.find_personal_data(_table(spark, data_dir, "documents")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontaminate.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in up to 16 uncorrelated components of variance 1: one row for each component."""
    vectors = integer_vectors(_table(spark, data_dir, "embeddings"), "embedding", 64, 1_000_000)
    model = whitening.learn_whitening(vectors)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*(F.lit(float(x)) for x in (model.explained if model else [])))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).cast("double").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product with each embedding whose vec_id is divisible by 50."""
    vectors = integer_vectors(_table(spark, data_dir, "embeddings"), "embedding", 256)
    return top_k.exact_top_k(vectors.where("vec_id % 50 = 0"), vectors)


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of a fill-in-the-middle example of every document."""
    stored = publish(middle.store_texts(_table(spark, data_dir, "documents")), spark, "seekable_texts")
    return middle.example_digests(middle.fill_in_middle(stored))
