"""The corpus queries and the pipeline over the test tables, odd ones included."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from placelens.llm import queries

DATA = os.environ["TEST_DATA_DIR"]
EACH_DOCUMENT = ["toxicity_scores", "document_languages", "exact_copies", "near_copies", "token_digests", "personal_data"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EACH_DOCUMENT)
def test_every_document_is_answered(spark, folder, name):
    docs = spark.read.parquet(f"{DATA}/{folder}/documents.parquet")
    found = getattr(queries, name)(spark, f"{DATA}/{folder}")
    assert sorted(r[0] for r in found.select("doc_id").collect()) == sorted(r[0] for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("name", ["toxicity_scores", "document_languages"])
def test_held_out_documents_are_judged_right(spark, name):
    folder = f"{DATA}/sf0.1"
    found = getattr(queries, name)(spark, folder).where("held_out").collect()
    column, guess = ("toxic", "predicted") if name == "toxicity_scores" else ("lang", "lang_pred")
    table = "labels" if column == "toxic" else "documents"
    truth = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", column).collect()}
    known = [r for r in found if truth.get(r["doc_id"]) is not None and r[guess] != "und"]
    assert sum(r[guess] == truth[r["doc_id"]] for r in known) / len(known) > 0.97


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_take_effect(spark, folder):
    data_dir = f"{DATA}/{folder}"
    docs = start = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == start.columns
    kept = docs.collect()
    assert 0 < len(kept) < start.count()
    tokens = corpus_pipeline.run(spark, data_dir)
    assert sorted(r["doc_id"] for r in tokens.collect()) == sorted(r["doc_id"] for r in kept)
    assert queries.benchmark_leaks(spark, data_dir).join(tokens, "doc_id").count() == 0
