"""The stages over a table with odd rows and over an empty one."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_root

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, accepted string"


def apply(spark, docs):
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_root("sf0.001"))
        kept.append(docs)
    return kept


def test_stages_with_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.001"), "documents.parquet")).selectExpr("*", "'x' AS accepted")
    first = docs.orderBy("doc_id").limit(3)
    odd = spark.createDataFrame([(None, None, None, None, None, None), (None, "That is the text.", "en", None, 17, "x"), (9999, "", "xx", "s", 0, None)], COLUMNS)
    kept = apply(spark, docs.union(first).union(odd))
    assert all(stage.columns == docs.columns for stage in kept[:-1])
    ids = [r.doc_id for r in kept[1].select("doc_id").where("doc_id IS NOT NULL").collect()]
    assert len(ids) == len(set(ids)) > 100
    assert kept[-1].select("doc_id").distinct().count() == kept[-2].select("doc_id").distinct().count()


def test_stages_of_an_empty_table(spark):
    assert [stage.count() for stage in apply(spark, spark.createDataFrame([], COLUMNS))] == [0] * 5
