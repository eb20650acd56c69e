"""Trained text models: held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from packwatch.llm import languages, licenses, quality
from packwatch.llm.queries import document_languages, trusted_documents
from tests.conftest import data_root


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(data_root(), "documents.parquet"))


def test_held_out_languages(spark, docs):
    found = document_languages(spark, data_root()).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark, docs):
    model = languages.train(docs)
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 ½ !?", "x"), ("漢字", "x"), ("the and of", None)], "text string, language string")
    rows = [tuple(r) for r in languages.identify(odd, model).select("nearest_language", "language", "similarity").collect()]
    assert rows[:3] == [("und", "und", 0.0)] * 3
    assert rows[3][0] in model.languages and rows[3][1] == "und"
    assert rows[4][:2] == ("en", "en")


def test_languages_without_texts_to_learn_from(spark):
    kinds = "text string, lang string"
    for rows in ([], [("Some text.", None)], [("12 !", "xx")]):
        docs = spark.createDataFrame(rows, kinds)
        found = languages.identify(docs, languages.train(docs)).collect()
        assert [(r.nearest_language, r.similarity) for r in found] == [("und", 0.0)] * len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quality_keeps_good_text_and_rejects_junk(spark, scale):
    docs, labels = (spark.read.parquet(os.path.join(data_root(scale), f"{name}.parquet")) for name in ("documents", "labels"))
    judged = quality.judge(docs, trusted_documents(spark, data_root(scale))).join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_quality_of_unknown_words_in_usual_letters(spark):
    """Made-up texts; the bad ones are of letters that no trusted text has, or
    of the letters of usual words in another order."""
    random = np.random.default_rng(3)
    usual = (["river", "stone", "garden", "market", "winter"], [chr(0x4E00 + i) for i in range(30)])
    odd = (["verri", "nesto", "dengar", "ketmar", "terwin"], [chr(0x5E00 + i) for i in range(30)])
    texts = [gap.join(random.choice(words, 60)) for kind in (usual, odd) for words, gap in zip(kind, (" ", ""), strict=True) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    accepted = {r.doc_id for r in quality.judge(docs, spark.range(0, 120, 2).withColumnRenamed("id", "doc_id")).where("accepted").collect()}
    assert len([i for i in accepted if i < 120]) > 110 and not [i for i in accepted if i >= 120]


def test_quality_without_trusted_text(spark):
    rows = spark.createDataFrame([(1, "Some text.", None), (2, None, "en"), (3, " ", "en")], "doc_id long, text string, lang string")
    judged = quality.judge(rows, spark.createDataFrame([], "doc_id long"))
    assert {r.doc_id: r.accepted for r in judged.collect()} == {1: True, 2: False, 3: False}


def test_quality_of_texts_without_a_character(spark):
    """The sentences are made up for the test."""
    rows = [(0, ""), (1, None), (2, " "), *((n, f"The pump in hall {n} was checked.") for n in range(3, 40))]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in quality.judge(docs, docs.select("doc_id")).collect()}
    assert len(judged) == len(rows) and not any(judged[n].accepted for n in range(3))
    assert judged[0].limit is None and judged[0].perplexity is None and judged[3].limit > 0


def test_license_notices(spark, docs):
    model = licenses.train(docs)
    texts = ["Text.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
             "Licensed under the Foo License.", "A license to drive is required in the city.", None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [(0, 1, "MIT"), (1, 0, "CC-BY-NC"), (1, 1, "CC-BY")]


def test_words_of_a_license_in_other_sentences_are_no_notice(spark, docs):
    """Every text but the last holds all words of a short notice."""
    texts = ["The album was released in May under a new label, and MIT bought a license for the songs.",
             "A driver licensed in 2019 may, under clause 4.0 of the by-law, carry a cc of the form.",
             "The version of events that Apache pilots gave in 2.0 hours was licensed under embargo; no license was shown.",
             "Released under the MIT License."]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.train(docs))
    assert [(r.doc_id, r.family) for r in found.collect()] == [(3, "MIT")]


def test_wrapped_and_double_license_notices(spark, docs):
    model = licenses.train(docs)
    mit = """Some file.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """ * A program.
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    both = "Licensed under the Apache License, Version 2.0 or the MIT License."
    texts = [mit, gpl.format(""), gpl.format("Affero "), bsd, both]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [
        (0, 2, "MIT"), (1, 1, "GPL"), (2, 1, "AGPL"), (3, 0, "BSD"), (4, 0, "Apache"), (4, 0, "MIT"),
    ]
