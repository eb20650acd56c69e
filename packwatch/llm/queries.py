"""The text operators over the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwatch.llm import languages, licenses, quality
from packwatch.llm.byte_repeats import remove_repeated_bytes
from packwatch.llm.decontamination import find_contamination
from packwatch.llm.filter_audit import audit_filters
from packwatch.llm.packing import packed_documents
from packwatch.llm.pages import main_text
from packwatch.llm.sentences import remove_repeats
from packwatch.llm.simhash import near_duplicates


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people have marked as good text."""
    return spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packed_documents(_documents(spark, root), with_ids=False)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, root).withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    model = languages.train(docs.where("NOT held_out"))
    return languages.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("nearest_language").alias("lang_pred"), F.col("similarity").alias("score")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and the verdict."""
    judged = quality.judge(_documents(spark, root), trusted_documents(spark, root))
    return judged.select("doc_id", "lang", "perplexity", "limit", "accepted")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents and the family it belongs to."""
    docs = _documents(spark, root)
    return licenses.find_licenses(docs, licenses.train(docs))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats items of the benchmark."""
    docs = _documents(spark, root).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has as well."""
    return remove_repeats(_documents(spark, root).select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(_documents(spark, root))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each text filter removes from every source, in every order of the filters."""
    return audit_filters(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def texts_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in byte strings that occur elsewhere too."""
    found = remove_repeated_bytes(_documents(spark, root).select("doc_id", "text"))
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
