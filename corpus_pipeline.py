"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables.  All but the last return documents with the columns they
came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwatch.llm.decontamination import find_contamination
from packwatch.llm.packing import packed_documents
from packwatch.llm.quality import judge
from packwatch.llm.queries import trusted_documents
from packwatch.llm.sentences import remove_repeats
from packwatch.llm.simhash import near_duplicates
from packwatch.plans.broadcast import small_side
from packwatch.sources.sinks import materialize

MAX_BROADCAST_IDS = 1_000_000


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely under a model of trusted text."""
    return judge(docs, trusted_documents(spark, sf_dir)).where("accepted").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group whose
    three-word fingerprints are linked by three or fewer differing bits.

    Of rows that share ``doc_id`` and text one stays.  Rows without one cannot be told
    apart by it and all stay.
    """
    groups = materialize(near_duplicates(docs, shingle=3, max_bits=3), "groups")
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(small_side(copies, MAX_BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)
    named = F.col("doc_id").isNotNull()
    if groups.where(named).groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where(named).dropDuplicates(["doc_id", "text"]).union(kept.where(~named))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has as well, and drop documents of
    which this leaves nothing."""
    cut = remove_repeats(docs).where("n_removed = 0 OR text <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).where("NOT contaminated").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
