"""Language identification by nearest centroids of character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.llm.batches import text_slices
from packwatch.plans.broadcast import small_side
from packwatch.sources.sinks import materialize

BUCKETS = 1 << 15
CENTROIDS = 4
TRAINING_TEXTS = 1000
ROUNDS = 8
LEAST_SIMILARITY = 0.05
UNKNOWN = "und"
OTHER_THAN_WORDS = re.compile(r"[\W\d_]+")
#: Multipliers that spread n-grams of one, two and three characters over the buckets.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray, bool]:
    """Buckets and counts of a text's lower-case n-grams of one to three
    characters, and whether it has a letter.

    What stands between words becomes one space, so that digits, punctuation
    and markup say nothing about a language.
    """
    words = OTHER_THAN_WORDS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.int64), np.empty(0, np.int64), False
    codes = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
    one = codes[1:-1] * MIX[0]
    two = codes[:-1] * MIX[1] + codes[1:] * MIX[0]
    three = codes[:-2] * MIX[2] + codes[1:-1] * MIX[1] + codes[2:] * MIX[0]
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(np.concatenate([one, two, three]) * MIX[2] >> shift, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found], True


class LanguageModel(NamedTuple):
    """Several unit vectors per language and the weight of each n-gram."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray

    def nearest(self, text: str) -> tuple[str | None, float]:
        """The nearest language and its cosine; None for a text without letters."""
        buckets, counts, has_letter = ngram_counts(text)
        if not has_letter or not self.languages:
            return None, 0.0
        vector = (1 + np.log(counts)) * self.weights[buckets]
        length = np.sqrt(vector @ vector)
        similar = vector @ self.centroids[buckets] / length if length else np.zeros(len(self.languages))
        best = int(np.argmax(similar))
        return self.languages[best], float(min(1.0, max(0.0, similar[best])))


def train(
    docs: DataFrame, centroids: int = CENTROIDS, texts_per_language: int = TRAINING_TEXTS
) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is NULL are ignored.

    About ``texts_per_language`` rows of each language are taken, evenly over
    the whole table, and the n-grams of each language's sample
    are clustered in one task.  The driver gets ``centroids`` vectors for each
    language, whatever the size of ``docs``.  Without any text to learn from the
    model knows no language, and every text is ``und``.
    """
    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), texts_per_language / F.count("*")).alias("share"))
    shares = small_side(materialize(shares, "shares"))  # so that only the sample is dealt by language
    chance = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    sample = known.withColumn("chance", chance).join(shares, "lang").where("chance < share").select("lang", "text")
    rows = sample.groupBy("lang").applyInArrow(
        lambda table: _cluster(table, centroids), "lang string, documents array<int>, n long, centroid array<float>"
    ).collect()
    if not rows:
        return LanguageModel([], np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, 0), np.float32))
    rows.sort(key=lambda r: (r.lang, -sum(r.centroid)))
    seen = {r.lang: (np.array(r.documents), r.n) for r in rows}
    total = sum(n for _, n in seen.values())
    weights = np.log((1 + total) / (1 + sum(documents for documents, _ in seen.values()))) + 0.1
    vectors = np.array([r.centroid for r in rows], np.float32) * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageModel([r.lang for r in rows], weights.astype(np.float32), np.ascontiguousarray(vectors.T, np.float32))


def _cluster(table: pa.Table, k: int) -> pa.Table:
    """Spherical k-means over the sampled texts of one language."""
    found = [ngram_counts(text) for text in table.column("text").to_pylist()]
    vectors = np.zeros((len(found), BUCKETS), np.float32)
    for row, (buckets, counts, _) in enumerate(found):
        vectors[row, buckets] = 1 + np.log(counts)
    documents = np.count_nonzero(vectors, axis=0)
    lengths = np.linalg.norm(vectors, axis=1)
    vectors = vectors[lengths > 0] / lengths[lengths > 0, None]
    centers = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(ROUNDS if len(centers) else 0):
        nearest = np.argmax(vectors @ centers.T, axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    n = len(centers)
    return pa.table({
        "lang": pa.array([table.column("lang")[0].as_py()] * n, pa.string()),
        "documents": pa.array([documents.astype(np.int32)] * n, pa.list_(pa.int32())),
        "n": pa.array([len(found)] * n, pa.int64()),
        "centroid": pa.array(list(centers), pa.list_(pa.float32())),
    })


def identify(docs: DataFrame, model: LanguageModel, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Add to every row its ``nearest_language``, the ``similarity`` to that
    language's nearest centroid (0 to 1) and ``language``: the same, but
    ``und`` where the text is further from all centroids than allowed.

    A text that is NULL or has no letter is ``und`` in both with similarity 0.
    Nothing but the text is looked at, and all of it.
    """
    added = ["nearest_language", "similarity", "language"]
    names = [name for name in docs.columns if name not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [shared.value.nearest(text.decode()) for text in texts]
            language = [name if name and score >= least_similarity else UNKNOWN for name, score in found]
            columns = [[name or UNKNOWN for name, _ in found], [score for _, score in found], language]
            yield pa.record_batch([rows.column(name) for name in names] + [pa.array(c) for c in columns], schema.names)

    kinds = [T.StringType(), T.DoubleType(), T.StringType()]
    schema = T.StructType([docs.schema[name] for name in names] + [T.StructField(*x) for x in zip(added, kinds, strict=True)])
    return docs.select(names).mapInArrow(run, schema)
