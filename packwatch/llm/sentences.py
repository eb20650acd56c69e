"""Removal of passages that repeat across documents, by spans of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.llm.batches import text_slices
from packwatch.sources.sinks import materialize

SPAN_WORDS = 25
#: White space after the end of a sentence, or with a line end in it.
BREAK = re.compile(rb"(?<=[.!?])\s+|\n\s*")
#: Odd, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def sentences_of(text: bytes) -> list[bytes]:
    """Cut a text after sentence ends and line ends; joined, they give it back."""
    parts, start = [], 0
    for end in (m.end() for m in BREAK.finditer(text)):
        parts.append(text[start:end])
        start = end
    return parts + [text[start:]] * (start < len(text))


def spans_of(text: bytes, least_words: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end of every shortest run of consecutive
    sentences that has ``least_words`` words or more, seen from its first and
    from its last sentence.

    Both views are needed for a repeated passage to be covered up to its ends.
    A sentence of that length is a run by itself.  Runs are compared word by
    word, whatever white space is between them.
    """
    words = [part.split() for part in sentences_of(text)]
    total = np.cumsum([0, *map(len, words)])
    n = len(words)
    starts = np.arange(n)
    ends = np.searchsorted(total, total[:-1] + least_words)
    forward = ends <= n
    last = np.arange(1, n + 1)
    firsts = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    backward = firsts >= 0
    runs = np.unique(np.concatenate([
        np.stack([starts[forward], ends[forward]], axis=1), np.stack([firsts[backward], last[backward]], axis=1),
    ]), axis=0)
    hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(w)) if w else 0 for w in words], np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)], dtype=np.uint64)
    inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, INVERSE, np.uint64)], dtype=np.uint64)
    prefix = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64)]
    first, end = runs[:, 0], runs[:, 1]
    return (prefix[end] - prefix[first]) * inverses[first], first, end


def repeated_spans(docs: DataFrame, least_words: int = SPAN_WORDS) -> DataFrame:
    """Spans whose words occur earlier in the corpus, in ``doc_id`` order or
    further up in the same document: ``doc_id``, ``text_hash``, ``first`` and
    ``end``.  The hash tells texts apart that share a ``doc_id``.

    The first occurrence of a span is found by partial aggregates and stored; a
    join then marks the others.  As both its sides are plain tables, Spark can
    split what belongs to a passage with very many copies.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [spans_of(text, least_words) for text in texts]
            row = np.repeat(np.arange(len(texts)), [len(spans[0]) for spans in found])
            hashes, first, end = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pa.record_batch(
                [pa.array(hashes.view(np.int64)), rows.column("doc_id").take(pa.array(row)),
                 rows.column("text_hash").take(pa.array(row)),
                 pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))],
                schema.names,
            )

    schema = T.StructType([
        T.StructField("span", T.LongType()), docs.schema["doc_id"], T.StructField("text_hash", T.IntegerType()),
        T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType()),
    ])
    spans = materialize(docs.select("doc_id", "text", F.hash("text").alias("text_hash")).where("doc_id IS NOT NULL").mapInArrow(run, schema), "spans")
    place = F.struct("doc_id", "text_hash", "first")
    origins = spans.groupBy("span").agg(F.min(place).alias("origin"), F.max(place).alias("last")).where("origin <> last")
    origins = materialize(origins.select("span", "origin"), "origins")
    return spans.join(origins, "span").where(place != F.col("origin")).select("doc_id", "text_hash", "first", "end")


def remove_repeats(docs: DataFrame, least_words: int = SPAN_WORDS) -> DataFrame:
    """All columns of ``docs`` with ``text`` freed of repeated passages, and
    ``n_removed``, the number of sentences that this took out.

    A sentence goes if it lies in a span of consecutive sentences with
    ``least_words`` words or more that an earlier document, or an earlier part
    of this one, has as well.  The first occurrence always stays, and so does
    every other character of a text but white space at the end of a cut one.  Rows are never dropped: a later copy of
    a whole document keeps an empty text.  Rows that share ``doc_id`` and
    text count as one document; those without one, and NULL texts, stay as they are.
    """
    removed = (
        repeated_spans(docs, least_words)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("first", "end")).alias("removed_spans"))
    )
    names = [name for name in docs.columns if name != "n_removed"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            kept, counts = [], []
            for text, spans in zip(texts, rows.column("removed_spans").to_pylist(), strict=True):
                if spans:
                    parts = sentences_of(text)
                    gone = {i for span in spans for i in range(span["first"], span["end"])}
                    text = b"".join(part for i, part in enumerate(parts) if i not in gone).rstrip()
                    counts.append(len(gone))
                else:
                    counts.append(0)
                kept.append(text)
            text = pc.if_else(rows.column("text").is_null(), None, pa.array(kept, pa.binary())).cast(pa.string())
            yield pa.record_batch(
                [text if name == "text" else rows.column(name) for name in names] + [pa.array(counts, pa.int32())],
                schema.names,
            )

    schema = T.StructType([docs.schema[name] for name in names] + [T.StructField("n_removed", T.IntegerType())])
    return docs.select(*names, F.hash("text").alias("text_hash")).join(removed, ["doc_id", "text_hash"], "left").mapInArrow(run, schema)
