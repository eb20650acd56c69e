"""How text filters overlap, and what each removes in every possible order."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.llm.batches import text_slices
from packwatch.sources.sinks import materialize

#: A: too few words, B: too few different words, C: too many capitals, D: odd signs, E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
ODD_SIGNS = re.compile(rb"[#$%&*|]")
CAPITALS = re.compile(rb"[A-Z]+")
#: Rows whose lists are merged at a time.
RANGE_ROWS = 1 << 17

RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, one bit each from A upwards."""
    words = text.split()
    points = len(text) - np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)
    capitals = sum(map(len, CAPITALS.findall(text)))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * points) << 2
        | (ODD_SIGNS.search(text) is not None) << 3
    )


def failing_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (its source) and ``fails``, the filters that each
    row of ``docs`` fails as bits.

    A document fails E if the same text has a smaller ``doc_id`` anywhere.  Rows
    without a ``doc_id`` neither fail E nor make others fail it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            fails = pa.array([failures(text) for text in texts], pa.int32())
            yield pa.record_batch([*(rows.column(name) for name in kept), fails], [*kept, "fails"])

    kept = ["doc_id", "part", "hash", "check"]
    text = F.coalesce("text", F.lit(""))
    columns = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("check"), "text"
    )
    schema = columns.drop("text").schema.add("fails", T.IntegerType())
    found = materialize(columns.mapInArrow(run, schema), "failures")
    copied = found.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copied = materialize(copied.drop("last"), "copied")  # a plain table, so that Spark can split a text with very many copies
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    fails = F.col("fails").bitwiseOR(F.shiftleft(is_copy, FILTERS.index("E")))
    return found.join(copied, ["hash", "check"], "left").select("doc_id", "part", fails.alias("fails"))


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The union of two sorted lists without repeats.  The shorter one leaps
    through the longer by binary search."""
    short, long = sorted((left, right), key=len)
    at = np.searchsorted(long, short)
    new = np.ones(len(short), bool)
    inside = at < len(long)
    new[inside] = long[at[inside]] != short[inside]
    return np.insert(long, at[new], short[new]) if new.any() else long


def shared(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements two sorted lists without repeats have in common."""
    short, long = sorted((left, right), key=len)
    at = np.searchsorted(long, short)
    inside = at < len(long)
    return int(np.count_nonzero(long[at[inside]] == short[inside]))


def union_sizes(lists: list[np.ndarray], marked: list[np.ndarray]) -> np.ndarray:
    """For each set of filters (by its bits) how many ids fail any of them, and
    how many of these are in each of the ``marked`` lists."""
    unions = [np.empty(0, np.int64)]
    for chosen in range(1, 1 << len(lists)):
        lowest = (chosen & -chosen).bit_length() - 1
        unions.append(merge(unions[chosen & (chosen - 1)], lists[lowest]))
    return np.array([[len(union), *(shared(union, ids) for ids in marked)] for union in unions])


def overlap_sizes(failing: DataFrame) -> DataFrame:
    """Sizes of all unions of failing documents by ``part``: ``chosen`` (bits of
    the filters), ``failed``, and of these the ``good`` and ``toxic`` ones.  The
    row of no filter has the number of all documents as ``failed``.

    Rows are dealt out by ranges of part and ``doc_id``, so a large part is
    spread over many tasks.  Each range keeps a sorted list of failing ids for
    every filter; sizes of unions within ranges add up.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            codes = parts.indices.to_numpy()
            fails, good, toxic = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("fails", "good", "toxic"))
            for code, part in enumerate(parts.dictionary.to_pylist()):
                for at in range(0, len(own := np.flatnonzero(codes == code)), RANGE_ROWS):
                    some = own[at : at + RANGE_ROWS]
                    lists = [some[fails[some] >> bit & 1 > 0] for bit in range(len(FILTERS))]
                    sizes = union_sizes(lists, [some[good[some]], some[toxic[some]]])
                    sizes[0, 0] = len(some)
                    columns = [pa.array([part] * len(sizes)), pa.array(np.arange(len(sizes), dtype=np.int32)), *(pa.array(c) for c in sizes.T.astype(np.int64))]
                    yield pa.record_batch(columns, ["part", "chosen", "failed", "good", "toxic"])

    ranges = failing.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    sizes = ranges.select("part", "fails", "good", "toxic").mapInArrow(run, "part string, chosen int, failed long, good long, toxic long")
    return sizes.groupBy("part", "chosen").agg(*(F.sum(name).alias(name) for name in ("failed", "good", "toxic")))


def audit_rows(part: str, sizes: np.ndarray) -> Iterator[tuple]:
    """One row for every order of the filters and step, from the sizes of all unions."""
    total, everything = int(sizes[0, 0]), len(sizes) - 1
    sizes = np.r_[[[0, 0, 0]], sizes[1:]]
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            steps.append((order, step, bit, after, *(sizes[after] - sizes[before]).tolist()))
            before = after
    shapley = np.zeros(len(FILTERS), np.int64)
    for _, _, bit, _, removed, *_ in steps:
        shapley[bit] += removed
    for order, step, bit, after, removed, good, toxic in steps:
        alone = int(sizes[everything, 0] - sizes[everything ^ 1 << bit, 0])
        yield (part, "".join(FILTERS[i] for i in order), step, total - int(sizes[after, 0]), removed,
               int(sizes[1 << bit, 0]) - removed, alone, good, toxic, int(shapley[bit]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does in every order of the five, by ``part`` (source).

    ``filter_order`` is applied from left to right; the filter of a row is the
    letter at its ``step``.  ``kept`` documents are left after the step,
    ``removed`` go in it, ``redundant`` ones fail the filter but were removed
    before, and ``unique_fails`` fail no other.  ``good_lost`` and
    ``toxic_lost`` are removed ones that ``labels`` (``doc_id``, ``quality``,
    ``toxic``) marks with 1.  ``shapley`` sums ``removed`` over all orders.

    Repeated rows count each, a NULL text counts as empty, a NULL source is the
    part with the empty name, and an empty table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *(F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic")))
    )
    failing = failing_documents(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    sizes = overlap_sizes(materialize(failing, "failing"))
    parts = sizes.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("chosen", "failed", "good", "toxic"))).alias("sizes"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array([[size["failed"], size["good"], size["toxic"]] for size in row["sizes"]])
                columns = list(zip(*audit_rows(row["part"], counts), strict=True))
                yield pa.record_batch([pa.array(c, pa.int32() if i == 2 else None) for i, c in enumerate(columns)], [c.split()[0] for c in RESULT.split(", ")])

    return parts.mapInArrow(run, RESULT)
