"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.llm.batches import text_slices
from packwatch.llm.tokens import read_added, read_ranks, tokenizer, vocabulary_path
from packwatch.sources.sinks import materialize

CAPACITY = 1024
END_OF_TEXT = 2
PIECES_PER_TASK = 25_000
#: Somewhat more than a task has pieces, so that a bin only closes early in a task with far too many.
OPEN_BINS = 1 << 15


class BestFit:
    """Online best fit with a fixed number of open bins.

    Bit ``f`` of ``free`` is set while an open bin has ``f`` places free, so
    the tightest bin that holds an item is the lowest set bit from its length
    on.  When too many bins are open, the fullest closes.
    """

    def __init__(self, capacity: int, open_bins: int = OPEN_BINS):
        self.capacity, self.open_bins = capacity, open_bins
        self.free = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for an item of ``length`` tokens."""
        if fitting := self.free >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.capacity, self.n_bins
            self.n_bins += 1
        if left := room - length:
            if self.n_open == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(number)
            self.free |= 1 << left
            self.n_open += 1
        return number, self.capacity - room

    def _take(self, room: int) -> int:
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.free ^= 1 << room
        self.n_open -= 1
        return number


def token_pieces(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, with_ids: bool = True
) -> DataFrame:
    """Tokenize every text, end it with the end-of-text id and cut it into pieces.

    Returns per piece ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers) and, if asked for, the ``ids``.  Only documents longer
    than ``capacity`` are cut; all their pieces but the first are full, so only
    one needs a place beside others.  NULL and empty texts consist of the
    end-of-text id alone.  ``vocabulary`` is a file of token ranks with the JSON
    file of the same vocabulary beside it; both are read on the driver and sent
    to the tasks.
    """
    path = vocabulary or vocabulary_path()
    tables = docs.sparkSession.sparkContext.broadcast((read_ranks(path), read_added(f"{os.path.splitext(path)[0]}.json")))
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType())]
        + [T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(*tables.value)
        for rows, texts in text_slices(batches):
            row, pieces, tokens = [], [], []
            for at, text in enumerate(texts):
                ids = np.array([*encode(text.decode()), END_OF_TEXT], "<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    row.append(at)
                    pieces.append((piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    if with_ids:
                        tokens.append(ids[start:stop])
            columns = [rows.column("doc_id").take(pa.array(row, pa.int64()))]
            columns += [pa.array(x, t) for x, t in zip(zip(*pieces, strict=True), [pa.int32()] + 3 * [pa.int64()], strict=True)]
            columns += [pa.array(tokens, pa.list_(pa.int32()))] * with_ids
            yield pa.record_batch(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    Rows are dealt at random into tasks of about ``PIECES_PER_TASK``, each of
    which packs its own, longest first: best fit then leaves next to no gaps,
    and what the last bins of a task leave free is small against all others.  All
    other columns are carried along.  ``length`` must be between 1 and
    ``capacity``; an empty input gives an empty result.
    """
    tasks = pieces.count() // PIECES_PER_TASK + 1
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, open_bins)
        for rows in batches:
            task = rows.column("packing_task")[0].as_py() if len(rows) else 0
            places = np.array([bins.place(n) for n in rows.column("length").to_pylist()], np.int64).reshape(-1, 2)
            columns = [c for c, name in zip(rows.columns, rows.schema.names, strict=True) if name != "packing_task"]
            yield pa.record_batch([*columns, pa.array(places[:, 0] * tasks + task), pa.array(places[:, 1])], schema.names)

    task = F.pmod(F.xxhash64("doc_id", "start"), F.lit(tasks)).cast("int")
    return (
        pieces.withColumn("packing_task", task)
        .repartitionById(tasks, "packing_task")
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(run, schema)
    )


def packed_documents(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack whole documents: a row per piece with its place."""
    return pack(materialize(token_pieces(docs, vocabulary, with_ids=with_ids), "pieces"))
