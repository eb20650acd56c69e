"""Removal of byte strings that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.llm.batches import text_slices
from packwatch.sources.sinks import materialize

#: Bytes in a string that counts as repeated.
WINDOW = 200
#: Bytes of the string inside a window that decides what it is compared with.
ANCHOR = 32
OFFSETS = WINDOW - ANCHOR + 1
#: Window starts in a block, from round to round; the last compares single windows.
BLOCKS = (13, 1)
STARTS_AT_ONCE = 1 << 18
PIECES_AT_ONCE = 4096
#: Odd, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
#: One number for each byte value.
VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(256)], np.uint64)
PLACE = np.uint64((1 << 24) - 1)

PIECE = "text_id long, start int, end int, anchor int, whole long, core long"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


UP = _powers(BASE, STARTS_AT_ONCE + WINDOW)
DOWN = _powers(pow(BASE, -1, 1 << 64), STARTS_AT_ONCE + WINDOW)


def _sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`_hash` takes the hash of any part of a row."""
    sums = np.cumsum(VALUES[data] * UP[: data.shape[-1]], axis=-1, dtype=np.uint64)
    return np.concatenate([np.zeros_like(sums[..., :1]), sums], axis=-1)


def _hash(at_start: np.ndarray, at_end: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return (((at_end - at_start) * DOWN[start]) ^ np.uint64(size)).view(np.int64)


def anchored_runs(text: bytes, window_start: int = 0) -> tuple[np.ndarray, ...]:
    """Cut the windows of a text into runs with the same anchor: first start,
    end of the starts, anchor, hash of all bytes of the run and of the anchor.

    A window's anchor is its leftmost part of ``ANCHOR`` bytes with the smallest
    hash, so equal windows have it at the same offset wherever they stand.
    """
    data = np.frombuffer(text, np.uint8)
    sums = _sums(data)
    n = len(data) - ANCHOR + 1
    parts = _hash(sums[:n], sums[ANCHOR:], np.arange(n), ANCHOR)
    mixed = parts.view(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(BASE)
    keys = mixed & ~PLACE | np.arange(n, dtype=np.uint64)
    # The smallest of OFFSETS neighbours, from the minima up to and from the borders of blocks of that size.
    blocks = np.r_[keys, np.full(-n % OFFSETS, ~np.uint64(0))].reshape(-1, OFFSETS)
    until = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - OFFSETS + 1
    anchor = (np.minimum(since[:windows], until[OFFSETS - 1 :][:windows]) & PLACE).astype(np.int64)
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    end = np.r_[start[1:], windows]
    whole = _hash(sums[start], sums[end - 1 + WINDOW], start, end - start)
    return start + window_start, end + window_start, anchor[start] + window_start, whole, parts[anchor[start]]


def cut_runs(text: bytes, start: np.ndarray, end: np.ndarray, anchor: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut runs into blocks of up to ``size`` starts: the run each is from, its
    start and end, the hash of all its bytes and of its core.

    Blocks are laid out from the anchor, and the core is what all windows of a
    full block share.  So equal windows lie in blocks with equal cores, even if
    their runs end at different places.
    """
    data = np.frombuffer(text, np.uint8)
    found = []
    for at in range(0, len(start), PIECES_AT_ONCE):
        some = slice(at, at + PIECES_AT_ONCE)
        first, length, middle = start[some], (end - start)[some], anchor[some]
        sums = _sums(data[np.minimum(first[:, None] + np.arange(length.max() + WINDOW - 1), len(data) - 1)])
        run = np.repeat(np.arange(len(first)), length)
        place = np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length)
        block = (middle[run] - first[run] - place) // size
        low = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (block[1:] != block[:-1])])
        high = np.r_[low[1:], len(run)] - 1
        run, block, low, high = run[low], block[low], place[low], place[high]
        core = middle[run] - first[run] - size * block
        whole = _hash(sums[run, low], sums[run, high + WINDOW], low, high - low + 1)
        shared = _hash(sums[run, core], sums[run, core - size + 1 + WINDOW], core, size)
        found.append((run + at, first[run] + low, first[run] + high + 1, whole, shared))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of all texts (``text_id``, ``text``) with at least a window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = []
            for text_id, text in zip(rows.column("text_id").to_numpy(), texts, strict=True):
                for at in range(0, len(text) - WINDOW + 1, STARTS_AT_ONCE):
                    columns = anchored_runs(text[at : at + STARTS_AT_ONCE + WINDOW - 1], at)
                    found.append((np.full(len(columns[0]), text_id), *columns))
            if found:
                ids, start, end, anchor, whole, core = map(np.concatenate, zip(*found, strict=True))
                yield _pieces(ids, start, end, anchor, whole, core)

    return docs.select("text_id", "text").mapInArrow(run, PIECE)


def _pieces(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [part.split()[0] for part in PIECE.split(", ")])


def _lists(column: pa.ListArray, *names: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The fields of the structs in each row's list."""
    values = column.flatten()
    fields = [values.field(values.type.get_field_index(name)).to_numpy(zero_copy_only=False) for name in names]
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    for low, high in zip(np.r_[0, ends[:-1]], ends, strict=True):
        yield tuple(field[low:high] for field in fields)


def split_pieces(docs: DataFrame, pieces: DataFrame, size: int) -> DataFrame:
    """Cut ``pieces`` of texts into blocks of ``size`` window starts.  ``docs``
    has each text by ``text_id`` and ``copy``; the pieces name one copy."""
    grouped = pieces.groupBy("text_id", "copy").agg(F.collect_set(F.struct("start", "end", "anchor", "known")).alias("pieces"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = []
            lists = _lists(rows.column("pieces"), "start", "end", "anchor", "known")
            for text_id, text, (start, end, anchor, known) in zip(rows.column("text_id").to_numpy(), texts, lists, strict=True):
                start, end, anchor = (column.astype(np.int64) for column in (start, end, anchor))
                at, low, high, whole, core = cut_runs(text, start, end, anchor, size)
                found.append((np.full(len(at), text_id), low, high, anchor[at], whole, core, known[at]))
            if found:
                *columns, known = map(np.concatenate, zip(*found, strict=True))
                batch = _pieces(*columns)
                yield pa.record_batch([*batch.columns, pa.array(known)], [*batch.schema.names, "known"])

    return docs.join(grouped, ["text_id", "copy"]).select("text_id", "text", "pieces").mapInArrow(run, f"{PIECE}, known boolean")


def _repeated(pieces: DataFrame, key: str) -> DataFrame:
    """Keys found at more than one place, with the first place.  Copies of a
    text name the same places.  The result is stored: Spark can split a key with
    very many pieces only if both sides of the join are plain tables."""
    place = F.struct("text_id", "start")
    found = pieces.groupBy(key).agg(F.min(place).alias("origin"), F.max(place).alias("last")).where("origin <> last")
    return materialize(found.select(key, "origin"), "repeated-keys")


def repeated_starts(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """All starts of windows that occur at more than one place in different
    texts or in one, as runs from ``start`` to ``end`` by ``text_id``.

    Equal windows stand in pieces with equal cores.  Each round drops pieces
    whose core occurs nowhere else, and settles pieces that occur as a whole
    elsewhere.  What is left, mostly the two ends of each repeated passage, is
    cut into shorter pieces with longer cores, down to single windows.  Of
    settled pieces the first one stays for comparison, as long as an open piece
    shares its core.
    """
    found = None
    pieces = materialize(find_runs(docs).withColumn("known", F.lit(False)), "byte-runs")
    for size in (*BLOCKS, None):
        pieces = materialize(pieces.join(_repeated(pieces, "core").select("core"), "core", "left_semi"), "shared-runs")
        judged = pieces.join(_repeated(pieces, "whole"), "whole", "left").withColumn("again", F.col("origin").isNotNull())
        judged = materialize(judged, "judged-runs")
        settled = judged.where("again AND NOT known").select("text_id", "start", "end")
        found = settled if found is None else found.union(settled)
        if size is None:
            return found
        left = judged.where(~F.col("again") | (F.struct("text_id", "start") == F.col("origin"))).withColumn("known", F.col("known") | F.col("again"))
        open_cores = materialize(left.where("NOT known").select("core").distinct(), "open-cores")
        left = left.join(open_cores, "core", "left_semi").join(copies, "text_id")
        pieces = materialize(split_pieces(docs, left, size), "byte-blocks")
    return found


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``kept_bytes``, the UTF-8 text without each
    byte that lies in a string of ``WINDOW`` bytes that also starts anywhere
    else; ``n_removed``, the bytes taken out, and ``n_spans``, the runs of them.

    Every occurrence goes, the first one too, and overlapping ones count.
    Strings never reach across documents.  No row is dropped; a NULL text counts
    as empty.  A cut may fall inside a character, so the result is binary.
    Strings are compared by hashes of 64 bits.  ``docs`` needs ``doc_id``, which
    may be NULL or repeated.
    """
    names = [name for name in docs.columns if name not in ("kept_bytes", "n_removed", "n_spans")]
    texts = docs.select("text", F.xxhash64("text").alias("text_id"), F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("copy"))
    copies = materialize(
        texts.where(f"octet_length(text) >= {WINDOW}").groupBy("text_id")
        .agg(F.min("copy").alias("copy"), F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")), "copies",
    )
    copied = copies.where("n > 1").selectExpr("text_id", "0 AS start", f"size - {WINDOW - 1} AS end")
    spans = repeated_starts(texts, copies.select("text_id", "copy")).union(copied)
    spans = spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            kept, removed, runs = [], [], []
            for text, (start, end) in zip(texts, _lists(rows.column("spans"), "start", "end"), strict=True):
                if len(start):
                    change = np.zeros(len(text) + 1, np.int32)
                    np.add.at(change, start, 1)
                    np.add.at(change, end + (WINDOW - 1), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append(int(gone.sum()))
                    runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                else:
                    removed.append(0)
                    runs.append(0)
                kept.append(text)
            results = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.record_batch([rows.column(name) for name in names] + results, schema.names)

    schema = T.StructType([docs.schema[name] for name in names] + [
        T.StructField("kept_bytes", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
    ])
    keyed = docs.select(*names, F.xxhash64("text").alias("text_id"))
    return keyed.join(spans, "text_id", "left").mapInArrow(run, schema)
