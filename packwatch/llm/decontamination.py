"""Benchmark passages in training documents, by a prefix-filtered join."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwatch.llm.batches import text_slices

WINDOW = 13
BLOCK_BYTES = 4 << 20
#: Lower-cases ASCII letters and turns all other ASCII characters but digits into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowIndex(NamedTuple):
    """Windows of benchmark items under the rarest word of each."""

    items: list[str]
    windows: list[tuple[list[bytes], list[int]]]
    prefix: dict[bytes, list[tuple[int, int]]]


def build_index(items: list[tuple[str, bytes]], counts: dict[bytes, int], window: int = WINDOW) -> WindowIndex:
    """Index every run of ``window`` consecutive words of the items; a shorter
    item is one window.

    A document that holds all words of a window must hold its rarest one, so
    this prefix of one word, in the order of ``counts``, is all that needs to
    be joined.
    """
    owners: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
    for at, (_, text) in enumerate(items):
        words = words_of(text)
        for run in {tuple(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} - {()}:
            owners[run].append(at)
    prefix = defaultdict(list)
    for number, run in enumerate(owners):
        rarest = min(range(len(run)), key=lambda i: (counts.get(run[i], 0), run[i]))
        prefix[run[rarest]].append((number, rarest))
    return WindowIndex([i for i, _ in items], [(list(r), o) for r, o in owners.items()], dict(prefix))


def hits(words: list[bytes], index: WindowIndex) -> tuple[set[int], set[int]]:
    """Positions of the words inside any window's occurrence, and the items."""
    found: set[int] = set()
    items: set[int] = set()
    prefix = index.prefix
    for at in [i for i, word in enumerate(words) if word in prefix]:
        for number, offset in prefix[words[at]]:
            run, owners = index.windows[number]
            start = at - offset
            if start >= 0 and start + len(run) <= len(words) and words[start : start + len(run)] == run:
                found.update(range(start, start + len(run)))
                items.update(owners)
    return found, items


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add to every document ``n_words``, ``n_hit`` (words inside an occurrence
    of a benchmark window), ``items`` (the sorted ids, as text, of the items
    found) and ``contaminated``: one word in twenty or more is hit.

    The benchmark is a stated set of queries, cut into blocks of at most about
    ``block_bytes`` of text.  Each block is indexed once and sent to all tasks;
    the documents pass by one block after another, so there is no shuffle and
    no document is gathered with others.  The usual benchmark is one block.
    Documents and items without words, NULL texts included, match nothing; an
    item without an id marks words but is not listed.
    """
    names = [name for name in docs.columns if name not in ("n_words", "n_hit", "items", "contaminated", "hit_words")]
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = docs.select(
        *names, F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        rows = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _compare(found, docs, [(row.item_id, row.text.encode()) for row in rows.toLocalIterator()], window)
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        *names, "n_words", n_hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def _compare(found: DataFrame, docs: DataFrame, items: list[tuple[str, bytes]], window: int) -> DataFrame:
    """Add the hits of one block of items to those found before."""
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(frozenset(word for _, text in items for word in words_of(text)))
    counts = {bytes(row.word): row.n for row in _count_words(docs, vocabulary).toLocalIterator()}
    shared = context.broadcast(build_index(items, counts, window))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for rows, texts in text_slices(batches):
            n_words, words_hit, names = [], [], []
            before = (rows.column(name).to_pylist() for name in ("hit_words", "items"))
            for text, known_hits, known_items in zip(texts, *before, strict=True):
                words = words_of(text)
                hit, owners = hits(words, index)
                n_words.append(len(words))
                words_hit.append(sorted(hit.union(known_hits)))
                names.append(known_items + [name for i in owners if (name := index.items[i]) is not None])
            yield pa.record_batch(
                [*rows.columns[:-3], pa.array(n_words, pa.int64()), pa.array(words_hit, pa.list_(pa.int32())),
                 pa.array(names, pa.list_(pa.string()))],
                rows.schema.names,
            )

    return found.mapInArrow(run, found.schema)


def _count_words(docs: DataFrame, vocabulary) -> DataFrame:
    """How often each word of the benchmark occurs in all documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                counts.update(filter(vocabulary.value.__contains__, words_of(text)))
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
