"""Near-duplicate documents by SimHash and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.llm.batches import text_slices
from packwatch.llm.components import connected_components
from packwatch.sources.sinks import materialize

SEED = 42
BITS = 64
#: Points from which the distance of every fingerprint is taken: multiples of the golden ratio.
VANTAGE_POINTS = [0x9E3779B97F4A7C15 * k % (1 << BITS) for k in range(1, 7)]
LEAF = 48
#: Up to so many fingerprints the fewest blocks do; each further one serves some fifty times as many.
FOR_FEWEST_BLOCKS = 10_000_000
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of the hashes
    of its word shingles set it.  A text with fewer words has one shingle, one
    without words the fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + HASHES_AT_ONCE].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the SimHash of ``text`` as a signed long, per row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = np.array([simhash(text, shingle) for text in texts], np.uint64)
            yield pa.record_batch([rows.column("doc_id"), pa.array(prints.view(np.int64))], names)

    names = ["doc_id", "fingerprint"]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def near_links(prints: DataFrame, max_bits: int = 3, blocks: int | None = None) -> DataFrame:
    """Links between rows (``node``, ``fingerprint``) at ``max_bits`` or fewer
    differing bits: enough of them to connect all that such pairs connect.

    In 64 bits nearly all fingerprints lie about as far from any vantage point,
    so cutting space at one distance would copy a quarter of all rows over the
    boundary at every level of the tree.  The bits are therefore split into
    ``blocks``; a close pair differs in at most ``max_bits`` of them and is at
    distance zero in the others.  For each choice of such blocks, the distances
    to several vantage points name a leaf shard.  By the triangle inequality a
    pair at distance zero has equal distances to all of them, so the boundaries
    overlap by nothing.  Within a shard a vantage-point tree over all bits
    finds the exact pairs.  More blocks give more but smaller shards and the
    same links.
    """
    blocks = blocks or max_bits + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, points, starts in _whole_shards(batches):
            left, right = close_links(points, starts, max_bits)
            yield pa.record_batch([nodes.take(left), nodes.take(right)], ["left", "right"])

    kind = prints.schema["node"].dataType
    shards = F.explode(F.array(*[_shard(F.col("fingerprint"), k, mask) for k, mask in enumerate(masks)]))
    return (
        prints.select("node", "fingerprint", shards.alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(run, T.StructType([T.StructField("left", kind), T.StructField("right", kind)]))
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` that a chain of
    fingerprints at ``max_bits`` or fewer differing bits reaches.

    Equal fingerprints are gathered into one node first, so a text with very
    many copies costs no more than one.  NULL, empty and blank texts share the
    fingerprint zero and are linked like any other.  A NULL ``doc_id`` is
    carried through and never names a component.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    blocks, served, n = max_bits + 1, FOR_FEWEST_BLOCKS, nodes.count()
    while served < n:
        blocks, served = blocks + 1, 50 * served
    linked = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits, blocks))
    found = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _shard(point: Column, tree: int, mask: int) -> Column:
    masked = point.bitwiseAND(F.lit(_signed(mask)))
    away = [F.bit_count(masked.bitwiseXOR(F.lit(_signed(v & mask)))) for v in VANTAGE_POINTS]
    return F.xxhash64(F.lit(tree), *away)


def _whole_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Cut a stream of rows sorted by shard between shards: the nodes, their
    fingerprints and the bounds of the shards."""
    rest: pa.RecordBatch | None = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        shard = rows.column("shard").to_numpy()
        cut = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
        if cut:
            yield _bounds(rows.slice(0, cut))
        rest = rows.slice(cut)
    if rest is not None and len(rest):
        yield _bounds(rest)


def _bounds(rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    shard = rows.column("shard").to_numpy()
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
    return rows.column("node"), rows.column("fingerprint").to_numpy().view(np.uint64), starts


def close_links(points: np.ndarray, starts: np.ndarray, radius: int) -> tuple[pa.Array, pa.Array]:
    """Index pairs that connect what pairs within ``radius`` bits of the same
    shard connect; ``starts`` holds the shards' bounds."""
    parent = np.arange(len(points))
    links: list[tuple[int, int]] = []
    sizes = np.diff(starts)
    end = np.repeat(np.where(sizes <= LEAF, starts[1:], 0), sizes)
    index = np.arange(len(points))
    for step in range(1, LEAF):
        index = index[index + step < end[index]]
        near = index[np.bitwise_count(points[index] ^ points[index + step]) <= radius]
        links += _connect(parent, near, near + step)
    for start, stop in zip(starts[:-1][sizes > LEAF], starts[1:][sizes > LEAF], strict=True):
        for left, right in tree_pairs(points, np.arange(start, stop), radius):
            links += _connect(parent, left, right)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.array(pairs[:, 0]), pa.array(pairs[:, 1])


def tree_pairs(points: np.ndarray, members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``members`` within ``radius`` bits, by a vantage-point tree.

    Each branch is cut at the median distance from its first point.  A pair on
    both sides of the cut lies within ``radius`` of it on either side, so only
    these strips are compared with each other.
    """
    branches = [members]
    while branches:
        branch = branches.pop()
        away = np.bitwise_count(points[branch] ^ points[branch[0]]).astype(np.int64)
        cut = min(int(np.median(away)), int(away.max()) - 1)
        if len(branch) <= LEAF or cut < radius:
            yield from _compare(points, branch, branch, radius)
            continue
        inside = away <= cut
        strip = branch[inside & (away > cut - radius)], branch[~inside & (away <= cut + radius)]
        yield from _compare(points, *strip, radius)
        branches += [branch[inside], branch[~inside]]


def _compare(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare two sets in pieces that grow from one row, so that the first
    already connect most of a dense group."""
    at, rows = 0, 1
    while at < len(left) and len(right):
        some = left[at : at + rows]
        i, j = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[right][None, :]) <= radius)
        yield some[i], right[j]
        at += rows
        rows = min(2 * rows, max(1, (1 << 20) // len(right)))


def _connect(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Join the trees of each pair; returns one link for each join."""
    a, b = _tops(parent, left), _tops(parent, right)
    apart = a != b
    links = []
    for x, y in np.unique(np.stack([a[apart], b[apart]], axis=1), axis=0).tolist():
        while parent[x] != x:
            x = int(parent[x])
        while parent[y] != y:
            y = int(parent[y])
        if x != y:
            parent[max(x, y)] = min(x, y)
            links.append((x, y))
    return links


def _tops(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    top = parent[nodes]
    while (above := parent[top]).tobytes() != top.tobytes():
        top = above
    parent[nodes] = top
    return top
