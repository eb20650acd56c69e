"""Shift-resistant document fingerprints by content-defined chunking."""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One pseudo-random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) >> 16 for b in range(256)], np.uint16)
#: Bytes that the rolling hash remembers, and the least length of a chunk.
WINDOW = 16
NORMAL_CHUNK = 40
MAX_CHUNK = 255
#: A boundary needs more zero bits before a chunk has its normal length than after.
STRICT, LOOSE = np.uint16(0xFC00), np.uint16(0xE000)
CHUNK = np.dtype([("digest", "<u4"), ("length", "u1")])
SLICE_BYTES = 4 << 20


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash of the last ``WINDOW`` bytes at every position: each byte's
    number, shifted left once for every byte after it."""
    total = GEAR[data]
    step = 1
    while step < WINDOW:
        total[step:] += total[:-step].copy() << np.uint16(step)
        step *= 2
    return total


def chunk_ends(size: int, strict: list[int], loose: list[int]) -> Iterator[int]:
    """Ends of a text's chunks: the first strict boundary up to the normal
    length, else the first loose one up to the greatest length."""
    start = 0
    while size - start > WINDOW:
        at = bisect_left(strict, start + WINDOW)
        end = strict[at] if at < len(strict) else size
        if end > start + NORMAL_CHUNK:
            at = bisect_left(loose, start + NORMAL_CHUNK)
            end = loose[at] if at < len(loose) else size
        start = min(end, start + MAX_CHUNK, size)
        yield start
    if start < size:
        yield size


def chunk_sets(texts: list[bytes]) -> Iterator[dict[int, int]]:
    """For every text its distinct chunks: digest and length."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = rolling_hash(data)
    loose = np.flatnonzero(hashes & LOOSE == 0)
    strict = loose[hashes[loose] & STRICT == 0]
    offset = 0
    digest = xxhash.xxh32_intdigest
    for text in texts:
        size = len(text)
        own = (x[slice(*np.searchsorted(x, (offset, offset + size)))] - offset + 1 for x in (strict, loose))
        chunks, start = {}, 0
        for end in chunk_ends(size, *(x.tolist() for x in own)):
            chunks[digest(text[start:end])] = end - start
            start = end
        yield chunks
        offset += size


def pack_chunks(chunks: dict[int, int]) -> str:
    rows = np.array(sorted(chunks.items()), np.int64).reshape(-1, 2)
    packed = np.empty(len(rows), CHUNK)
    packed["digest"], packed["length"] = rows[:, 0], rows[:, 1]
    return base64.b64encode(packed.tobytes()).decode()


def unpack_chunks(fingerprint: str) -> dict[int, int]:
    packed = np.frombuffer(base64.b64decode(fingerprint), CHUNK)
    return dict(zip(packed["digest"].tolist(), packed["length"].tolist(), strict=True))


def share_contained(one: str, other: str) -> float:
    """The share of the first text, by length of its chunks, that the second
    has as well.  Equal fingerprints give 1, also those of empty texts."""
    if one == other:
        return 1.0
    chunks, others = unpack_chunks(one), unpack_chunks(other)
    whole = sum(chunks.values())
    return sum(length for digest, length in chunks.items() if digest in others) / whole if whole else 0.0


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text: its chunks' digests and lengths in base64.

    Chunk borders depend on nothing but the bytes before them, so an insertion
    changes only the chunks around it.  Every byte is used, however long the
    text.  NULL counts as the empty text, whose fingerprint is empty.
    """
    texts = pc.fill_null(text.cast(pa.binary()), b"")
    found: list[str] = []
    part: list[bytes] = []
    size = 0
    for value in texts:
        part.append(value.as_py())
        size += len(part[-1])
        if size > SLICE_BYTES:
            found += map(pack_chunks, chunk_sets(part))
            part, size = [], 0
    return pa.array(found + list(map(pack_chunks, chunk_sets(part))), pa.string())


@F.arrow_udf(T.DoubleType())
def containment(one: pa.Array, other: pa.Array) -> pa.Array:
    """:func:`share_contained` of two columns of fingerprints; NULL counts as empty."""
    pairs = zip(one.fill_null("").to_pylist(), other.fill_null("").to_pylist(), strict=True)
    return pa.array([share_contained(a, b) for a, b in pairs], pa.float64())
