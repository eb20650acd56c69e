"""Web archives: WARC files of one gzip member per record, written and read."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwatch.llm.batches import SLICE_BYTES, text_slices

READ_BYTES = 1 << 16
RECORDS_PER_FILE = 2000
#: Readers get archives as whole files, so each holds about this many bytes at most, or one record.
ARCHIVE_BYTES = 64 << 20
FIELD_BYTES = 500
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_bytes long, payload_digest string, is_valid boolean, payload binary"
)


class Record(NamedTuple):
    """One record.  A revisit has no payload; its length and digest are those
    of the payload that it refers to."""

    record_id: str | None
    record_type: str | None
    url: str | None
    refers_to: str | None
    payload_bytes: int
    payload_digest: str | None
    is_valid: bool
    payload: bytes | None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page: int, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A gzip member with the response record of a page, or with a revisit
    record if ``response`` names the page that holds the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if response is None else http
    head = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Refers-To": response is not None and f"<{ID_PREFIX}{response}>",
        "WARC-Profile": response is not None and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    member = zlib.compressobj(wbits=31)
    return member.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + member.flush()


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Read an archive from front to back, a piece at a time.

    Each gzip member is decompressed step by step and ends where its own end
    mark says.  Its content is framed by the record's Content-Length, and a
    payload is valid if its SHA-1 is the stated one.  A member that is cut off
    or damaged gives an invalid record and ends the archive, as nothing shows
    where the next one starts; an empty member gives none.
    """
    piece = archive.read(READ_BYTES)
    while piece:
        member, content = zlib.decompressobj(wbits=31), []
        try:
            while piece and not member.eof:
                content.append(member.decompress(piece))
                piece = member.unused_data or archive.read(READ_BYTES)
        except zlib.error:
            piece = b""
        if content := b"".join(content):
            yield _parse(content, member.eof)
        elif not member.eof:
            yield Record(None, None, None, None, 0, None, False, None)


def _parse(content: bytes, complete: bool) -> Record:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: _length(fields)]
    framed = complete and head.startswith(b"WARC/") and rest[len(block) :] == b"\r\n\r\n" and len(block) == _length(fields)
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields.get("warc-type") == "revisit"
    ids = (fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to"))
    record_id, refers_to = ids
    return Record(
        record_id, fields.get("warc-type"), fields.get("warc-target-uri"), refers_to,
        _length(_fields(http)) if revisit else len(payload), stated if revisit else sha1_base32(payload),
        framed and (revisit or stated in (None, sha1_base32(payload))), None if revisit else payload,
    )


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _length(fields: dict[str, str]) -> int:
    text = fields.get("content-length", "")
    return int(text) if text.isdecimal() else 0


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` is stored and the others become revisit records of it.
    A NULL ``html`` is an empty payload.  Copies are found by digest with a
    partial aggregate and a join, so a page with very many of them is no hot
    spot.

    Spark's text writer puts the files into any store that Spark can write.  It
    ends each row with a separator, for which the last byte of a gzip member
    serves: the highest byte of the content's length, zero below 16 MB.  Larger
    records are followed by an empty member.  Each task starts a new file, in the
    next ``part`` folder, before one exceeds ``archive_bytes``.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    empty = zlib.compress(b"", wbits=31)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = size = 0
        for rows, texts in text_slices(batches, "html"):
            columns = (rows.column(name).to_pylist() for name in ("page_id", "url", "response"))
            members = [encode_record(page, url, text, first, date) for text, page, url, first in zip(texts, *columns, strict=True)]
            members = [member if member[-1] == 0 else member + empty for member in members]
            parts = []
            for member in members:
                if size and size + len(member) > archive_bytes:
                    part, size = part + 1, 0
                size += len(member)
                parts.append(part)
            yield pa.record_batch([pa.array([member[:-1] for member in members], pa.binary()), pa.array(parts, pa.int32())], ["member", "part"])

    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    copies = (
        pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.max("page_id").alias("last_page"))
        .where("first_page <> last_page")
        .select("digest", "first_page")
    )
    (
        pages.join(copies, "digest", "left")
        .select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first_page"), F.col("first_page")).alias("response"))
        .mapInArrow(run, "member binary, part int")
        .select(F.col("member").cast("string"), "part")
        .write.partitionBy("part").option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``path``, with or without payloads."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for record in read_records(io.BytesIO(content.as_buffer())):
                    records.append(record if with_payload else record._replace(payload=None))
                    size += len(records[-1].payload or b"") + FIELD_BYTES
                    if size > SLICE_BYTES:
                        yield _batch(records)
                        records, size = [], 0
        yield _batch(records)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_SCHEMA)


def _batch(records: list[Record]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    columns = list(zip(*records, strict=True)) or [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(Record._fields))
