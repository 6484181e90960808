"""Web archives: write crawled pages as WARC records and read them back one by one.

Every record is a gzip member of its own, so an archive can be read from any
record on.  Pages with equal payloads of ``MIN_REVISIT`` bytes or more are stored
once: the row with the smallest ``page_id`` is the response, the others are revisits
that name it and keep only their HTTP header, which still states the full length.

The reader decompresses little by little, takes each record's length from its
header and checks its digest.  A damaged archive raises an error.

A NULL page is an empty payload and a NULL URL leaves the target out.  A row
without ``page_id`` can only be a response where no row with one has the same payload.
Rows that repeat the smallest id with the same payload are all responses.  Columns
other than ``page_id``, ``url`` and ``html`` are never read.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.llm.common import materialised, read_table, scratch, text_of

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT = 100
RECORDS_PER_FILE = 10_000
CHUNK = 1 << 16


@dataclass
class Record:
    """One record: its WARC fields, its HTTP fields and its payload (empty for a revisit)."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _lines(first: str, fields: dict[str, str | None]) -> bytes:
    rows = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*rows, "", ""]).encode()


def _record_id(page_id: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def pack_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                captured: str) -> bytes:
    """A page as one compressed record; ``refers_to`` makes it a revisit of that page."""
    revisit = refers_to is not None
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block += b"" if revisit else payload
    head = _lines(VERSION, {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": captured,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    })
    return _member(head + block + b"\r\n\r\n")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _inflated(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """The content of each gzip member of a stream, in pieces; an empty piece ends a member."""
    rest = stream.read(CHUNK)
    while rest:
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            if piece := member.decompress(rest):
                yield piece
            rest = member.unused_data if member.eof else stream.read(CHUNK)
        rest = rest or stream.read(CHUNK)
        yield b""


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name: value.strip() for name, _, value in pairs}


def records(stream: io.BufferedIOBase) -> Iterator[Record]:
    """Read an archive from start to end, one record in memory at a time."""
    held = bytearray()
    for piece in _inflated(stream):
        if piece:
            held += piece
            continue
        if not held:
            continue
        head_end = held.index(b"\r\n\r\n") + 4
        fields = _fields(bytes(held[:head_end]))
        length = int(fields["Content-Length"])
        block = bytes(held[head_end:head_end + length])
        if len(block) != length or held[head_end + length:] != b"\r\n\r\n":
            raise ValueError(f"{fields['WARC-Record-ID']}: the record is not as long as it says")
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"{fields['WARC-Record-ID']}: the record does not match its digest")
        http_end = block.index(b"\r\n\r\n") + 4
        payload = block[http_end:]
        if fields["WARC-Type"] == "response" and (
                f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["WARC-Payload-Digest"]):
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
        yield Record(fields, _fields(block[:http_end]), payload)
        held.clear()


def _packed(captured: str):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            packed = []
            for page_id, url, html, digest, refers_to in zip(*(rows[c] for c in (
                    "page_id", "url", "html", "digest", "refers_to"))):
                record = pack_record(page_id, url, html.encode(), digest, refers_to, captured)
                # The writer ends each record with the zero byte taken off here.  A gzip member ends in the highest
                # byte of its length; where that is not zero, an empty member follows.
                packed.append((record if record[-1] == 0 else record + _member(b""))[:-1])
            yield pd.DataFrame({"record": packed})

    return pack


def write_archives(pages: DataFrame, path: str, captured: datetime | None = None,
                   min_revisit: int = MIN_REVISIT) -> None:
    """Write every page as a record to compressed archives in the new folder ``path``."""
    html = text_of("html")
    rows = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    repeated = (pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
                .where(F.col("size") >= min_revisit).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    joined = rows.join(materialised(repeated.drop("n"), "repeated-pages"), "digest", "left")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    # Ids travel as text, since pandas has no whole numbers beside NULL.
    packed = joined.select(F.col("page_id").cast("string"), "url", "html", "digest",
                           refers_to.cast("string").alias("refers_to"))
    moment = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # The text writer puts out a string's bytes as they are.
    (packed.mapInPandas(_packed(moment), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _read_files(with_payload: bool):
    def read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in files:
            for content in rows["content"]:
                batch = []
                for record in records(io.BytesIO(content)):
                    fields = record.fields
                    batch.append((
                        fields.get("Page-ID"), fields.get("WARC-Target-URI"), int(record.http["Content-Length"]),
                        fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"],
                        fields.get("Refers-To-Page-ID"), record.payload if with_payload else None))
                    if len(batch) == 1000:
                        yield pd.DataFrame(batch, columns=ARCHIVE_COLUMNS)
                        batch = []
                yield pd.DataFrame(batch, columns=ARCHIVE_COLUMNS)

    return read


ARCHIVE_COLUMNS = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, one row each; a revisit has no payload of its own."""
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInPandas(_read_files(with_payload), "page_id string, url string, payload_bytes long, "
                             "payload_digest string, record_type string, refers_to string, payload binary")
    return rows.withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` and describe every record as read back."""
    path = scratch(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
