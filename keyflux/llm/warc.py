"""Writes web pages to WARC files and reads WARC files in parallel byte ranges.

A compressed WARC file is a chain of gzip members, one for each record, without an
index. A reading task gets a byte range, looks for the gzip signature in it, and takes a
find for a record only if it decompresses to a WARC header; the same bytes also occur by
chance inside compressed data. A task owns the records that start in its range and reads
the last one to its end, beyond the range. So each record is read exactly once, however
the files are cut.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.session import materialize

SIGNATURE = b"\x1f\x8b\x08"
CHUNK, BUFFER = 1 << 13, 1 << 22
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def address(path: str) -> str:
    """A path as pyarrow takes it: Spark's names for S3 folders are its own."""
    return re.sub(r"^s3[an]://", "s3://", path)


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(page: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A compressed record: the response itself, or a revisit of page `response` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if response is not None else http + payload
    headers = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid4()}>" if page is None else f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    if response is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{response}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_bytes: int = 0,
) -> DataFrame:
    """Write a record for each page into files under `folder`; returns their `path` and `size`.

    `folder` is a path or address that every executor reaches. Of pages with equal payloads of at
    least `min_bytes` bytes, the one with the greatest key is a response and the others revisit it.
    Null pages have an empty payload. A repeated row is written again, with the same type. Files of
    failed or repeated tasks may stay in the folder; they are not in the result.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        pages[key].cast("long").alias("page"),
        pages[url].alias("url"),
        F.coalesce(pages[html], F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= min_bytes
    # Written out, the digests leave Spark free to split the join at a payload with many copies.
    first = materialize(rows.where(large).groupBy("digest").agg(F.max("page").alias("response")))
    revisits = F.when(large & ~F.col("page").eqNullSafe(F.col("response")), F.col("response"))
    records = rows.join(first, "digest", "left").select("page", "url", "payload", revisits.alias("response"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(address(folder))
        store.create_dir(root, recursive=True)
        name, size = f"{uuid4()}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for record in zip(*(c.to_pylist() for c in batch.columns)):
                    size += out.write(member(*record, date))
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return materialize(records.mapInArrow(run, "path string, size long"))


def records(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records of an open file that start at `start` or later, but before `end`."""
    at = start
    while (at := signature(file, at, end)) < end:
        record, length = decompressed(file, at)
        if length:
            yield record
        at += length or 1


def signature(file: BinaryIO, at: int, end: int) -> int:
    """The next place of the gzip signature before `end`, or `end`."""
    file.seek(at)
    data = file.read(CHUNK)
    while at < end and len(data) >= len(SIGNATURE):
        if (found := data.find(SIGNATURE)) >= 0:
            return min(at + found, end)
        at += len(data) - 2  # the signature may lie across two reads
        data = data[-2:] + file.read(CHUNK)
    return end


def decompressed(file: BinaryIO, at: int) -> tuple[bytes, int]:
    """The WARC record in the gzip member at a place and the member's length; length 0 if there is none."""
    unpack, parts, read = zlib.decompressobj(wbits=31), [], 0
    file.seek(at)
    try:
        while not unpack.eof and (data := file.read(CHUNK)):
            read += len(data)
            parts.append(unpack.decompress(data))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return b"", 0
    except zlib.error:
        return b"", 0
    return b"".join(parts), read - len(unpack.unused_data) if unpack.eof else 0


def parsed(record: bytes) -> dict | None:
    """The columns of `read` for a response or revisit record; None for the other types."""

    def fields(head: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in lines}

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", warc.get(name, ""))
        return found and int(found[1])

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    if warc.get("warc-type") not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    own = warc.get("warc-payload-digest", "").removeprefix("sha1:")
    response = warc["warc-type"] == "response"
    if response and own and own != digest(payload):
        raise ValueError(f"the payload of {warc.get('warc-record-id')} does not have its digest")
    length = len(payload) if response else int(fields(http).get("content-length", 0))
    return {
        "page_id": page("warc-record-id"),
        "url": warc.get("warc-target-uri"),
        "record_type": warc["warc-type"],
        "payload_bytes": length,
        "payload_digest": digest(payload) if response else own,
        "refers_to": page("warc-refers-to"),
        "payload": payload if response else None,
    }


def read(files: DataFrame, range_bytes: int = 64 << 20) -> DataFrame:
    """The response and revisit records of WARC files given by `path` and `size`.

    Each task reads about `range_bytes` of compressed data. A response has its `payload`, whose
    digest is checked; a revisit has the length and digest of the payload that it saw again.
    """
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("start"))
    schema = pa.schema(
        [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in map(str.split, RECORD.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(address(path))
                rows, size = [], 0
                with BufferedReader(store.open_input_file(name), BUFFER) as file:
                    for record in records(file, start, start + range_bytes):
                        if row := parsed(record):
                            rows.append(row)
                            size += len(record)
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A task for each range: they are few small rows, which Spark would else put into one task.
    return ranges.repartitionByRange(max(1, ranges.count()), "path", "start").mapInArrow(run, RECORD)
