"""Web pages as WARC archives, and a sequential reader for them.

An archive is a series of gzip members of one record each.  Pages with the
same payload are stored once: the others are `revisit` records that refer to
it.  Archives are written and read by the executors, in the shared folder that
the caller names; pyarrow opens it, be it a mounted disk or an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.session import ship_package

# A task starts another archive beyond this many compressed bytes.
ARCHIVE_BYTES = 512 << 20
CHUNK = 256 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes | None, size: int, payload_digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or its headers alone if it refers to another page."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is None:
        block += payload or b""
    else:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def members(source: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a stream, decompressed piece by piece."""
    rest = b""
    while rest := rest or source.read(CHUNK):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not rest and not (rest := source.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data if member.eof else b""
        yield b"".join(parts)


def parse(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC fields, HTTP fields, payload) of a record, its length and digests verified."""

    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
        return {k.lower(): v.strip() for k, v in pairs}

    head, _, rest = content.partition(b"\r\n\r\n")
    warc = fields(head)
    length = int(warc["content-length"])
    block = rest[:length]
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{warc['warc-record-id']}: the record isn't as long as it says")
    http, _, payload = block.partition(b"\r\n\r\n")
    sums = {"warc-block-digest": block} | ({"warc-payload-digest": payload} if warc["warc-type"] == "response" else {})
    for name, data in sums.items():
        if warc[name] != f"sha1:{digest(data)}":
            raise ValueError(f"{warc['warc-record-id']}: {name} doesn't match")
    return warc, fields(http), payload


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Writes a record for each row of `pages`; (path, records) of every archive.

    Of pages with equal payloads of at least `least_bytes` bytes the one with
    the largest id holds the payload.  A NULL page counts as an empty one.
    Rows that repeat that id and payload all hold it.  The result runs the job
    whenever it is used: store it, and read the archives that it names.
    """
    ship_package(pages.sparkSession)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("sha1").agg(F.max("page").alias("holder"), F.count("*").alias("n")).where("n > 1")
    )
    refers_to = F.when(F.col("page") != F.col("holder"), F.col("holder"))
    planned = rows.join(shared.drop("n"), "sha1", "left").select(
        "page", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        F.octet_length("payload").alias("size"), "sha1", refers_to.alias("refers_to"),
    )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        # Each attempt of a task has names of its own; only finished archives are returned.
        name = f"{base}/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        done, out, path, count = [], None, "", 0

        def close():
            out.close()
            done.append((path, count))

        for batch in source:
            for page, url_, payload_, size, sha1, other in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, count = f"{name}-{len(done):03d}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                sha = base64.b32encode(bytes.fromhex(sha1)).decode()
                out.write(gzip.compress(record(page, url_, payload_, size, sha, other, date), 5, mtime=0))
                count += 1
                if out.tell() > ARCHIVE_BYTES:
                    close()
                    out = None
        if out is not None:
            close()
        paths, counts = [d[0] for d in done], [d[1] for d in done]
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], names=["path", "records"])

    return planned.mapInArrow(batches, "path string, records long")


_READ = pa.schema([
    ("page", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """A row for each record of the archives that `archives.path` names, in one task per archive.

    `payload_bytes` and `payload_digest` are those of the page's whole payload
    for revisits, too; their own `payload` is NULL, as all are without
    `with_payload`.  A damaged record stops the job with its name.
    """
    ship_package(archives.sparkSession)

    def row(content: bytes):
        warc, http, payload = parse(content)
        number = lambda uri: int(n) if (n := uri.rpartition(":")[2].rstrip(">")) else None
        return (
            number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
            int(http["content-length"]), warc["warc-payload-digest"].partition(":")[2],
            number(warc.get("warc-refers-to", "")),
            payload if with_payload and warc["warc-type"] == "response" else None,
        )

    def batch_of(rows):
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _READ, strict=True)], schema=_READ)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in source for p in batch.column(0).to_pylist()):
            with store.open_input_stream(path, compression=None) as archive:
                rows, size = [], 0
                for content in members(archive):
                    rows.append(row(content))
                    size += len(content) * with_payload + 1
                    if len(rows) >= 2000 or size > 32 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(
        batches,
        "page long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )
