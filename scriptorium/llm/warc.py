"""Web pages as WARC archives: a writer, and a sequential reader.

Each record is one gzip member, so a reader can start at any record and holds
only a part of one. The reader decompresses incrementally, takes record
blocks by their content length and verifies the digests of block and payload.

Pages with equal payloads are stored once: the page with the smallest id
becomes a ``response``, the others ``revisit`` records that refer to it.

Rules: a NULL page is an empty payload. Archives are written by the
executors under names of their own, and a list of the finished ones is kept
beside them, so files that a failed task has left are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.runtime import join_groups, prepare, saved

# An archive is closed after this many compressed bytes, the size that the
# WARC standard recommends.
ARCHIVE_BYTES = 1_000_000_000

CHUNK = 65_536

# Records read are handed on in batches of this many bytes, where a record
# counts as its payload and this much for the rest.
BATCH_BYTES = 4_000_000
RECORD_BYTES = 1_000

ID_PREFIX = "<urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters of an address that need no escape in a header.
ADDRESS_SIGNS = "!#$%&'()*+,/:;=?@[]~-._"


def _sha1(*parts: bytes) -> str:
    digest = hashlib.sha1()
    for part in parts:
        digest.update(part)
    return "sha1:" + base64.b32encode(digest.digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which leaves the payload out."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    stored = payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=ADDRESS_SIGNS),
        "WARC-Payload-Digest": _sha1(payload),
        "WARC-Block-Digest": _sha1(head, stored),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(head) + len(stored)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"{ID_PREFIX}{refers_to}>"}
    packer = zlib.compressobj(wbits=31)
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return b"".join(map(packer.compress, (header.encode(), head, stored, b"\r\n\r\n"))) + packer.flush()


class _Member:
    """The decompressed bytes of one gzip member, read a bounded part at a time."""

    def __init__(self, stream: BinaryIO, rest: bytes):
        self.stream, self.rest = stream, rest
        self.unpacker = zlib.decompressobj(wbits=31)
        self.buffer = b""

    def _fill(self) -> bool:
        while not self.unpacker.eof:
            self.rest = self.rest or self.stream.read(CHUNK)
            if not self.rest:
                raise ValueError("the archive ends within a record")
            part = self.unpacker.decompress(self.rest, CHUNK)
            self.rest = self.unpacker.unconsumed_tail or self.unpacker.unused_data
            if part:
                self.buffer += part
                return True
        return False

    def header(self) -> list[str]:
        """Lines up to and without the next empty one."""
        while b"\r\n\r\n" not in self.buffer:
            if not self._fill():
                raise ValueError("a header without an end")
        head, _, self.buffer = self.buffer.partition(b"\r\n\r\n")
        return head.decode("utf-8").split("\r\n")

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in parts."""
        while size:
            if not self.buffer and not self._fill():
                raise ValueError("a block shorter than its content length")
            part, self.buffer = self.buffer[:size], self.buffer[size:]
            size -= len(part)
            yield part

    def finish(self) -> bytes:
        """Check the end of the record; returns what follows the member."""
        while self._fill():
            pass
        if self.buffer != b"\r\n\r\n":
            raise ValueError("a block longer than its content length")
        return self.rest


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive in order, ``intact`` where all stored digests hold."""
    rest = stream.read(CHUNK)
    while rest:
        member = _Member(stream, rest)
        fields = _fields(member.header())
        block = b"".join(member.take(int(fields["content-length"])))
        rest = member.finish() or stream.read(CHUNK)
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"].removeprefix(ID_PREFIX).rstrip(">"),
            "refers_to": fields.get("warc-refers-to", "").removeprefix(ID_PREFIX).rstrip(">") or None,
            "url": fields["warc-target-uri"],
            "payload": None if revisit else payload,
            "payload_bytes": int(_fields(head.decode("latin-1").split("\r\n"))["content-length"]),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "intact": _sha1(block) == fields["warc-block-digest"]
            and (revisit or _sha1(payload) == fields["warc-payload-digest"]),
        }


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, html: str = "html", url: str = "url", id_col: str = "page_id",
                   min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` as archives under ``folder``, a new folder on storage that all executors share.

    Payloads smaller than ``min_revisit_bytes`` are stored every time.
    """
    spark = pages.sparkSession
    prepare(spark)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    keys = {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
    repeated = (
        rows.select("id", *[value.alias(name) for name, value in keys.items()])
        .where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", "size").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    linked = join_groups(rows.withColumns(keys), saved(repeated, "repeated-pages"), ["digest", "size"], "n", "id").select(
        "id", "url", "payload", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        store.create_dir(root, recursive=True)
        archive, name, size, done = None, "", 0, []
        for batch in batches:
            for page_id, address, payload, refers_to in zip(*batch.columns):
                if archive is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = store.open_output_stream(f"{root}/{name}", compression=None)
                    done.append(name)
                packed = record(page_id.as_py(), address.as_py(), payload.as_py(), refers_to.as_py(), date)
                archive.write(packed)
                size += len(packed)
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
        if archive is not None:
            archive.close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["archive"])

    linked.mapInArrow(write, "archive string").write.parquet(f"{folder.rstrip('/')}/finished")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the finished archives of ``folder``; each archive is read by one task."""
    prepare(spark)
    names = spark.read.schema("archive string").parquet(f"{folder.rstrip('/')}/finished")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        for name in (name.as_py() for batch in batches for name in batch.column(0)):
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                records, size = [], 0
                for found in read_records(stream):
                    records.append(found)
                    size += RECORD_BYTES + len(found["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema=RECORD)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema=RECORD)

    return names.repartition(max(1, names.count())).mapInArrow(
        read, "record_type string, record_id string, refers_to string, url string, payload binary, payload_bytes bigint, "
              "payload_digest string, intact boolean")


RECORD = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
])
