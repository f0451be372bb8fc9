"""WARC archives written and read as streams of payload chunks.

A payload travels as rows of (record, chunk number, bytes), so neither side ever holds a
long one whole. The reader's rows carry the SHA-1 and length of the payload so far; those
of the last chunk describe the record.

Pages with equal payloads are stored once: the record of the smallest id is a response,
the others are revisits that refer to it and keep only the HTTP header. Every record is
its own gzip member. Only files named by finished tasks are part of the archive.

Results for odd input: a NULL page has an empty payload; if several rows share the smallest
id of a payload, each of them is a response; NULL ids come back as NULL.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm import files
from moodcast.session import stored, work_dir

CHUNK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_ROWS = (
    "file string, record long, page_id long, record_type string, refers_to long, chunk long, data binary, "
    "bytes_so_far long, sha1_so_far string, last boolean"
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _headers(row: dict, written_at: str) -> bytes:
    """WARC and HTTP header of a page; the HTTP header tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['length']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Page-ID: {'' if row['page_id'] is None else row['page_id']}",
        f"WARC-Date: {written_at}",
        "WARC-Target-URI: " + re.sub(r"\s", "%20", row["url"] or ""),
        f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(row['sha1']))}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['length'])}",
    ]
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To-Page-ID: {row['refers_to']}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archive(pages: DataFrame, folder: str, written_at: str, min_bytes: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Writes a record per row of ``pages`` and returns ``path`` and ``n_records`` of each file.

    Payloads of ``min_bytes`` or more are stored once. ``written_at`` is the ISO time
    that the records carry.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("length"))
    copies = rows.where(F.col("length") >= min_bytes).groupBy("sha1").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
    copies = stored(copies.where("n > 1").drop("n"), "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    numbers = F.sequence(F.lit(0), F.when(refers.isNull(), F.greatest(F.ceil(F.col("length") / chunk) - 1, F.lit(0))).otherwise(0).cast("int"))
    piece = F.transform(numbers, lambda i: F.struct(i.alias("chunk"), F.substring("payload", i * chunk + 1, F.lit(chunk)).alias("data")))
    chunks = (
        rows.join(copies, "sha1", "left")
        .select("page_id", "url", "sha1", "length", refers, F.explode(piece).alias("piece"))
        .select("page_id", "url", "sha1", "length", "refers_to", "piece.*")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, packer, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            out = out or files.create(path)
            if row["chunk"] == 0:
                if packer:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(_headers(row, written_at)))
                n += 1
            if row["refers_to"] is None:
                out.write(packer.compress(row["data"]))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return stored(chunks.mapInArrow(write, "path string, n_records long"), "archive-files")


def _header(stream) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_archive(written: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The chunk table of the files named by ``path``: rows of ``CHUNK_ROWS``.

    A revisit is one row without data; its length and digest are those of its header.
    """

    def number(text: str | None) -> int | None:
        return int(text) if text else None

    def records(path: str) -> Iterator[tuple]:
        with files.open_stream(path) as source, gzip.GzipFile(fileobj=source) as stream:
            record = 0
            while stream.readline():  # the version line
                warc = _header(stream)
                stream.readline()  # the HTTP status line
                length = int(_header(stream)["content-length"])
                key = (path, record, number(warc["warc-page-id"]), warc["warc-type"], number(warc.get("warc-refers-to-page-id")))
                if warc["warc-type"] == "revisit":
                    yield *key, 0, None, length, warc["warc-payload-digest"].removeprefix("sha1:"), True
                else:
                    digest, done, n = hashlib.sha1(), 0, 0
                    while done < length or not n:
                        data = stream.read(min(chunk, length - done))
                        if len(data) < min(chunk, length - done):
                            raise ValueError(f"{path} ends inside record {record}")
                        digest.update(data)
                        done += len(data)
                        yield *key, n, data, done, _base32(digest.digest()), done == length
                        n += 1
                    if "sha1:" + _base32(digest.digest()) != warc["warc-payload-digest"]:
                        raise ValueError(f"record {record} of {path} does not match its digest")
                stream.read(4)
                record += 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [field.split()[0] for field in CHUNK_ROWS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        rows, held = [], 0
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            for row in records(path):
                rows.append(row)
                held += len(row[6] or b"") + 100
                if held > 8 * chunk:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    # A given number of partitions keeps Spark from merging these few rows into one task.
    parts = int(written.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written.select("path").repartition(parts, "path").mapInArrow(read, CHUNK_ROWS)


def archived(pages: DataFrame, written_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archives ``pages``, reads the files back and describes each record."""
    written = write_archive(pages, work_dir(pages.sparkSession, "archive"), written_at)
    return read_archive(written).where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("sha1_so_far").alias("payload_digest"), "record_type", "refers_to"
    )
