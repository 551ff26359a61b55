"""Web archives: write pages as WARC records, and read archives in byte ranges.

Each record is a gzip member of its own.  Spark's text writer puts the files down,
so that they go to any file system that Spark writes to and only finished tasks
leave files.  That writer ends every row with a separator; a zero byte serves, as
gzip members end with their length, whose last byte is zero below 16 MiB.  A
longer record is followed by an empty member, whose last byte is zero as well.

The reader cuts files into byte ranges, also within one file.  A task looks for the
gzip magic in its range, takes a candidate if it decodes to a WARC header, and owns
the records that start in the range, reading past its end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16_000_000
READ_BYTES = 1 << 20
MOST_TASKS = 50_000  # beyond, a task reads several ranges
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "file string, position long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
_MEMBER = {"wbits": 31, "level": 4}


def _packed(data: bytes) -> bytes:
    compress = zlib.compressobj(**_MEMBER)
    return compress.compress(data) + compress.flush()


def record(number: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record as a gzip member.  ``first`` is the page that has the same
    payload already; the record then refers to it and holds no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if number is None else number}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    member = _packed(head.encode() + b"\r\n" + block + b"\r\n\r\n")
    return member if member[-1] == 0 else member + _packed(b"")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page to archives in ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    smallest id becomes a response and the others revisits of it.  Null html is an
    empty payload.  A null id counts as larger than any other; rows that repeat the
    smallest id are all responses.  Control characters and spaces in addresses are
    percent-encoded.  Other columns are not read.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    prints = pages.select("page_id", F.sha1("html").alias("print"), F.octet_length("html").alias("size"))
    prints = prints.where(F.col("size") >= least_bytes)
    firsts = prints.groupBy("print").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    again = prints.join(firsts, "print").where("page_id is null or page_id > first").select("page_id", "print", "first").distinct()
    pages = pages.withColumn("print", F.sha1("html")).alias("p").join(
        again.alias("a"), F.expr("p.page_id <=> a.page_id and p.print = a.print"), "left"
    ).select("p.page_id", "p.url", "p.html", "a.first")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 200).columns), strict=True)
                members = [record(n, url, html.encode(), first, date)[:-1] for n, url, html, first in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    members = pages.mapInArrow(scan, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").text(path)


def _open(path: str) -> pa.NativeFile:
    files, inner = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return files.open_input_file(inner)


def scan_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Position and content of every WARC member that starts in [start, end)."""
    size = file.size()
    at, base, data = start, start, b""
    while at < end:
        if at - base + len(MAGIC) > len(data):
            file.seek(at)
            base, data = at, file.read(READ_BYTES)
            if len(data) < len(MAGIC):
                return
        found = data.find(MAGIC, at - base)
        if found < 0:
            at = base + len(data) - len(MAGIC) + 1
            if base + len(data) >= size:
                return
            continue
        at = base + found
        if at >= end:
            return
        member = _member(file, at, data[found:])
        if member is None:
            at += 1
        else:
            yield at, member[0]
            at += member[1]


def _member(file: pa.NativeFile, at: int, data: bytes) -> tuple[bytes, int] | None:
    """Content and length of the member at a position, or None if there is none."""
    unpack, parts, used, checked = zlib.decompressobj(wbits=31), [], 0, False
    while True:
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            if checked:
                raise
            return None
        used += len(data) - len(unpack.unused_data)
        if not checked and (unpack.eof or sum(map(len, parts)) >= 5):
            parts, checked = [b"".join(parts)], True
            if not parts[0].startswith(b"WARC/"):
                return None
        if unpack.eof:
            return b"".join(parts), used
        file.seek(at + used)
        data = file.read(READ_BYTES)
        if not data:
            if checked:
                raise ValueError(f"the record at byte {at} is cut off")
            return None


def parse_record(content: bytes) -> tuple:
    """record_type to payload of RECORD_SCHEMA."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[: int(fields.get("Content-Length", len(block)))]
    kind, payload, size = fields.get("WARC-Type"), block, len(block)
    if fields.get("Content-Type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size = int(told[1]) if told and kind == "revisit" else len(payload)
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    strip = lambda x: None if x is None else x.strip("<>")
    return kind, strip(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), strip(fields.get("WARC-Refers-To")), digest, size, payload


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the gzip-compressed WARC files in a folder, with
    RECORD_SCHEMA.

    The digest and size of a payload are computed from it; for revisits, which
    have none, they are those that the record states.  A damaged record raises an
    error.  The files' system must be one that Arrow reads (local, HDFS, S3, GCS).
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.select("path", starts.alias("start"))
    # With a given number Spark doesn't merge these small rows, each of which stands for much work.
    ranges = ranges.repartition(min(max(1, ranges.count()), MOST_TASKS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with _open(name) as file:
                    rows, held = [], 0
                    for at, content in scan_range(file, start, start + range_bytes):
                        rows.append((name, at, *parse_record(content)))
                        held += len(content)
                        if held > READ_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    return ranges.mapInArrow(scan, RECORD_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in RECORD_SCHEMA.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
