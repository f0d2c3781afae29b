"""Web pages as WARC archives, and archives read back with their records put together.

``write_archives`` stores each page as the HTTP response it came with, in
chunked transfer framing.  A block above ``segment_bytes`` is cut: the record
keeps the first segment, and continuation records, in this archive or the next
ones, name the record they belong to and their number.  Of equal payloads one
page is stored; the others become revisit records that refer to it.

``read_archives`` undoes this for any number of archives.  Whole records are
decoded where they are read.  Segments are grouped by the identifier of their
origin, ordered by segment number and checked against the total length; only
then is the transfer framing decoded.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.llm.arrow_text import slices

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are always stored, as a revisit record would hardly be smaller.
REVISIT_BYTES = 1_000
#: Longest block of one record, size of an archive, and length of a chunk in the transfer framing.
SEGMENT_BYTES = 16 << 10
ARCHIVE_BYTES = 32 << 20
CHUNK_BYTES = 8 << 10
#: Payload bytes that a task hands on at once.
BATCH_BYTES = 4 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORD = [
    ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("digest", pa.string()), ("refers_to", pa.int64()), ("complete", pa.bool_()), ("payload", pa.binary()),
]
_RECORD_SQL = (
    "record_id string, page_id long, url string, record_type string, digest string, refers_to long, "
    "complete boolean, payload binary"
)
_SEGMENT = [("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("head", pa.binary()), ("block", pa.binary())]
_SEGMENT_SQL = "origin string, number int, total long, head binary, block binary"


# ---------------------------------------------------------------- one record


def frame(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing: the size of each chunk in hexadecimal, the chunk, at last one of size 0."""
    parts = []
    for at in range(0, len(payload), chunk_bytes):
        chunk = payload[at: at + chunk_bytes]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unframe(body: bytes) -> bytes | None:
    """The payload of a framed body, extensions and trailers left out; None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:line]) if line >= 0 else None
        if size is None:
            return None
        length, at = int(size[0], 16), line + 2
        if not length:
            return b"".join(parts)
        if body[at + length: at + length + 2] != b"\r\n":
            return None
        parts.append(body[at: at + length])
        at += length + 2


def payload_of(block: bytes) -> bytes | None:
    """The payload of an HTTP response; None if it can't be decoded."""
    head, found, body = block.partition(END)
    if not found:
        return None
    fields = dict(read_fields(head))
    return unframe(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


def read_fields(head: bytes) -> Iterator[tuple[str, str]]:
    """Names, in lower case, and values of the header fields below the first line."""
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        yield name.decode("utf-8", "replace").strip().lower(), value.decode("utf-8", "replace").strip()


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join([VERSION, head.encode(), b"Content-Length: %d" % len(block), END, block, END])


def page_records(page: dict, date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The record of one page and its continuation records."""
    revisit = page["refers_to"] is not None
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    # a line break in an address would end its header field
    url, other = (u and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", u) for u in (page["url"], page["refers_to_url"]))
    block = _HTTP + (b"\r\n" if revisit else b"Transfer-Encoding: chunked\r\n\r\n" + frame(page["payload"]))
    parts = [block[i: i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": origin,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To-Target-URI": other if revisit else None,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Segment-Number": 1 if len(parts) > 1 else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    yield _record(fields, parts[0])
    for number, part in enumerate(parts[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": origin,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }
        yield _record(fields, part)


def split_records(archive: bytes) -> Iterator[tuple[bytes, dict, bytes]]:
    """Head, header fields and block of each record, by the lengths that the records state."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = archive.find(b"WARC/")
    while 0 <= at < len(archive):
        end = archive.find(END, at)
        if end < 0:
            raise ValueError("the archive ends inside a record's header")
        head = archive[at:end]
        fields = dict(read_fields(head))
        start = end + len(END)
        stop = start + int(fields["content-length"])
        if stop > len(archive):
            raise ValueError("the archive ends inside a record's block")
        yield head, fields, archive[start:stop]
        at = archive.find(b"WARC/", stop)


def _row(fields: dict, block: bytes | None) -> tuple:
    """A record as it is returned; ``block`` is None where segments are missing."""
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:").lower() or None
    payload = payload_of(block) if kind == "response" and block is not None else None
    whole = kind == "revisit" or payload is not None and digest in (None, hashlib.sha1(payload).hexdigest())
    page, refers = (int(fields[f]) if f in fields else None for f in ("page-id", "refers-to-page-id"))
    return fields.get("warc-record-id"), page, fields.get("warc-target-uri"), kind, digest, refers, whole, payload if whole else None


# ------------------------------------------------------------------- archives


def _batch(rows: list[tuple], columns: list) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, (_, t) in zip(values, columns)], [n for n, _ in columns])


def _in_batches(rows: Iterator[tuple], columns: list) -> Iterator[pa.RecordBatch]:
    """Rows whose last value is binary, handed on about ``BATCH_BYTES`` at a time."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 100
        if size > BATCH_BYTES:
            yield _batch(held, columns)
            held, size = [], 0
    yield _batch(held, columns)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages with payload and digest; of equal payloads all but the largest page_id refer to that page."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    other = F.col("page_id") < F.col("first.page_id")
    return rows.join(stored, "digest", "left").select(
        "page_id", "url", "digest",
        F.when(other, F.col("first.page_id")).alias("refers_to"), F.when(other, F.col("first.url")).alias("refers_to_url"),
        F.when(~F.coalesce(other, F.lit(False)), F.col("payload")).alias("payload"),
    )


def write_archives(
    pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files in a new folder.

    A null html is an empty payload.  Repeated rows each get a record; those
    with a null page_id are never referred to.  Control characters and blanks
    in a url are percent-encoded; other columns are left out.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def archive() -> pa.RecordBatch:
            # the writer adds the last line break of the last record
            return pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-2]], pa.binary())], ["archive"])

        for b in slices(batches, "payload", BATCH_BYTES):
            for page in b.to_pylist():
                for record in page_records(page | {"payload": page["payload"] or b""}, date, segment_bytes):
                    if held and size + len(record) > archive_bytes:
                        yield archive()
                        held, size = [], 0
                    held.append(record)
                    size += len(record)
        if held:
            yield archive()

    # one row is one archive, and a file takes one row
    archives = mark_revisits(pages).mapInArrow(run, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("lineSep", "\r\n").option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All response and revisit records of the WARC files in ``folder``, gzipped or not.

    One row per record: record_id, page_id, url, record_type, digest (SHA-1 by the
    header), refers_to (page_id), complete and payload.  A record with missing
    segments, a wrong total length, broken framing or another digest than its
    header states is not complete and has a null payload, as revisits have.
    An archive is read by one task.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for b in batches:
            for content in b.column("content"):
                yield content.as_py()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _row(fields, block)
            for archive in archives(batches)
            for _, fields, block in split_records(archive)
            if fields["warc-type"] in ("response", "revisit") and "warc-segment-number" not in fields
        )
        return _in_batches(rows, _RECORD)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                fields.get("warc-segment-origin-id") or fields["warc-record-id"], int(fields["warc-segment-number"]),
                int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                None if fields["warc-type"] == "continuation" else head, block,
            )
            for archive in archives(batches)
            for head, fields, block in split_records(archive)
            if "warc-segment-number" in fields
        )
        return _in_batches(rows, _SEGMENT)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for b in batches:
                for total, head, parts in zip(*(b.column(c).to_pylist() for c in ("total", "head", "parts"))):
                    if head is None:  # only continuations are left
                        continue
                    numbers, blocks = [p["number"] for p in parts], [p["block"] for p in parts]
                    block = b"".join(blocks)
                    good = numbers == list(range(1, len(numbers) + 1)) and len(block) == total
                    yield _row(dict(read_fields(head)), block if good else None)

        return _in_batches(rows(), _RECORD)

    grouped = files.mapInArrow(segments, _SEGMENT_SQL).groupBy("origin").agg(
        F.max("total").alias("total"), F.max("head").alias("head"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),  # the segments of one record
    )
    return files.mapInArrow(whole, _RECORD_SQL).unionByName(grouped.mapInArrow(joined, _RECORD_SQL))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Size and digest of every record's full payload, that of revisits from the record they refer to.

    ``records`` has page_id, record_type, refers_to, n_bytes and payload_digest.
    """
    stored = records.filter("record_type = 'response'").groupBy("page_id", "payload_digest").agg(F.max("n_bytes").alias("full"))
    stored = stored.select(F.col("page_id").alias("refers_to"), "payload_digest", "full")
    revisits = records.filter("record_type = 'revisit'").join(stored, ["refers_to", "payload_digest"], "left")
    return records.filter("record_type = 'response'").unionByName(
        revisits.withColumn("n_bytes", F.col("full")).select(*records.columns)
    )
