"""WARC archives of web pages, with an index that is read first.

Pages are written as compressed WARC records, one gzip member each. The index holds each record's
file, offset, length, URL and digest; reading sorts the selected entries by place and fetches records
that lie close together in one request.

* A null page is an empty payload. A page without an id has a record id without a number, and is read
  back without one; other pages never refer to it. A null URL leaves the header out; control characters are escaped.
* Of pages with equal payloads, that with the smallest id is a response; the others are revisit
  records that refer to it. Repeats of that same row are responses too.
* An empty table gives no archive and an empty index.

Archives are opened by the tasks through pyarrow, so the folder can be on any file system it knows
(a shared mount, HDFS, an object store). A file written by a task that is lost later is not in the
index and is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged
from campaignflow.session import new_run_dir

#: Payloads of fewer bytes are always written in full.
MIN_REVISIT_BYTES = 0
ARCHIVE_BYTES = 1 << 30
#: Records in the same stretch of an archive are read by one task; smaller gaps are read over.
STRETCH_BYTES = 8 << 20
GAP_BYTES = 64 << 10
#: A task reads several stretches when there are more than this.
MOST_TASKS = 50_000
RECORD_DATE = "1970-01-01T00:00:00Z"

INDEX = "page_id bigint, url string, digest string, record_type string, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload string, payload_bytes bigint, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the HTTP response, or a revisit with its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    headers += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` from one uncompressed record; a revisit has no payload of its own."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = warc.get("WARC-Refers-To")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if refers_to is None and payload_digest(payload) != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")

    def number(uri: str) -> int | None:
        digits = uri.strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    return {
        "page_id": number(warc["WARC-Record-ID"]),
        "url": warc.get("WARC-Target-URI"),
        "record_type": warc["WARC-Type"],
        "refers_to": None if refers_to is None else number(refers_to),
        "payload": payload.decode() if refers_to is None else None,
        "payload_bytes": int(fields(http)["Content-Length"]),
        "payload_digest": digest,
    }


def write_archives(pages: DataFrame, folder: str, date: str = RECORD_DATE, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return the index of all records."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    long_enough = F.octet_length("html") >= min_revisit_bytes
    originals = pages.where(long_enough).groupBy("sha1").agg(F.min("page_id").alias("original"))
    linked = pages.join(staged(originals, "originals"), "sha1", "left").select(
        "page_id", "url", "html", F.when(long_enough & ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        archive, name, offset = None, "", 0
        for batch in batches:
            entries = []
            for page in batch.to_pylist():
                if archive is None or offset >= ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = page["html"].encode()
                digest = payload_digest(payload)
                record = warc_record(page["page_id"], page["url"], payload, digest, page["refers_to"], date)
                member = gzip.compress(record, 6, mtime=0)
                archive.write(member)
                kind = "response" if page["refers_to"] is None else "revisit"
                entries.append((page["page_id"], page["url"], digest, kind, name, offset, len(member)))
                offset += len(member)
            if entries:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*entries, strict=True), _INDEX_TYPES, strict=True)],
                    ["page_id", "url", "digest", "record_type", "file", "offset", "length"],
                )
        if archive is not None:
            archive.close()

    return staged(linked.mapInArrow(write, INDEX), "index")


_INDEX_TYPES = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())


def byte_ranges(places: list[tuple[int, int]], gap: int = GAP_BYTES) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted (offset, length) places into (start, end, places) ranges over gaps of at most ``gap``."""
    ranges: list[tuple[int, int, list[tuple[int, int]]]] = []
    for offset, length in places:
        if ranges and offset - ranges[-1][1] <= gap:
            start, _, inside = ranges.pop()
        else:
            start, inside = offset, []
        inside.append((offset, length))
        ranges.append((start, offset + length, inside))
    return ranges


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of an archive's index, or any selection of it) points to."""
    # The index is tiny beside the archives, so the number of tasks follows the bytes that they will read.
    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = min(MOST_TASKS, size // STRETCH_BYTES + index.sparkSession.sparkContext.defaultParallelism)
    placed = index.withColumn("stretch", F.floor(F.col("offset") / STRETCH_BYTES)).repartition(tasks, "file", "stretch")
    places = placed.groupBy("file", "stretch").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as archive:
                    for start, end, inside in byte_ranges([(p["offset"], p["length"]) for p in row["places"]]):
                        data = archive.read_at(end - start, start)
                        records = [parse_record(gzip.decompress(data[o - start : o - start + n])) for o, n in inside]
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return places.mapInArrow(read, RECORDS)


_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def archive_pages_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    pages = read_corpus_table(spark, warehouse, "pages", "page_id bigint, url string, html string")
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    index = write_archives(pages, folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
