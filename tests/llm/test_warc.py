"""Archives written and read back: an exact round trip through the index."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from campaignflow.llm import warc

PAGES = [
    (3, "http://a.example/é?x=1 2", "<html>é𝄞\r\n\r\nWARC/1.1</html>", "f"),
    (1, None, None, None),
    (7, "http://b.example/\r\nX: y", "", "f"),
    (5, "http://c.example/", "<html>é𝄞\r\n\r\nWARC/1.1</html>", "f"),
    (2, "http://d.example/", "long " * 400000, "f"),
    (9, "", "one", "f"),
]
SCHEMA = "page_id bigint, url string, html string, file string"


def test_round_trip(spark, tmp_path):
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    first = {}
    for page, _, html, _ in sorted(PAGES, key=lambda p: p[0]):
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        original = first.setdefault(body, page)
        row = got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(body), digest)
        assert (row.record_type, row.refers_to) == (("response", None) if original == page else ("revisit", original))
        assert row.payload == (body.decode() if original == page else None)
    for entry in index.collect():
        data = (tmp_path / "archives" / entry.file).read_bytes()[entry.offset : entry.offset + entry.length]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")


def test_selected_records_only(spark, tmp_path):
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), folder)
    chosen = warc.read_records(index.where(F.col("url").contains("example/") & (F.col("record_type") == "response")), folder)
    assert sorted(r.page_id for r in chosen.collect()) == [2, 3]
    assert warc.byte_ranges([(0, 10), (10, 5), (100, 5), (9000, 1)], 100) == [(0, 105, [(0, 10), (10, 5), (100, 5)]), (9000, 9001, [(9000, 1)])]


def test_empty_table(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/none")
    assert warc.read_records(index, f"file://{tmp_path}/none").collect() == []


def test_pages_without_an_id(spark, tmp_path):
    folder = f"file://{tmp_path}/archives"
    pages = [(None, "http://a/", "same", "f"), (4, "http://b/", "same", "f"), (None, "http://c/", "own", "f"), (None, "http://d/", "own", "f")]
    found = warc.read_records(warc.write_archives(spark.createDataFrame(pages, SCHEMA), folder), folder).collect()
    assert {r.url: (r.page_id, r.record_type, r.refers_to) for r in found} == {
        "http://a/": (None, "revisit", 4),
        "http://b/": (4, "response", None),
        "http://c/": (None, "response", None),
        "http://d/": (None, "response", None),
    }
