"""Archives: exact round trip of every page, and index lookups."""

from __future__ import annotations

import gzip
import hashlib

from workpulse.llm import warc
from workpulse.llm.shared import arrow_address, fresh_folder


def test_round_trip_with_revisits(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    same = "é" * 500
    rows = [(i, f"http://a{i % 3}.example.org/p?q={i}", f"page {i}" * (i * 7), "clash") for i in range(60)]
    rows += [(100 + i, "http://same.example.org/", same, None) for i in range(20)]
    rows += [(200, None, None, None), (201, "http://[odd", "x\r\n\r\ny" * 400, None), (202, "bad\r\nWARC-Type: x" * 90, "", None)]
    rows += [(203, "u", "short", None), (204, "u", "short", None), (205, "u", "z" * 1000, None), (205, "u", "z" * 1000, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    got = warc.archive_round_trip(frame, fresh_folder(spark, "archives")).collect()
    want = []
    for i, _, html, _ in rows:
        raw = (html or "").encode()
        newest = max(p for p, _, h, _ in rows if (h or "") == (html or ""))
        refers = newest if len(raw) >= 1000 and newest != i else None
        want.append((i, len(raw), hashlib.sha1(raw).hexdigest(), "response" if refers is None else "revisit", refers or -1))
    fields = lambda r: (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or -1)
    assert sorted(map(fields, got)) == sorted(want)
    assert warc.archive_round_trip(frame.limit(0), fresh_folder(spark, "archives")).count() == 0


def test_lookup_finds_only_what_is_there(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    captures = spark.createDataFrame([(f"k{i:03}", i, "f", i, 1) for i in range(0, 100, 2)] + [("k010", 1, "f", 777, 1)] * 9, warc.CAPTURE)
    keys = spark.createDataFrame([("k010",), ("k011",), ("a",), ("z",), ("k000",), ("k098",)], "key string")
    found = warc.look_up(warc.index_captures(captures), keys).collect()
    assert sorted((r.key, r.start) for r in found) == [("k000", 0), ("k010", 10)] + [("k010", 777)] * 9 + [("k098", 98)]


def test_records_are_plain_gzip_members():
    record = warc.warc_record(3, "http://x", b"body", hashlib.sha1(b"body").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert gzip.decompress(record + record).count(b"WARC/1.1\r\n") == 2
    assert warc.capture_key("https://www.Example.org:80/a b?q", 5) == "org,example,www)/a%20b?q 5"


def test_pages_that_share_an_id_or_have_none(spark):
    a, b = "a" * 1000, "b" * 1000
    rows = [(1, a), (1, b), (1, "c" * 1000), (2, a), (3, b), (None, a), (None, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'u' AS url", "html")
    got = warc.archive_round_trip(pages, fresh_folder(spark, "archives")).collect()
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    want = [(1, a, 2), (1, b, 3), (1, "c" * 1000, None), (2, a, None), (3, b, None), (None, a, None), (None, "", None)]
    assert {(r.page_id, r.payload_digest, r.refers_to) for r in got} == {(i, digest(t), to) for i, t, to in want}
    assert len(got) == len(rows)


def test_addresses_for_pyarrow():
    given = ["s3a://bucket/a b", "s3n://bucket", "s3://bucket/x", "hdfs://host/x", "file:///tmp/x", "/tmp/s3a"]
    assert [arrow_address(g) for g in given] == ["s3://bucket/a b", "s3://bucket", *given[2:]]
