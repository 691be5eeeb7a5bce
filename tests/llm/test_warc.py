"""Pages survive a trip through WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from pricepanel.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark, tmp_path):
    pages = [
        (1, "http://a.example/x y", "<p>same</p>", "extra"), (5, None, "<p>same</p>", None), (3, "http://b.example/\n", "<p>same</p>", ""),
        (4, "http://c.example", None, ""), (6, "http://d.example", "", ""), (7, "http://e.example", "grün\r\n\r\nWARC/1.1\r\n\r\n" * 5000, ""),
    ]
    warc.write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "w"))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    found = {int(c["metadata"]["fields"]["page-id"]): c for c in captures}
    assert len(captures) == len(pages)
    response_of = {1: 5, 3: 5, 4: 6}
    for page_id, _, html, _ in pages:
        main = found[page_id]["main"]
        payload = (html or "").encode()
        assert main["payload_bytes"] == len(payload)
        assert main["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page_id]["request"]["concurrent_to"] == main["record_id"]
        if page_id in response_of:
            assert main["type"] == "revisit" and main["payload"] is None
            assert main["refers_to"] == found[response_of[page_id]]["main"]["record_id"]
        else:
            assert main["type"] == "response" and bytes(main["payload"]) == payload


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).count() == 0


def test_other_writers_archives():
    block = b"HTTP/1.1 200 OK\r\n\r\npayload"
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: %d\r\n\r\n" % len(block)
    record = head + block + b"\r\n\r\n"
    assert [r["payload"] for r in warc.parse_archive(gzip.compress(record) * 3)] == [b"payload"] * 3
    with pytest.raises(ValueError, match="cut short"):
        list(warc.parse_archive(record[:-9]))


def test_base32(spark):
    row = spark.range(1).select(warc.base32_sha1(F.lit("abc")).alias("d")).first()
    assert row["d"] == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
