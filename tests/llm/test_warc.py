"""Captures written and read back."""

from __future__ import annotations

import base64
import hashlib

import pytest

from tidepool.llm import warc


@pytest.mark.parametrize("per_file", [warc.CAPTURES_PER_FILE, 2])
def test_round_trip(spark, tmp_path, monkeypatch, per_file):
    """Equal, empty, null and very long payloads, payloads that look like records, odd urls, repeated and missing ids."""
    monkeypatch.setattr(warc, "CAPTURES_PER_FILE", per_file)
    pages = [(9, "http://a.example/x?y#z", "same"), (3, "http://b.example", "same"), (5, None, "same"), (1, "", None), (2, "no url\r\nX: 1", ""),
             (4, "//c/é", "WARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "ü" * 500_000), (7, "u", "\n"), (7, "u", "\n"), (None, "u", "same")]
    spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", warc.F.lit("own")).write.parquet(f"{tmp_path}/pages.parquet")
    got = warc.page_captures(spark, str(tmp_path)).collect()
    first: dict = {}
    for i, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        first.setdefault(html or "", i)
    want, seen = [], set()
    for i, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        data = (html or "").encode()
        new = (html or "") not in seen
        seen.add(html or "")
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if new else "revisit", None if new else first[html or ""]))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_captures_keep_payloads(spark, tmp_path):
    """One nested row for each capture, with its payload; a threshold turns revisits of short payloads off."""
    docs = spark.createDataFrame([(1, "http://a.example/p", "<p>é</p>"), (2, "http://a.example/q", "<p>é</p>")], "page_id int, url string, html string")
    warc.write_captures(docs, f"{tmp_path}/w", least_bytes=100)
    rows = warc.captures(warc.read_records(spark, f"{tmp_path}/w")).collect()
    assert sorted((r.response.target_uri, bytes(r.response.payload).decode(), r.request.target_uri, r.metadata.fields["page-id"]) for r in rows) == [
        ("http://a.example/p", "<p>é</p>", "http://a.example/p", "1"), ("http://a.example/q", "<p>é</p>", "http://a.example/q", "2")]
    lone = warc.read_records(spark, f"{tmp_path}/w").filter("record_type = 'metadata'")
    assert all(r.response is None and r.request is None for r in warc.captures(lone).collect())


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.page_captures(spark, str(tmp_path)).collect() == []
