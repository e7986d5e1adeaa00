"""Archives are read back exactly, by index and by a plain pass over the files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from uptimekit.llm import queries, warc
from uptimekit.session import scratch_location
from uptimekit.sources.tables import load_table


def plain_records(pages):
    first = {}
    for page, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, html in pages:
        data = (html or "").encode()
        origin = first.get(html or "", page)
        revisit = page is not None and origin < page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page, len(data), digest, "revisit" if revisit else "response", origin if revisit else None))
    return sorted(out, key=str)


def test_query_over_stored_pages(spark, odd):
    pages = [(r["page_id"], r["html"]) for r in load_table(spark, odd, "pages").collect()]
    assert sorted(map(tuple, queries.page_archive(spark, odd).collect()), key=str) == plain_records(pages)


def test_odd_pages_and_selected_records(spark):
    rows = [(1, "u1", "same"), (2, None, "same"), (3, "u\r\n3", None), (4, "u4", ""), (5, "ü", "ß😀\r\n\r\nx" * 5000), (5, "ü", "other"), (None, "n", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    location = scratch_location(spark, "warc-test")
    index = warc.write_archives(pages, location)
    read = warc.read_records(index, location)
    got = read.select("page_id", "payload_bytes", "digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == plain_records([(p, h) for p, _, h in rows])
    one = warc.read_records(index.where("page_id = 5"), location).collect()
    assert sorted(r["payload"].decode() for r in one) == ["other", "ß😀\r\n\r\nx" * 5000]
    folder = location.removeprefix("file:")
    data = b"".join(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".gz"))
    assert data.count(b"WARC/1.1\r\n") == len(rows)
    big = warc.write_archives(pages.where(F.col("page_id") < 5), scratch_location(spark, "warc-test"), min_revisit_bytes=5)
    assert big.count() == 4
    assert warc.write_archives(pages.limit(0), location).count() == 0


def test_ranges_merge_neighbours_only():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 10**6, 5), ("b", 0, 7), ("b", 20, 7), ("b", 27, warc.MAX_READ_BYTES)]
    assert [*warc.merged_ranges(rows)] == [
        ("a", 0, 15, [0, 1]),
        ("a", 10**6, 5, [2]),
        ("b", 0, 27, [3, 4]),
        ("b", 27, warc.MAX_READ_BYTES, [5]),
    ]


def test_small_index_over_larger_archives_is_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 2000)
    pages = spark.createDataFrame([(i, "u", f"page {i}" * 50) for i in range(200)], "page_id long, url string, html string")
    location = scratch_location(spark, "warc-test")
    index = warc.write_archives(pages, location)
    read = warc.read_records(index, location)
    assert sum(1 for n in read.groupBy(F.spark_partition_id()).count().collect() if n["count"]) > 5
    assert read.select("page_id").distinct().count() == 200
    assert warc.read_records(index.limit(0), location).count() == 0
    assert warc.read_records(index.union(index), location).count() == 400
