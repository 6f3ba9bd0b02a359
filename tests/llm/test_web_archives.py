"""Web archives: write, index, look up and read back pages made up for these tests."""

import base64
import hashlib

from dayloom.llm import warc
from dayloom.llm.scratch import Scratch


def test_round_trip(spark):
    rows = [(1, "http://A.example.com/x?q#f", "<p>é</p>"), (2, "http://a.example.com/x?q", "<p>é</p>"), (3, None, None),
            (4, "no url", ""), (5, "https://b.org:8080/\r\n\r\n", "a\r\n\r\nb"), (5, "https://b.org:8080/\r\n\r\n", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string")
    scratch = Scratch(spark, "warc-test")
    folder = scratch.path("archives")
    index = warc.CaptureIndex(scratch.save(warc.write_archives(pages, folder), "entries"), folder, scratch)
    got = sorted(index.read(index.find(pages.select("url"))).collect(), key=lambda r: (r.page_id, r.record_type))
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None), (5, "revisit", 5)
    ]
    for r, (_, url, payload) in zip(got, rows):
        raw = (payload or "").encode()
        assert (r.url, r.payload_bytes) == (url, len(raw))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    one = spark.createDataFrame([("http://a.EXAMPLE.com/x?q",)], "url string")
    assert {r.page_id for r in index.read(index.find(one)).collect()} == {1, 2}


def test_every_payload_of_a_reshuffled_table_is_archived(spark):
    """200 pages share a payload; rows are dealt out anew each time the plan runs."""
    pages = spark.range(230).selectExpr("id % 220 AS page_id", "'u' AS url", "IF(id < 200, 'same', CONCAT('own ', id)) AS payload")
    pages = pages.union(pages.filter("page_id > 210")).repartition(7)
    scratch = Scratch(spark, "warc-test")
    folder = scratch.path("archives")
    index = warc.CaptureIndex(scratch.save(warc.write_archives(pages, folder), "entries"), folder, scratch)
    records = index.read(index.find(pages.select("url"))).collect()
    assert len(records) == pages.count()
    responses = [r.payload.decode() for r in records if r.record_type == "response"]
    assert sorted(responses) == sorted({r.payload for r in pages.collect()})
