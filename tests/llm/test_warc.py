import hashlib
import uuid

from ledgerline.llm import warc
from ledgerline.session import scratch_path

BIG = "<p>é</p>" * 200
# Made-up pages; one holds what looks like a record of its own.
PAGES = [(1, "http://a/1", BIG), (2, "http://a/2", BIG), (9, None, BIG), (3, "http://a/3", None), (4, "http://a/4", ""),
         (5, "http://a/5\r\nX: y", "small"), (6, "http://a/6", "small"), (7, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
         (8, "u", "x" * 999), (10, "u", "x" * 999), (11, "u", "y" * 1000), (11, "u", "y" * 1000)]


def test_captures_come_back_whole(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = scratch_path(spark, uuid.uuid4().hex)
    warc.write_archives(pages, folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    ids = {c["capture_id"]: int(c["metadata"]["fields"]["page-id"]) for c in captures}
    got = {ids[c["capture_id"]]: c["response"] for c in captures}
    assert len(captures) == len(set(PAGES)) and all(c["request"] for c in captures)
    for page, _, html in PAGES:
        payload, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["type"] == ("revisit" if page in (1, 2) else "response")
        assert r["payload"] == (None if page in (1, 2) else payload)
        assert (ids[r["refers_to"]] if r["refers_to"] else None) == (9 if page in (1, 2) else None)
    empty = scratch_path(spark, uuid.uuid4().hex)
    warc.write_archives(pages.limit(0), empty)
    assert warc.assemble_captures(warc.read_records(spark, empty)).isEmpty()


def test_records_that_the_response_names_belong_to_it(spark):
    rows = [("r1", "response", ["q1"], None, "u", 1, "d", b"x", None), ("q1", "request", [], None, "u", None, None, None, None),
            ("m1", "metadata", ["r1"], None, None, None, None, None, {"a": "b"}), ("r2", "response", [], None, "v", 0, "d", b"", None)]
    got = {c["capture_id"]: c for c in warc.assemble_captures(spark.createDataFrame(rows, warc.RECORD_SCHEMA)).collect()}
    assert got["r1"]["request"]["record_id"] == "q1" and got["r1"]["metadata"]["fields"] == {"a": "b"}
    assert got["r2"]["request"] is None and got["r2"]["metadata"] is None


def test_plain_archives_are_read_too(spark):
    folder = scratch_path(spark, uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder)
    plain = scratch_path(spark, uuid.uuid4().hex)
    spark.read.text(folder, lineSep="\r\n\r\n").coalesce(1).write.text(plain, lineSep="\r\n\r\n")
    kinds = ["record_id", "type", "payload_digest"]
    assert (sorted(map(str, warc.read_records(spark, plain).select(kinds).collect()))
            == sorted(map(str, warc.read_records(spark, folder).select(kinds).collect())))
