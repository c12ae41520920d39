"""Writing captures to WARC archives and assembling them again.

A capture is a transaction of several records: the request, the response (or a revisit of
an earlier response with the same payload) and metadata.  They name each other in
WARC-Concurrent-To, by which reading joins them into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000          # smaller payloads are always stored
ARCHIVE_BYTES = 16 << 20      # about how large an archive gets
_LINE = "\r\n"
_END = _LINE * 2
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, type string, concurrent_to array<string>, refers_to string, "
                 "uri string, payload_bytes long, payload_digest string, payload binary, "
                 "fields map<string,string>")


def _record_id(kind: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{kind} "), key))
    parts = [F.substring(digest, start, size)
             for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the two line ends that close it; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_LINE, F.lit("WARC/1.1"), *lines, length), F.lit(_END), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write pages (page_id, url, html) to gzipped WARC files in ``folder``, which must not exist.

    Of equal payloads of at least REVISIT_BYTES bytes only the one with the largest page_id is
    stored; the others become revisits of it.  A null html is an empty payload.  Rows that are
    equal in page_id, url and html are one capture.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    size = F.octet_length("html")
    stored = (keyed.where(size >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select(F.col("digest").alias("_digest"), "first"))
    # Only ids meet here; joined to the pages on the id, many equal payloads stay spread.
    revisits = (keyed.select("page_id", "digest", "url").join(stored, F.col("digest") == F.col("_digest"))
                .where(~F.struct("page_id", "url").eqNullSafe(F.col("first")))
                .select(F.col("page_id").alias("_id"), F.col("url").alias("_url"), "_digest", "first")
                .distinct())
    joined = keyed.join(revisits, F.col("page_id").eqNullSafe(F.col("_id"))
                        & F.col("url").eqNullSafe(F.col("_url"))
                        & (F.col("digest") == F.col("_digest")), "left")

    def key(page: Column, url: Column) -> Column:
        return F.concat_ws(" ", F.coalesce(page.cast("string"), F.lit("-")), F.col("digest"), url)

    own = key(F.col("page_id"), F.col("url"))
    uri = F.regexp_replace("url", r"[\r\n]+", "%20")
    revisit = F.col("first").isNotNull()
    response_id = _record_id("response", own)
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"
                          "Content-Length: "), size.cast("string"), F.lit(_END))
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request", own)),
         ("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Concurrent-To", response_id),
         ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_END}")))
    response = _record(
        [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
         ("WARC-Record-ID", response_id), ("WARC-Date", date), ("WARC-Target-URI", uri),
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
         ("WARC-Profile", F.when(revisit, _PROFILE)),
         ("WARC-Refers-To", F.when(revisit, _record_id(
             "response", key(F.col("first")["page_id"], F.col("first")["url"])))),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(revisit, http).otherwise(F.concat(http, F.col("html"))))
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata", own)),
         ("WARC-Date", date), ("WARC-Concurrent-To", response_id),
         ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_LINE)))
    average = keyed.agg(F.avg(size)).first()[0] or 0
    (joined.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", int(3 * ARCHIVE_BYTES / (average + 1500)) + 1)
     .text(folder))


def _headers(block: bytes) -> list[tuple[str, str]]:
    lines = block.decode("utf-8", "replace").split(_LINE)
    return [(name.strip().lower(), value.strip())
            for name, colon, value in (line.partition(":") for line in lines) if colon]


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one uncompressed archive, as rows of RECORD_SCHEMA."""
    at = 0
    while (at := content.find(b"WARC/1.", at)) >= 0:
        head_end = content.index(b"\r\n\r\n", at)
        listed = _headers(content[at:head_end])
        headers = dict(listed)
        start = head_end + 4
        at = start + int(headers["content-length"])
        kind, fields, payload, size = headers.get("warc-type"), [], None, None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind in ("response", "revisit"):
            http_end = content.find(b"\r\n\r\n", start, at)
            http_end = at if http_end < 0 else http_end
            if kind == "response":
                payload = content[http_end + 4:at]
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            else:
                size = int(dict(_headers(content[start:http_end])).get("content-length", 0))
        elif headers.get("content-type") == "application/warc-fields":
            fields = _headers(content[start:at])
        yield (headers.get("warc-record-id"), kind,
               [v for k, v in listed if k == "warc-concurrent-to"], headers.get("warc-refers-to"),
               headers.get("warc-target-uri"), size, digest, payload, fields)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, gzipped or not; a task holds one at a time."""
    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), pa.string(), pa.int64(),
             pa.string(), pa.binary(), pa.map_(pa.string(), pa.string())]
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored in batch.column("content"):
                content = stored.as_py()
                if content.startswith(b"\x1f\x8b"):
                    content = gzip.decompress(content)
                records = list(parse_archive(content))
                for start in range(0, len(records), 500):
                    columns = zip(*records[start:start + 500], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    archives = spark.read.format("binaryFile").load(folder).select("content")
    return archives.mapInArrow(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, uri, and the nested response, request and metadata.

    Requests and metadata belong to the response or revisit that they name as concurrent, or
    that names them.  A capture without a request or metadata has null there; a record written
    twice counts once.
    """
    answers = F.col("type").isin("response", "revisit")
    # Nested only at the end: payloads that the caller doesn't ask for are never shuffled.
    response = (records.where(answers).withColumnRenamed("record_id", "capture_id")
                .select("capture_id", "uri", "type", "payload_bytes", "payload_digest", "refers_to",
                        "payload").dropDuplicates(["capture_id"]))
    own, other = F.col("record_id"), F.col("other")
    ties = (records.select("record_id", answers.alias("answer"), F.explode("concurrent_to").alias("other"))
            .select(F.when(F.col("answer"), other).otherwise(own).alias("record_id"),
                    F.when(F.col("answer"), own).otherwise(other).alias("capture_id")))
    rest = (records.where(~answers).select("record_id", "type", "uri", "fields").join(ties, "record_id")
            .groupBy("capture_id").agg(
                F.max(F.when(F.col("type") == "request", F.struct("record_id", "uri"))).alias("request"),
                F.first(F.when(F.col("type") == "metadata", F.struct("record_id", "fields")),
                        ignorenulls=True).alias("metadata")))
    return response.join(rest, "capture_id", "left").select(
        "capture_id", "uri", F.struct("type", "payload_bytes", "payload_digest", "refers_to", "payload")
        .alias("response"), "request", "metadata")
