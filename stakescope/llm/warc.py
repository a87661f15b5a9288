"""Web archives: writing captures as WARC records and assembling them again.

Every capture is three records: the HTTP request, the response and metadata.
Request and metadata name the response in ``WARC-Concurrent-To``.  A page whose
payload an earlier page already has is written as a ``revisit``, which keeps the
HTTP header but not the payload.

Spark's text writer ends every row with the blank lines that end a WARC record,
so archives are written like any other table, with the same commit protocol.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm.words import column

END = "\r\n\r\n"
# Bytes of payloads in a file, on average, and those that a reader passes on at a time.
FILE_BYTES, BATCH_BYTES = 64 << 20, 8 << 20
RECORDS = pa.schema(
    [
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
        ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("fields", pa.string()), ("payload", pa.binary()),
    ]
)
RECORDS_DDL = (
    "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_bytes long, payload_digest string, fields string, payload binary"
)


def record_urn(capture: Column, kind: str) -> Column:
    """The identifier of one of a capture's records."""
    return F.concat(F.lit("<urn:capture:"), F.coalesce(capture.cast("string"), F.lit("")), F.lit(f":{kind}>"))


def _record(kind: Column, urn: Column, uri: Column, more: Column, mime: str, block: Column) -> Column:
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), urn,
        F.lit("\r\nWARC-Target-URI: "), uri, more, F.lit(f"\r\nContent-Type: {mime}\r\nContent-Length: "),
    )
    return F.concat(head, F.octet_length(block).cast("string"), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, file_bytes: int = FILE_BYTES) -> None:
    """Write ``page_id, url, html`` as WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest ``page_id`` is a response and the others revisit it.  A null
    html is an empty payload, a null url an empty address; other columns are
    ignored.  Files hold equally many captures, so many that their payloads come to
    ``file_bytes`` on average; each file is one gzip stream.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    digests = pages.select("page_id", F.octet_length("html").alias("size"), F.sha2("html", 256).alias("digest"))
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0]
    per_file = min(10_000, max(1, int(file_bytes / (size or 1))))
    large = digests.where(F.col("size") >= least_bytes)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    # Only numbers meet by payload, where one may be very common; the payloads themselves are dealt out by page.
    repeats = large.join(shared, "digest").where("page_id <> first_id").select("page_id", "first_id").distinct()
    captures = pages.join(repeats, "page_id", "left")

    capture, first = F.col("page_id"), F.col("first_id")
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    answer_id, repeated = record_urn(capture, "response"), first.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(END), F.when(repeated, "").otherwise(F.col("html")),
    )
    about = F.concat(
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2("html", 256),
        F.when(repeated, F.concat(F.lit("\r\nWARC-Refers-To: "), record_urn(first, "response"))).otherwise(""),
    )
    beside = F.concat(F.lit("\r\nWARC-Concurrent-To: "), answer_id)
    asked = F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1"), F.lit(END))
    records = [
        _record(F.lit("request"), record_urn(capture, "request"), uri, beside, "application/http; msgtype=request", asked),
        _record(F.when(repeated, "revisit").otherwise("response"), answer_id, uri, about, "application/http; msgtype=response", http),
        _record(F.lit("metadata"), record_urn(capture, "metadata"), uri, beside, "application/warc-fields",
                F.concat(F.lit("page-id: "), F.coalesce(capture.cast("string"), F.lit("")), F.lit("\r\n"))),
    ]
    rows = captures.select(F.concat_ws(END, *records).alias("value"))
    rows.write.option("maxRecordsPerFile", per_file).text(path, compression="gzip", lineSep=END)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """Records of one archive, plain or compressed, in the order of ``RECORDS``.

    They are unpacked one at a time.  For a response the payload's size and digest are
    taken from the payload itself, for a revisit from what its headers say about the
    full payload.
    """
    archive = io.BytesIO(content) if content[:2] != b"\x1f\x8b" else gzip.GzipFile(fileobj=io.BytesIO(content))
    while archive.readline():
        head = {}
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError("the archive ends within the head of a record")
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block = archive.read(int(head["content-length"]))
        archive.read(len(END))
        kind, size, digest, fields, payload = head["warc-type"], None, None, None, None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            if kind == "revisit":
                told = dict(line.lower().split(b":", 1) for line in http.split(b"\r\n")[1:])
                size, digest = int(told[b"content-length"]), head["warc-payload-digest"].removeprefix("sha256:")
        elif kind == "metadata":
            fields = block.decode("utf-8", "replace")
        links = head.get("warc-concurrent-to"), head.get("warc-refers-to")
        yield head["warc-record-id"], kind, head.get("warc-target-uri"), *links, size, digest, fields, payload


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives below ``path``; without ``payloads`` that column is null."""

    def together(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(RECORDS), RECORDS)], schema=RECORDS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in column(batch, "content"):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record if payloads else (*record[:-1], None))
                    size += len(rows[-1][-1] or b"") + 500
                    if size > BATCH_BYTES:
                        yield together(rows)
                        rows, size = [], 0
                yield together(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt*").load(path)
    return files.select("content").mapInArrow(parse, RECORDS_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id, response, request, metadata``.

    ``response`` is the response or revisit record.  Requests and metadata join
    it through ``concurrent_to``; if a capture has several of a kind, the one
    with the smallest record identifier stays.  A capture without request or
    metadata has null there; requests and metadata without a response give no row.
    """

    def beside(kind: str) -> DataFrame:
        own = records.where(F.col("record_type") == kind)
        return own.groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min(F.struct("record_id", "target_uri", "fields")).alias(kind)
        )

    main = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", F.struct("record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload").alias("response")
    )
    return main.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")
