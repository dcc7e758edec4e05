"""WARC archives: write page captures with revisits, read them back and assemble transactions.

A capture is three records: the request, the response (or a revisit of an equal
payload) and metadata. Request and metadata name the response they belong to in
WARC-Concurrent-To; assembly joins them through it into one nested row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.storage import shared_path
from moodgrid.sources.tables import read_table

EOL = "\r\n"
END_OF_RECORD = EOL * 2
CAPTURES_PER_FILE = 20_000
RECORD = "type string, record_id string, concurrent_to string, page_id string, refers_to string, uri string, payload_bytes bigint, payload_digest string, payload binary"


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 of the SHA-1: 40 bits at a time through base 32, whose digits are then renamed."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record as text; a field whose value is null is left out."""
    size = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), "\r\n", "  "), F.lit(EOL)) for name, value in fields]
    head = F.concat_ws("", F.lit("WARC/1.1" + EOL), *lines, F.lit("Content-Length: "), size, F.lit(EOL * 2))
    return F.concat(head, block)


def write_archives(pages: DataFrame, path: str, captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write one capture per page (page_id, url, html) as gzipped WARC files under a new folder.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads
    those with the smallest page_id carry it; the others are revisits that refer
    to that page. Pages without an id carry their payload unless one with an id does.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    captures = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("payload"), base32_sha1(html).alias("digest"))
    first = captures.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    captures = captures.join(first, "digest").withColumn("id", F.expr("uuid()"))

    urn = F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(">"))
    part = [F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(f":{name}>")) for name in ("request", "metadata")]
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    common = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", F.col("url")), ("WARC-Page-ID", F.col("page_id"))]
    size = F.octet_length("payload").cast("string")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Content-Length: "), size, F.lit(EOL * 2))
    target = F.coalesce(F.translate(F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1), "\r\n ", "++"), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{EOL * 2}"))
    records = [
        _record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", part[0]), ("WARC-Concurrent-To", urn), *common], request),
        _record(
            [
                ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                ("WARC-Record-ID", urn),
                *common,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                ("WARC-Refers-To-Page-ID", F.when(revisit, F.col("first_id"))),
            ],
            F.when(revisit, head).otherwise(F.concat(head, F.col("payload"))),
        ),
        _record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", part[1]), ("WARC-Concurrent-To", urn), *common], F.concat(F.lit("payloadBytes: "), size, F.lit(EOL))),
    ]
    capture = F.concat_ws(END_OF_RECORD, *records)
    writer = captures.select(capture.alias("value")).write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
    writer.option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def parse_records(stream: io.BufferedIOBase, with_payload: bool) -> Iterator[tuple]:
    """The records of one WARC stream; lengths rule, so a payload may contain anything."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        kind, size, digest, payload = fields.get("warc-type"), None, None, None
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            else:
                sizes = [h.split(b":")[1] for h in head.split(b"\r\n") if h.lower().startswith(b"content-length:")]
                size, digest, payload = int(sizes[0]) if sizes else None, fields.get("warc-payload-digest", "").rpartition(":")[2], None
        names = ("warc-record-id", "warc-concurrent-to", "warc-page-id", "warc-refers-to-page-id", "warc-target-uri")
        yield kind, *map(fields.get, names), size, digest, payload if with_payload else None


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzipped WARC files under ``path``; a file is unpacked as it is read."""
    schema = spark.createDataFrame([], RECORD).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), target, strict=True)], schema=target)

        for files in batches:
            for content in files.column(0):
                rows, held = [], 0
                with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))) as stream:
                    for record in parse_records(stream, with_payload):
                        rows.append(record)
                        held += len(record[-1] or b"")
                        if len(rows) >= 5_000 or held > 1 << 24:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with the request and metadata concurrent to it.

    A capture without request or metadata has null there; records that belong to
    no response are left out.
    """
    fields = F.struct(*records.columns)
    groups = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(F.collect_list(fields).alias("records"))

    def of(*kinds: str) -> Column:
        return F.get(F.filter("records", lambda r: r["type"].isin(*kinds)), F.lit(0))

    nested = groups.select("capture_id", of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))
    return nested.where(F.col("response").isNotNull())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture's payload and kind."""
    path = shared_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = assemble_transactions(read_records(spark, path, with_payload=False))
    answer = F.col("response")
    return captures.select(
        answer["page_id"].cast("bigint").alias("page_id"),
        answer["payload_bytes"].alias("payload_bytes"),
        answer["payload_digest"].alias("payload_digest"),
        answer["type"].alias("record_type"),
        answer["refers_to"].cast("bigint").alias("refers_to"),
        (F.col("request").isNotNull() & F.col("metadata").isNotNull()).alias("complete"),
    )
