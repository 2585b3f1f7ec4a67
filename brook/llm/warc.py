"""WARC archives: writing captures, and putting captures together again.

A capture is a transaction of up to three kinds of records: the request, the
response (or a revisit record, where the same payload is already archived) and
metadata. Requests and metadata name the response in WARC-Concurrent-To. Reading
joins them on that identifier into one nested row a capture.

Records are written with Spark's text sink, whose line separator is the blank
line that ends a WARC record, so a lost task leaves no half-written archive.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_SHARED = 100
"""Payloads of fewer bytes are always stored in full."""
_HEADER_BYTES = 1_000
_END = "\r\n"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes long, http_headers string, payload binary"
)


def _record(kind: Column, record_id: Column, uri: Column, date: Column, media: str, extra: list[Column], block: Column) -> Column:
    """One record without the blank line after it; header columns that are null are left out."""
    headers = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Date: "), date),
        *extra, F.lit(f"Content-Type: {media}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(_END, *headers), F.lit(2 * _END), block)


def capture_id(page_id: Column, mark: Column, kind: str = "response") -> Column:
    """Identifier of a capture's record: the page's id, and a mark that tells captures apart that share one or have none."""
    return F.concat(F.lit("urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(":"), mark, F.lit(f":{kind}"))


def page_of(record_id: Column) -> Column:
    """The page id in a record identifier; null where there is none."""
    return F.regexp_extract(record_id, r"^urn:capture:(-?\d+):", 1).try_cast("long")


def write_captures(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
    request: str | None = None, metadata: str | None = None, date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 64 << 20,
) -> None:
    """Write every page as a capture to gzip-compressed WARC files in ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the lowest id
    is stored and the others become revisit records that refer to it. ``request``
    and ``metadata`` name columns with those records' blocks; rows where they are
    null have no such record. A null payload is empty, a null URL is left out.
    Different pages may share an id or have none; repeated rows are written as often
    as they come. Files hold about ``file_bytes`` before compression.
    """
    text = F.coalesce(F.col(f"`{payload}`").cast("string"), F.lit(""))
    one_line = F.regexp_replace(F.col(f"`{url}`"), r"[\r\n]+", " ")
    rows = pages.select(
        F.col(f"`{page_id}`").alias("id"), one_line.alias("uri"), text.alias("payload"), F.sha2(text, 256).alias("digest"),
        (F.col(f"`{request}`") if request else F.lit(None)).cast("string").alias("request"),
        (F.col(f"`{metadata}`") if metadata else F.lit(None)).cast("string").alias("metadata"),
    )
    rows = rows.withColumn("mark", F.md5(F.to_json(F.struct("uri", "digest", "request", "metadata"))))
    shared = (
        rows.where(F.octet_length("payload") >= SMALLEST_SHARED).groupBy("digest")
        .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "mark"))).alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    rows = rows.join(shared, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first.id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=UTF-8{_END}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(2 * _END),
    )
    when, uri, own = F.lit(date), F.col("uri"), capture_id(F.col("id"), F.col("mark"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))
    first = F.concat(F.lit("WARC-Refers-To: <"), capture_id(F.col("first.id"), F.col("first.mark")), F.lit(">"))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    beside = F.concat(F.lit("WARC-Concurrent-To: <"), own, F.lit(">"))
    records = F.array(
        F.when(F.col("request").isNotNull(), _record(
            F.lit("request"), capture_id(F.col("id"), F.col("mark"), "request"), uri, when, "application/http; msgtype=request",
            [beside], F.col("request"))),
        F.when(again, _record(
            F.lit("revisit"), own, uri, when, "application/http; msgtype=response", [digest, first, profile], http)
        ).otherwise(_record(
            F.lit("response"), own, uri, when, "application/http; msgtype=response", [digest],
            F.concat(http, F.col("payload")))),
        F.when(F.col("metadata").isNotNull(), _record(
            F.lit("metadata"), capture_id(F.col("id"), F.col("mark"), "metadata"), uri, when, "application/warc-fields",
            [beside], F.col("metadata"))),
    )
    mean = pages.agg(F.avg(F.octet_length(F.col(f"`{payload}`").cast("string")))).first()[0] or 0
    kinds = 1 + (request is not None) + (metadata is not None)
    rows.select(F.explode(records).alias("value")).where("value is not null").write.option(
        "lineSep", 2 * _END
    ).option("compression", "gzip").option("maxRecordsPerFile", max(1, int(kinds * file_bytes / (mean + _HEADER_BYTES)))).text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple]:
    """The records of one uncompressed WARC file, in the order of RECORD_SCHEMA, read one at a time."""
    for line in archive:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while header := archive.readline().strip(b"\r\n"):
            name, _, value = header.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        kind = fields.get("warc-type")
        http, payload, full = None, block, size
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http, full = head.decode("utf-8", "replace"), len(payload)
            if kind == "revisit":
                sizes = [line[15:] for line in http.split("\r\n") if line.lower().startswith("content-length:")]
                full = int(sizes[0]) if sizes else None
        ids = [fields[f].strip("<>") if f in fields else None
               for f in ("warc-record-id", "warc-concurrent-to", "warc-refers-to")]
        digest = fields.get("warc-payload-digest")
        yield (ids[0], kind, fields.get("warc-target-uri"), fields.get("warc-date"), ids[1], ids[2],
               digest.partition(":")[2] if digest else None, full, http, payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed WARC files in a folder, one row each."""
    schema = pa.schema([(f.name, pa.int64() if f.name == "payload_bytes" else pa.binary() if f.name == "payload" else pa.string())
                        for f in spark.createDataFrame([], RECORD_SCHEMA).schema])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                held = 0
                archive = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())), 1 << 20)
                for row in parse_records(archive):
                    rows.append(row)
                    held += len(row[-1])
                    if held > 8_000_000:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row a capture: its response or revisit record with all that is concurrent to it.

    Columns: record_id, record_type, target_uri, date, refers_to, payload_digest,
    payload_bytes, http_headers, payload, requests and metadata (arrays, empty where
    there are none) and copies. A capture archived several times under one identifier
    is one row, with the number of times in ``copies``. Requests and metadata without
    their response are left out.
    """
    main = F.col("record_type").isin("response", "revisit", "resource")
    fields = ["record_type", "target_uri", "date", "refers_to", "payload_digest", "payload_bytes", "http_headers", "payload"]
    side = F.struct("record_id", "http_headers", F.col("payload").alias("block"))

    def beside(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("record_type") == kind, side)))

    return (
        records.withColumn("capture", F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")))
        .groupBy(F.col("capture").alias("record_id"))
        .agg(*[F.max(F.when(main, F.col(f))).alias(f) for f in fields], beside("request").alias("requests"),
             beside("metadata").alias("metadata"), F.count(F.when(main, 1)).alias("copies"))
        .where("record_type is not null")
    )
