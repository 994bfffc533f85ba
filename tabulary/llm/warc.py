"""Web archives (WARC): writing, reading and resolving repeated payloads.

Archives are written and read by Spark's own text source, so they may lie in
any store that Spark reaches. A record ends with two line breaks, which serve
as the source's line separator; gzip keeps each file whole for one reader.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.storage import stored
from tabulary.sources.tables import read_table
from tabulary.workspace import run_dir

END = "\r\n\r\n"
LEAST_BYTES = 100
FILE_RECORDS = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(records: DataFrame, path: str, date: str) -> None:
    """Write records as gzip-compressed WARC 1.1 files under ``path``.

    Takes page_id, url, record_type (response or revisit), payload_bytes,
    payload_digest, refers_to and payload (binary). Every header is written
    afresh; revisits keep length and digest of the full payload in their
    headers and have no body. A null url gives a record without target address.
    """
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("refers_to"))),
        F.when(F.col("record_type") == "revisit", f"WARC-Profile: {REVISIT_PROFILE}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    record = F.concat(F.encode(F.concat(header, F.lit(END)), "UTF-8"), body).cast("string")
    (
        records.select(record.alias("value")).write
        .option("lineSep", END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", FILE_RECORDS).text(path)
    )


def _page(urn: bytes | None) -> int | None:
    return int(urn.strip(b"<>").rpartition(b":")[2]) if urn else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a file's pieces together again, as far as each record's stated length says."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    rows, held, header, parts, missing = [], 0, {}, [], -1
    for batch in batches:
        for value in batch.column(0):
            piece = value.as_py() + END.encode()
            if missing < 0:
                text = piece.lstrip(b"\r\n")
                if not text:
                    continue
                if not text.startswith(b"WARC/"):
                    raise ValueError("malformed archive: a record header was expected")
                header = dict(line.split(b": ", 1) for line in text.strip().split(b"\r\n")[1:])
                parts, missing = [], int(header[b"Content-Length"])
                if missing:
                    continue
                piece = b""
            parts.append(piece)
            missing -= len(piece)
            if missing > 0:
                continue
            payload = b"".join(parts)[: int(header[b"Content-Length"])]
            missing = -1
            rows.append((
                _page(header[b"WARC-Record-ID"]), header.get(b"WARC-Target-URI", b"").decode() or None,
                header[b"WARC-Type"].decode(), int(header[b"X-Payload-Length"]),
                header[b"WARC-Payload-Digest"].rpartition(b":")[2].decode(), _page(header.get(b"WARC-Refers-To")), payload,
            ))
            held += len(payload)
            if held > 4 << 20 or len(rows) > 2000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
    if missing >= 0:
        raise ValueError("malformed archive: the last record is cut short")
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``, with the columns that ``write_archive`` takes."""
    lines = spark.read.schema("value string").option("lineSep", END).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_records, RECORD)


def page_records(pages: DataFrame) -> DataFrame:
    """One response record per page (page_id, url, html); a null page has an empty payload."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    return pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.lit("response").alias("record_type"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"),
        F.lit(None).cast("long").alias("refers_to"), payload.alias("payload"),
    )


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Keep one response per payload and turn its repeats into revisits of it.

    Of the responses with equal digest and length, the one with the smallest
    page_id stays. Payloads under ``least_bytes`` all stay. Revisits that were
    in the input are led to the response that is kept; one whose original is
    not in the archives stays as it is. Records that repeat both page_id and
    payload stay alike. Only headers are shuffled by digest,
    and each digest's smallest id is found before the shuffle, so a payload
    that fills a third of the archives is no hot spot.
    """
    headers = stored(records.drop("payload", "url"), "headers")
    originals = headers.where("record_type = 'response'").groupBy("payload_digest", "payload_bytes").agg(
        F.min("page_id").alias("original")
    ).where(F.col("payload_bytes") >= least_bytes)
    repeats = headers.join(originals, ["payload_digest", "payload_bytes"]).where("page_id <> original")
    keys = ["page_id", "payload_digest", "payload_bytes"]
    return records.join(repeats.select(*keys, "original").distinct(), keys, "left").select(*records.columns, "original").withColumns({
        "record_type": F.when(F.col("original").isNotNull(), "revisit").otherwise(F.col("record_type")),
        "refers_to": F.coalesce("original", "refers_to"),
    }).drop("original")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, write deduplicated archives and report what these hold."""
    date = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    crawl, compact = run_dir(spark, "crawl"), run_dir(spark, "archive")
    write_archive(page_records(read_table(spark, tables_dir, "pages")), crawl, date)
    write_archive(resolve_revisits(read_archive(spark, crawl)), compact, date)
    return read_archive(spark, compact).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
