"""Web archives: writing WARC records, reading them back, and assembling captures.

A capture is recorded as several records (the response, the request, metadata) that name the
response in ``WARC-Concurrent-To``.  ``captures`` joins them into one nested row per capture.
Archives are written by Spark's text writer, whose line separator is exactly the record
separator of WARC, so they go to any file system Spark can write to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Bounds the archive that one task holds while reading.
RECORDS_PER_FILE = 3_000
#: Bytes of records that the reader hands on at once.
_BATCH_BYTES = 8 << 20

#: WARC header field of each record column.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "concurrent_to": "WARC-Concurrent-To",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_READ = ", ".join(f"{name} string" for name in FIELDS) + (
    ", http_header string, payload binary, payload_bytes long, payload_sha1 string")


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.pandas_udf(StringType())
def payload_sha1(payloads: pd.Series) -> pd.Series:
    """Bare upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    return payloads.map(lambda text: _base32_sha1(text.encode("utf-8", "surrogatepass")))


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Adds ``payload_bytes``, ``payload_digest`` and ``first_key`` to pages with distinct keys.

    ``first_key`` is the smallest key with the same payload, or null where that is the page
    itself or the payload is shorter than ``least_bytes``.  A null payload counts as empty.
    Where page ids may be missing or repeat, the key is a struct of the id and a row key.
    Payloads are not shuffled on their digest: only keys and digests are, pre-aggregated.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    digests = pages.select(F.col(key).alias("key"), F.octet_length(text).cast("long").alias("payload_bytes"),
                           payload_sha1(text).alias("payload_digest"))
    firsts = digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("key").alias("first_key"))
    marks = digests.join(firsts, "payload_digest", "left").withColumn(
        "first_key", F.when(F.col("first_key") < F.col("key"), F.col("first_key")))
    kept = [c for c in pages.columns if c not in ("payload_bytes", "payload_digest", "first_key")]
    return pages.select(kept).join(marks, pages[key] == marks["key"]).drop("key")


def write_warc(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes records (the columns of ``FIELDS`` and ``block``) as gzipped archives in a new folder.

    Header fields that are null or missing are left out, and line breaks in them become blanks.
    A null block is empty.
    """
    clean = lambda name: F.regexp_replace(F.col(name).cast("string"), r"[\r\n]+", " ")
    block = F.coalesce(F.col("block"), F.lit(""))
    header: list[Column] = [F.concat(F.lit(f"{field}: "), clean(name))
                            for name, field in FIELDS.items() if name in records.columns]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *header, length), F.lit("\r\n\r\n"), block)
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file).text(path)


def parse_warc(archive: io.BufferedIOBase) -> Iterator[dict[str, str | bytes | int | None]]:
    """The records of one uncompressed archive stream, by the lengths that they state."""
    names = {field.lower(): name for name, field in FIELDS.items()}
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        record, length = dict.fromkeys(FIELDS), 0
        while (line := archive.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            if field.strip().lower() == "content-length":
                length = int(value)
            elif field.strip().lower() in names:
                record[names[field.strip().lower()]] = value.strip()
        block = archive.read(length)
        http = (record["content_type"] or "").startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        yield record | {"http_header": head.decode("utf-8", "replace") if http else None, "payload": payload,
                        "payload_bytes": len(payload), "payload_sha1": _base32_sha1(payload)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder of gzipped or plain archives, one row each.

    ``payload`` is the block without its HTTP header; ``payload_bytes`` and ``payload_sha1``
    are taken from it, not from the record's own claims.  An empty folder gives no rows.
    """

    def parsed(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for content in batch["content"]:
                stream = io.BytesIO(content)
                rows, held = [], 0
                for record in parse_warc(gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream):
                    rows.append(record)
                    held += record["payload_bytes"]
                    if held > _BATCH_BYTES or len(rows) >= 5_000:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parsed, _READ)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``request``, ``metadata``.

    A response or revisit is a capture; requests and metadata join it through the record id
    they are concurrent to.  Of several requests (or metadata records) of one capture that with
    the smallest record id is taken.  A missing part is null; a request or metadata record whose
    response is missing still gives a capture.  Other record types take no part.
    """
    columns = records.columns

    def part(*types: str) -> DataFrame:
        name = "response" if "response" in types else types[0]
        own = "record_id" if name == "response" else "concurrent_to"
        rows = records.where(F.col("record_type").isin(*types) & F.col(own).isNotNull())
        if name != "response":
            small = [c for c in columns if c != own]
            rows = rows.groupBy(own).agg(F.min_by(F.struct(*small), "record_id").alias("row")).select(own, "row.*")
        return rows.select(F.col(own).alias("capture_id"), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    joined = part("response", "revisit").join(part("request"), "capture_id", "full").join(
        part("metadata"), "capture_id", "full")
    nested = lambda name: F.when(F.col(f"{name}_record_id").isNotNull(), F.struct(
        *[F.col(f"{name}_{c}").alias(c) for c in columns])).alias(name)
    return joined.select("capture_id", nested("response"), nested("request"), nested("metadata"))
