"""A content-addressed web archive: payloads stored once, record headers apart.

An archive is a folder of Parquet tables. ``payloads`` holds each distinct payload once, under its
SHA-256 digest. ``headers`` holds what precedes the payload in every WARC record, byte for byte: the
record's own header and that of the HTTP response. Joining them by digest gives the records back.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Smaller payloads are cheaper to repeat than to refer to.
LEAST_REVISIT_BYTES = 100

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages come without their HTTP headers; this one says what is known of the payload.
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archive(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Of records with equal payloads of at
    least 100 bytes, the one with the smallest page id is a response and the others revisit it.
    Repeated rows give records of one type, each with an id of its own. Rows without a page id refer
    to the first that has one; where there is none, they are responses. Line breaks in an address are
    left out, and a null address is written as an empty one. ``captured`` dates the records; it is
    the present time unless given. Other columns are not archived.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    # Record ids are random, so they are written before anything refers to them.
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.uuid(), F.lit(">"))
    records.select(
        "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"), name.alias("record_id")
    ).write.parquet(f"{path}/records")
    records = spark.read.parquet(f"{path}/records")
    records.where(F.col("page_id").isNotNull() & (F.col("bytes") >= LEAST_REVISIT_BYTES)).groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id")).alias("first")
    ).write.parquet(f"{path}/first_records")
    firsts = spark.read.parquet(f"{path}/first_records")

    refers = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    length = F.lit(len(HTTP_HEADER)) + F.when(refers, 0).otherwise(F.col("bytes"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(refers, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(refers, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(refers, F.concat(F.lit("WARC-Refers-To: "), "first.record_id")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    )
    header = F.encode(F.concat(lines, F.lit("\r\n\r\n" + HTTP_HEADER)), "UTF-8")
    records.join(firsts, "digest", "left").select("digest", refers.alias("revisit"), header.alias("header")).write.parquet(
        f"{path}/headers"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every WARC record of an archive in full, as ``record``, with the ``payload`` stored for it.

    The records, one after another in a file, are a WARC file.
    """
    content = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload"))
    joined = spark.read.parquet(f"{path}/headers").join(spark.read.parquet(f"{path}/payloads"), "digest")
    return joined.select(F.concat("header", content, F.lit(b"\r\n\r\n")).alias("record"), "payload")


def _header_bytes(data: Column) -> Column:
    """The length of a header up to its blank line; one character stands for each byte."""
    return F.instr(F.decode(data, "ISO-8859-1"), "\r\n\r\n") - 1


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, parsed from their own bytes.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest``, ``header`` and the full
    ``payload``, for revisits too. A payload that does not match its record's digest fails the read.
    """

    def field(pattern: str) -> Column:
        found = F.regexp_extract("header", rf"\r\n{pattern}", 1)
        return F.when(found != "", found)

    parsed = (
        read_records(spark, path)
        .withColumn("end", _header_bytes(F.col("record")))
        .withColumn("header", F.decode(F.substring("record", F.lit(1), F.col("end")), "UTF-8"))
        .withColumn("content", F.substring("record", F.col("end") + 5, field(r"Content-Length: (\d+)").cast("int")))
        .withColumn("body", F.substring("content", _header_bytes(F.col("content")) + 5, F.octet_length("content")))
        .withColumn("record_type", field(r"WARC-Type: (\w+)"))
        .withColumn("digest", field(r"WARC-Payload-Digest: sha256:(\w+)"))
        .withColumn("payload", F.when(F.col("record_type") == "revisit", F.col("payload")).otherwise(F.col("body")))
    )
    damaged = F.raise_error(F.concat(F.lit("Damaged payload: "), "digest")).cast("binary")
    return parsed.select(
        field(r"WARC-Record-ID: <urn:page:(-?\d+):").cast("long").alias("page_id"),
        field("WARC-Target-URI: ([^\r\n]*)").alias("url"),
        "record_type",
        field(r"WARC-Refers-To: <urn:page:(-?\d+):").cast("long").alias("refers_to"),
        "digest",
        "header",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload"),
    )
