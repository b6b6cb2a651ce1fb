"""WARC records: what they hold byte for byte, and what is read back from them."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pytest

from snapmart.llm.web_archive import read_archive, read_records, write_archive
from snapmart.session import fresh_folder

SCHEMA = "page_id long, url string, html string"
PAGE = "<p>é\r\n\r\n</p>" * 12


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the content of one WARC record."""
    head, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert version == "WARC/1.1"
    assert rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


def test_records_are_complete(spark):
    rows = [(5, "http://a/é", PAGE), (3, "http://b/", PAGE), (3, "http://b/", PAGE), (4, "http://c/\r\nX: y", "short"), (7, None, None)]
    path = fresh_folder(spark, "test-archive")
    write_archive(spark.createDataFrame(rows, SCHEMA), path, datetime(2026, 7, 1, 12, tzinfo=UTC))
    records = [parsed(bytes(r.record)) for r in read_records(spark, path).collect()]
    ids = [fields["WARC-Record-ID"] for fields, _ in records]
    assert len(set(ids)) == len(rows)
    for fields, content in records:
        assert fields["WARC-Date"] == "2026-07-01T12:00:00Z"
        assert "X" not in fields
        body = content.split(b"\r\n\r\n", 1)[1]
        if fields["WARC-Type"] == "revisit":
            assert body == b""
            assert fields["WARC-Profile"].endswith("identical-payload-digest")
            assert fields["WARC-Refers-To"] in ids
        else:
            assert fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
    found = sorted((r.page_id, r.record_type, r.refers_to, bytes(r.payload).decode()) for r in read_archive(spark, path).collect())
    assert found == [
        (3, "response", None, PAGE), (3, "response", None, PAGE), (4, "response", None, "short"), (5, "revisit", 3, PAGE), (7, "response", None, ""),
    ]


def test_damaged_payloads_fail_the_read(spark):
    path = fresh_folder(spark, "test-archive")
    write_archive(spark.createDataFrame([(1, "u", "text")], SCHEMA), path)
    digest = hashlib.sha256(b"text").hexdigest()
    spark.createDataFrame([(digest, b"test")], "digest string, payload binary").write.mode("overwrite").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="Damaged payload"):
        read_archive(spark, path).collect()


def test_no_pages_give_no_records(spark):
    path = fresh_folder(spark, "test-archive")
    write_archive(spark.createDataFrame([], SCHEMA), path)
    assert read_archive(spark, path).count() == 0
