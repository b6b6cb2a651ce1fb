"""Files that are not one valid JSON value, and feeds without any document. All texts are made up."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from snapmart.sources import feed

VALID = ['{"matches": []}', ' [1, 2] \n', "null", '"]"', "2.0", '{"a": {"b": [1, "x"]}}']
INVALID = [
    '{"matches": []}]', '{"matches": []}] trailing', '{"matches": []} {"matches": []}', "1, 2", "1] [2", "1], [2",
    '{"matches": [', '{"matches": []},', "]", "[", "junk",
]
FEED = "path string, landed_at timestamp, content string"


def feed_of(spark, texts):
    landed = dt.datetime(2026, 6, 1)
    key = "2026-06-01_10-00"
    return spark.createDataFrame([(f"C{i}/{key}/matches_{key}.json", landed, text) for i, text in enumerate(texts)], FEED)


def test_only_whole_values_are_documents(spark):
    files = feed_of(spark, [*VALID, *INVALID, "", " \n", None])
    assert sorted(r.raw for r in feed.scan_raw_json(spark, files).collect()) == sorted(VALID)
    reasons = {r.path.split("/")[0]: r.reason for r in feed.quarantine_invalid_files(spark, files).collect()}
    first_empty = len(VALID) + len(INVALID)
    assert [reasons.get(f"C{i}") for i in range(first_empty + 2)] == (
        [None] * len(VALID) + ["invalid_json"] * len(INVALID) + ["empty"] * 2
    )
