"""A catalogue of every field in the feed's payloads, whatever their depth."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPE_NAMES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
FIELDS = ["endpoint", "field", "json_type", "n_values", "n_documents", "first_snapshot", "last_snapshot"]


def field_counts(raw: str) -> Counter:
    """How often each (field, type) occurs below the root of a JSON document.

    Of a repeated key only the last value counts. Numbers are read as floats: only their type matters,
    and that way none is too long to read.
    """
    counts: Counter = Counter()
    root = json.loads(raw, parse_int=float)
    waiting = [("", root)] if isinstance(root, dict | list) else []
    while waiting:
        field, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{field}.{key}" if field else key, child) for key, child in value.items()]
        else:
            inner = [(f"{field}[]", child) for child in value]
        counts.update((name, TYPE_NAMES[type(child)]) for name, child in inner)
        waiting += [pair for pair in inner if isinstance(pair[1], dict | list)]
    return counts


def payload_catalog(documents: DataFrame) -> DataFrame:
    """One row per endpoint, field and JSON type: values, documents, and the snapshots they span.

    A field is the path to it: keys joined by dots, with ``[]`` for a step into an array. Nothing but
    the documents themselves says which fields there are, so their depth is not known beforehand, and a
    walk in Python visits each document once. Counts are summed up per batch before they are shuffled.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list] = {}
            for endpoint, snapshot, raw in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for (field, kind), count in field_counts(raw).items():
                    entry = found.setdefault((endpoint, field, kind), [0, 0, snapshot, snapshot])
                    entry[0] += count
                    entry[1] += 1
                    entry[2], entry[3] = min(entry[2], snapshot), max(entry[3], snapshot)
            rows = [dict(zip(FIELDS, (*key, *entry), strict=True)) for key, entry in found.items()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "endpoint string, field string, json_type string, n_values bigint, n_documents bigint, first_snapshot string, last_snapshot string"
    return (
        documents.select("endpoint", "snap_shot_date", "raw")
        .mapInArrow(walk, schema)
        .groupBy("endpoint", "field", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_documents").alias("n_documents"),
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
        )
    )
