"""Positions of secrets: fixed formats against plain patterns, and random strings beside overlapping ones.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from snapmart.llm.queries import document_secrets, table
from snapmart.llm.secrets import KINDS, find_secrets, labelled_samples, random_string_model
from tests.helpers import data_root

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
RANDOM = "qX7vKz9RbT2mWp4LsY8nHd3F"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


@pytest.fixture(scope="module")
def model(spark) -> np.ndarray:
    return random_string_model(labelled_samples(table(spark, f"{data_root()}/sf0.01", "documents")))


def test_random_strings_after_overlapping_secrets(spark, model):
    texts = [
        f"token=AKIA{'A1B2' * 4}xyzw and then {RANDOM}",
        f"secret: {'0af3' * 8}.tail {RANDOM} password={'0123456789abcdef' * 2}AKIA{'Z9' * 9} {RANDOM}",
    ]
    for row in find_secrets(spark.createDataFrame([(text,) for text in texts], "text string"), model).collect():
        fixed = [tuple(s) for s in row.secrets if s.kind < KINDS.index("random")]
        assert fixed == plain_spans(row.text)
        assert [row.text[s.start : s.end] for s in row.secrets if s.kind == KINDS.index("random")] == [RANDOM] * row.text.count(RANDOM)


def test_fixed_formats_match_plain_patterns_on_a_whole_table(spark):
    folder = f"{data_root()}/sf0.01"
    texts = {row.doc_id: row.text or "" for row in table(spark, folder, "documents").collect()}
    found = document_secrets(spark, folder)
    assert found.columns[:6] == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for row in found.collect():
        spans = plain_spans(texts[row.doc_id])
        spelled = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(spelled.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(kind == k for _, kind, _ in spans) for k in range(3)]
