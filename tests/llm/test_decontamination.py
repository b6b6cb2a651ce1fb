"""Benchmark items in documents: window ends, and block lookups against comparing everything."""

from __future__ import annotations

import random

import numpy as np

from snapmart.llm.decontamination import RADIUS, SPAN_WORDS, _Fingerprints, _Index


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(count)]


def test_texts_shorter_than_an_item():
    text = words(random.Random(1), 40)
    index = _Index([(7, " ".join(text))])
    assert list(index.matches([" ".join(text[:35])])) == [(0, 7, 0, 40, 31 / 36)]
    assert list(index.matches([None, "", " ".join(text[:20])])) == []


def test_spans_that_end_a_few_words_into_the_next():
    rng = random.Random(2)
    item = words(rng, 40)
    index = _Index([(7, " ".join(item))])
    filler = words(rng, SPAN_WORDS - 20)
    assert [match[:3] for match in index.matches([" ".join(filler + item), " ".join(item[:35])])] == [(0, 7, SPAN_WORDS - 20), (1, 7, 0)]


def test_block_lookups_find_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(3)
    own = rng.integers(0, 2**64, 30, np.uint64)
    flips = [sum(1 << int(bit) for bit in rng.choice(64, rng.integers(0, 12), replace=False)) for _ in range(3000)]
    windows = own[rng.integers(0, 30, 3000)] ^ np.array(flips, np.uint64)
    found = _Fingerprints(own.view(np.uint16).reshape(-1, 4)).near(windows.view(np.uint16).reshape(-1, 4))
    expected = np.argwhere(np.bitwise_count(own[:, None] ^ windows[None]) <= RADIUS)
    assert sorted(map(tuple, found.tolist())) == sorted(map(tuple, expected.tolist())) and len(expected) > 1000
