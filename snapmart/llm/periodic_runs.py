"""Runs of words that repeat with a fixed period, such as a phrase generated over and over.

Blocks of B words, B a power of two, are compared with the 2B words after them: the sum of squared
differences at every shift comes from one convolution, and a sum of zero marks a shift at which the
block occurs again. Any run with a period from B to 2B - 1 holds such a block. The shifts found are
then extended to both sides as far as the period lasts. The convolution is a number-theoretic
transform, so sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.words import words_of

# A run is at least this many words long, and at least this many periods.
SHORTEST_RUN = 6
LEAST_PERIODS = 4

# A prime below 2**31 with roots of unity of order 2**27, and one of its generators.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
# Bases of the two fingerprints that compare stretches of words.
BASES = (1_000_003, 998_244_353)
# Texts are worked on together up to this many words; a convolution holds about as many numbers.
WORDS_AT_ONCE = 1 << 18

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _reduced(values: np.ndarray) -> np.ndarray:
    return values - values // np.uint64(PRIME) * np.uint64(PRIME)


def _powers(base: int, count: int) -> np.ndarray:
    """The powers 0, 1, ... of ``base`` modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, _reduced(out * np.uint64(pow(base, len(out), PRIME)))])
    return out[:count]


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        roots = _powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half)
        rows = np.stack([_reduced(a + b), _reduced((a + np.uint64(PRIME) - b) * roots)], axis=2).reshape(rows.shape)
        half //= 2
    return rows


def _inverse(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        roots = _powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half)
        a, b = pairs[:, :, 0], _reduced(pairs[:, :, 1] * roots)
        rows = np.stack([_reduced(a + b), _reduced(a + np.uint64(PRIME) - b)], axis=2).reshape(rows.shape)
        half *= 2
    return _reduced(rows * np.uint64(pow(size, -1, PRIME)))


def _zero_mismatches(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and shifts at which a block of B numbers occurs in its window of 2B, modulo the prime."""
    width = blocks.shape[1]
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:, 0] = blocks[:, 0]
    reversed_blocks[:, width + 1 :] = blocks[:, :0:-1]
    products = _inverse(_reduced(_transform(reversed_blocks) * _transform(windows)))[:, :width]
    squares = np.cumsum(_reduced(windows * windows), axis=1, dtype=np.uint64)
    squares = np.concatenate([np.zeros((len(squares), 1), np.uint64), squares], axis=1)
    own = _reduced(blocks * blocks).sum(axis=1, dtype=np.uint64)[:, None]
    return np.nonzero(_reduced(own + squares[:, width : 2 * width] - squares[:, :width]) == _reduced(products * np.uint64(2)))


class _Stretches:
    """Tells how far two stretches of a sequence agree, from fingerprints of all its prefixes."""

    def __init__(self, numbers: np.ndarray):
        self.size = len(numbers)
        self.powers = [_powers(base, self.size + 1) for base in BASES]
        self.sums = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduced(numbers * powers[:-1]), dtype=np.uint64)])
            for powers in self.powers
        ]

    def _equal(self, start: np.ndarray, end: np.ndarray, shift: np.ndarray) -> np.ndarray:
        same = np.ones(len(start), bool)
        for powers, sums in zip(self.powers, self.sums, strict=True):
            here = _reduced(_reduced(sums[end] - sums[start]) * powers[shift])
            same &= here == _reduced(sums[end + shift] - sums[start + shift])
        return same

    def agreement(self, at: np.ndarray, shift: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it, equal those ``shift`` further on."""
        low = np.zeros(len(at), np.int64)
        high = self.size - shift - at if forward else at.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._equal(at, at + middle, shift) if forward else self._equal(at - middle, at, shift)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _next_same(numbers: np.ndarray) -> np.ndarray:
    """Distance from each number to its next occurrence; very large for the last one."""
    order = np.argsort(numbers, kind="stable")
    distance = np.full(len(numbers), np.iinfo(np.int64).max)
    repeated = numbers[order[1:]] == numbers[order[:-1]]
    distance[order[:-1][repeated]] = (order[1:] - order[:-1])[repeated]
    return distance


def maximal_runs(numbers: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of at most ``longest`` numbers between separators, as (start, end, period).

    ``numbers`` are below the prime; each separator is a number that occurs once.
    """
    distance = _next_same(numbers)
    stretches = None
    found = np.empty((0, 3), np.int64)
    width = 1
    while LEAST_PERIODS * width <= longest:
        # Each word of a block that occurs again within the window has a next occurrence this near.
        near = np.pad(distance < 2 * width, (0, -len(numbers) % width)).reshape(-1, width).all(axis=1)
        starts = np.flatnonzero(near) * width
        padded = np.concatenate([numbers, np.zeros(3 * width, numbers.dtype)]) if len(starts) else numbers
        seeds = []
        at_once = max(1, WORDS_AT_ONCE // width)
        for first in range(0, len(starts), at_once):
            some = starts[first : first + at_once]
            spans = padded[some[:, None] + np.arange(3 * width)]
            rows, shifts = _zero_mismatches(spans[:, :width], spans[:, width:])
            seeds.append(np.stack([some[rows], shifts + width], axis=1))
        if seeds:
            at, period = np.concatenate(seeds).T
            # A seed inside a run with a smaller period would only find that run again.
            reach = np.zeros(len(numbers) + 1, np.int64)
            np.maximum.at(reach, found[:, 0], found[:, 1])
            new = (np.maximum.accumulate(reach)[at] < at + period + width) & (at + period + width <= len(numbers))
            at, period = at[new], period[new]
            stretches = stretches or _Stretches(numbers)
            after = stretches.agreement(at, period, forward=True)
            start, end = at - stretches.agreement(at, period, forward=False), at + after + period
            whole = (after >= width) & (end - start >= np.maximum(SHORTEST_RUN, LEAST_PERIODS * period))
            found = np.concatenate([found, np.stack([start, end, period], axis=1)[whole]])
            # Of several periods of one stretch the smallest counts; it sorts first.
            found = np.unique(found, axis=0)
            found = found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)]] if len(found) else found
        width *= 2
    return found


class _Numbers(dict):
    """Numbers words from 1 on as they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each list of words, as rows (start, length, period), by start and then period."""
    known = _Numbers()
    lengths = np.array([len(words) for words in texts])
    numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.uint64, lengths.sum())
    numbers = np.insert(numbers, np.cumsum(lengths), np.arange(len(texts), dtype=np.uint64) + np.uint64(len(known) + 1))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    runs = maximal_runs(numbers, lengths.max())
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    return [
        np.stack([own[:, 0] - start, own[:, 1] - own[:, 0], own[:, 2]], axis=1)
        for start, own in ((s, runs[a:b]) for s, a, b in zip(starts[:-1], cuts[:-1], cuts[1:], strict=True))
    ]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, of each run only its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every document and collapse each to its first period.

    A run is a longest possible stretch of words in which words one period apart are equal, for the
    smallest such period; it is at least 6 words and 4 periods long. Takes ``doc_id`` (any type) and
    ``text``; other columns are ignored. Returns a row per row, repeated ones too: ``doc_id``,
    ``runs``, an array of (start, length, period) in words by start and then period, and
    ``collapsed``, the text with single spaces and without later periods. Null and empty texts have
    no runs and collapse to an empty text. An empty table gives no row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs = runs_of_texts(texts)
            rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own.tolist()] for own in runs]
            collapsed = [_collapsed(words, own) for words, own in zip(texts, runs, strict=True)]
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(rows, RUNS), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
            )

        for batch in batches:
            ids, texts, first, held = batch.column(0), [], 0, 0
            for row, text in enumerate(batch.column(1)):
                texts.append(words_of(text.as_py()))
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    yield flush(ids[first : row + 1], texts)
                    texts, first, held = [], row + 1, 0
            if texts:
                yield flush(ids[first:], texts)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Takes the result of ``periodic_runs``. Of equally long runs the first counts, then the one with the
    smallest period. Without runs the columns of the longest one are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
