"""Benchmark decontamination: passages of a test set inside training documents.

A window as long as a benchmark item slides over every document, and each position gets a SimHash:
the majority, per bit, of its words' hashes. Fingerprints of 64 bits are cut into 4 blocks. Two that
differ in at most 7 bits differ in at most one bit of some block, so with every block value listed
together with its 16 neighbours, looking up the blocks finds every window within that radius. Weighted shingle similarity on the words themselves then confirms the candidates.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.storage import document_key, per_process
from snapmart.llm.words import KNOWN_WORDS, LONGEST_KNOWN_WORD

RADIUS = 7
BLOCKS = 4  # of 16 bits
SHINGLE = 5
MIN_SIMILARITY = 0.8
# Items that one pass over the documents looks for; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000
# Words whose windows are fingerprinted in one go, and words of whole texts gathered before that.
SPAN_WORDS = 32_768
# Windows fingerprinted at once, so that their counters stay in the processor's cache.
CACHED_WINDOWS = 2048
GATHERED_WORDS = 500_000

_NEIGHBOURS = np.array([0, *(1 << bit for bit in range(16))], np.uint16)
_WORD = re.compile(r"\w+")

MATCHES = "doc_id long, _key string, item_id long, first_word long, n_words long, similarity double"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and underscores."""
    return [word.encode("utf-8", "replace") for word in _WORD.findall((text or "").lower())]


class _TokenHashes(dict):
    """64-bit hashes, as bytes, of the plain words in each white-space separated token."""

    def __missing__(self, token: str) -> bytes:
        words = [token.lower().encode()] if token.isascii() and token.isalnum() else plain_words(token)
        hashes = b"".join([blake2b(word, digest_size=8).digest() for word in words])
        if len(token) <= LONGEST_KNOWN_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[token] = hashes
        return hashes

    def of_text(self, text: str | None) -> np.ndarray:
        """The 64-bit hash of each plain word of a text."""
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").split())), "<u8")


def _running_sums(hashes: np.ndarray, counter: np.dtype) -> np.ndarray:
    """How often each of the 64 bits is set up to each word, as counters packed into 64-bit numbers.

    Counters overflow into each other in the sums, but differences of two sums are exact over as many
    words as a counter can hold.
    """
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(counter).view(np.uint64)
    sums = np.zeros((len(hashes) + 1, 8, bits.shape[1]), np.uint64)
    for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        for part, counts in enumerate(bits.T):
            np.cumsum(counts[values], out=sums[1:, byte, part])
    return sums.reshape(len(sums), -1)


def _fingerprints(sums: np.ndarray, width: int, left: np.ndarray, counter: np.dtype) -> np.ndarray:
    """SimHashes of the windows of ``width`` words from each word on, as rows of ``BLOCKS`` numbers.

    ``left`` has the words from each one to the end of its text. Windows end there too; those that
    are then too short to be similar to an item have no meaning.
    """
    prints = np.zeros((len(left), 8), np.uint8)
    whole = max(0, min(len(left), len(sums) - width))
    counts = np.empty((min(whole, CACHED_WINDOWS), sums.shape[1]), np.uint64)
    major = np.empty((len(counts), 64), bool)
    for at in range(0, whole, CACHED_WINDOWS):
        to = min(at + CACHED_WINDOWS, whole)
        np.subtract(sums[at + width : to + width], sums[at:to], out=counts[: to - at])
        np.greater(counts[: to - at].view(counter), counter.type(width // 2), out=major[: to - at])
        prints[at:to] = np.packbits(major[: to - at], bitorder="little").reshape(-1, 8)
    short = np.flatnonzero((left < width) & (left >= MIN_SIMILARITY * width))
    counts = (sums[short + left[short]] - sums[short]).view(counter)
    prints[short] = np.packbits(counts > left[short, None] // 2, axis=1, bitorder="little")
    return prints.view(np.uint16)


class _Fingerprints:
    """Fingerprints of the items looked for with one window length, listed by block value."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints.view(np.uint64)[:, 0]
        self.listed = np.zeros((BLOCKS, 1 << 16), bool)
        self.rows, self.first = [], []
        for block in range(BLOCKS):
            values = (prints[:, block, None] ^ _NEIGHBOURS).ravel()
            self.listed[block, values] = True
            self.rows.append(np.argsort(values, kind="stable") // len(_NEIGHBOURS))
            self.first.append(np.searchsorted(np.sort(values), np.arange((1 << 16) + 1)))

    def near(self, windows: np.ndarray) -> np.ndarray:
        """Distinct pairs (row, position) of fingerprints within the radius."""
        # Few windows have any listed block; only those are looked at further.
        listed = self.listed[0].take(windows[:, 0], mode="wrap")
        for block in range(1, BLOCKS):
            listed |= self.listed[block].take(windows[:, block], mode="wrap")
        places = np.flatnonzero(listed)
        windows = windows[places]
        whole = windows.view(np.uint64)[:, 0]
        found = []
        for block in range(BLOCKS):
            at = np.flatnonzero(self.listed[block][windows[:, block]])
            first = self.first[block][windows[at, block]]
            counts = self.first[block][windows[at, block].astype(np.int64) + 1] - first
            spots = np.repeat(at, counts)
            within = np.arange(len(spots)) - np.repeat(np.cumsum(counts) - counts, counts)
            rows = self.rows[block][np.repeat(first, counts) + within]
            close = np.bitwise_count(whole[spots] ^ self.prints[rows]) <= RADIUS
            found.append(np.stack([rows[close], places[spots[close]]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _shingles(words: np.ndarray) -> Counter:
    """The bag of shingles of a passage, given as word hashes."""
    width = min(SHINGLE, len(words))
    values = words.tolist()
    return Counter(tuple(values[i : i + width]) for i in range(len(words) - width + 1))


def weighted_similarity(left: Counter, right: Counter) -> float:
    """Shared over joint weight of two bags of shingles."""
    shared = sum((left & right).values())
    return shared / max(1, sum(left.values()) + sum(right.values()) - shared)


class _Index:
    """Benchmark items by their length in words, which is that of the window they are looked for with."""

    def __init__(self, items: list[tuple[int, str]]):
        self.hashes = _TokenHashes()
        self.items = [(item_id, words) for item_id, text in items if len(words := self.hashes.of_text(text))]
        self.shingles = [_shingles(words) for _, words in self.items]
        by_width = defaultdict(list)
        for place, (_, words) in enumerate(self.items):
            by_width[len(words)].append(place)
        # By the smallest counter that holds the width.
        self.widths: dict[np.dtype, dict[int, tuple[list[int], _Fingerprints]]] = defaultdict(dict)
        for width, places in by_width.items():
            counter = np.min_scalar_type(width)
            sums = [_running_sums(self.items[place][1], counter) for place in places]
            prints = [_fingerprints(of_item, width, np.array([width]), counter) for of_item in sums]
            self.widths[counter][width] = places, _Fingerprints(np.concatenate(prints))

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, float]]:
        """The best match of each item in each text: place of the text, item, first word, words, similarity."""
        gathered: list[np.ndarray] = []
        first = held = 0
        for place, text in enumerate(texts, 1):
            gathered.append(self.hashes.of_text(text))
            held += len(gathered[-1])
            if place == len(texts) or held > GATHERED_WORDS:
                for number, *match in self._search(gathered):
                    yield first + number, *match
                gathered, first, held = [], place, 0

    def _search(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, float]]:
        lengths = [len(words) for words in texts]
        ends = np.cumsum(lengths)
        words = np.concatenate(texts)
        left = np.repeat(ends, lengths) - np.arange(len(words))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for counter, by_width in self.widths.items():
            widths = [width for width in by_width if MIN_SIMILARITY * width <= max(lengths)]
            for start in range(0, len(words) if widths else 0, SPAN_WORDS):
                # Spans overlap by a window less one word, so that every window lies in one of them.
                sums = _running_sums(words[start : start + SPAN_WORDS + max(widths) - 1], counter)
                span = left[start : start + SPAN_WORDS]
                for width in widths:
                    places, fingerprints = by_width[width]
                    for row, spot in fingerprints.near(_fingerprints(sums, width, span, counter)).tolist():
                        if span[spot] < MIN_SIMILARITY * width:
                            continue  # The text ends too soon.
                        place, spot = places[row], start + spot
                        text = int(np.searchsorted(ends, spot, "right"))
                        likeness = weighted_similarity(self.shingles[place], _shingles(words[spot : min(spot + width, ends[text])]))
                        if likeness >= MIN_SIMILARITY and likeness > best.get((text, place), (0.0, 0))[0]:
                            best[text, place] = likeness, spot - int(ends[text]) + len(texts[text])
        for (text, place), (likeness, spot) in best.items():
            yield text, self.items[place][0], spot, len(self.items[place][1]), likeness


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The best match of each benchmark item in each document that holds it.

    Takes documents (``doc_id``, ``text``) and items (``item_id``, ``text``); returns ``doc_id``,
    ``item_id``, ``first_word``, ``n_words``, ``similarity`` and ``_key``, the document's
    ``document_key``. Words are compared in lower case without punctuation. Each distinct length of an item costs one more look at every word. Null texts and items
    without words match nothing; repeated rows each give their matches. The documents are read once
    per 20,000 items, which are all that a task holds of the benchmark.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    texts = docs.select(F.col("doc_id").cast("long"), document_key().alias("_key"), "text")
    found = None
    for number in range(passes):
        block = [tuple(row) for row in items.where(part == number).collect()]

        index_of = per_process(docs.sparkSession, _Index, block)

        def search(batches: Iterator[pd.DataFrame], index_of: Callable[[], _Index] = index_of) -> Iterator[pd.DataFrame]:
            index = index_of()
            for batch in batches:
                names = ["text", "item_id", "first_word", "n_words", "similarity"]
                matches = pd.DataFrame(index.matches(batch["text"].tolist()), columns=names)
                of = batch.iloc[matches.pop("text").astype(int)][["doc_id", "_key"]].astype({"doc_id": "Int64"})
                yield pd.concat([of.reset_index(drop=True), matches.astype({"item_id": "Int64"})], axis=1)

        matches = texts.mapInPandas(search, MATCHES)
        found = matches if found is None else found.unionAll(matches)
    return found
