"""Phrases that stand together more often than their parts suggest, counted by dynamic itemset counting.

Texts are dealt into shards that are scanned in turn, round after round. The first round counts all
words. A longer phrase is counted from the scan on after which both its beginning and its end, each
one word shorter, have reached the threshold, and for one full round, so that each shard counts once.
Lengths are thus counted side by side, and phrases with a rare part never.

Tasks tell the phrases to count by two Bloom filters of bounded size, of all phrases that reached the
threshold and of those that did so within the last round. A phrase let through by mistake is counted
in vain. The counts of the last round's scans add up to at most all occurrences of a phrase, and to
all of them once the phrase has been counted for a full round.

Most phrases to count turn out to be rare, so texts become 64-bit keys once, a key per word, and the
scans count keys. Phrases that share a key can only seem too frequent; a last look at the texts
spells out and counts those that are left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.storage import stored
from snapmart.llm.words import mixed, word_hashes

MIN_COUNT = 30
LONGEST_PHRASE = 4
SHARDS = 2
# Bits of a filter for each phrase in it, and at most: 64 MB, beyond which more is counted in vain.
BITS_PER_PHRASE = 32
MAX_FILTER_BITS = 2**29
BITMAP_BITS = 8 * 4096  # of Spark's bitmap functions

# Text worked on at once, and phrases and keys that a task holds before they are passed on.
SPAN_BYTES = 1 << 21
HELD_PHRASES = 400_000
HELD_KEYS = 2_000_000
# Word keys stored in a row, or up to the next end of a phrase, and worked on at once.
ROW_KEYS = 512
SPAN_KEYS = 1 << 18

NO_LANGUAGE = "und"
# Phrases do not reach across these characters; they become full stops, which words cannot hold.
_BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(_BREAKS))


def _first_keys(language: str, words: list[bytes]) -> np.ndarray:
    """A key for each word, which depends on the language, and 0 for full stops."""
    hashes = word_hashes([*words, b"."])
    return np.where(hashes == hashes[-1], np.uint64(0), mixed(hashes + word_hashes([language.encode()])))[:-1]


def _longer_keys(keys: np.ndarray, last_words: np.ndarray) -> np.ndarray:
    """Keys of phrases one word longer, from their keys without the last word and from its own."""
    return mixed(keys * np.uint64(0x9E3779B97F4A7C15) + last_words)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a filter, a power of two of bits in bytes, lets through."""
    places = keys & np.uint64(8 * len(bits) - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of all texts with a full stop wherever phrases end, as (language, words) of bounded size."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for language, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            by_language.setdefault(language, []).append(text.encode())
        for language, parts in by_language.items():
            text = b".".join(parts).translate(_PLAIN) + b"."
            start = 0
            while start < len(text):
                end = text.find(b".", min(start + SPAN_BYTES, len(text) - 1)) + 1
                yield language, text[start:end].replace(b".", b" . ").split()
                start = end


def _keys_by_length(first: np.ndarray, reached: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the keys of the phrases from each word on, and whether all their parts reached the threshold."""
    keys, possible = first, first != 0
    for length in range(1, LONGEST_PHRASE + 1):
        yield keys, possible
        frequent = possible & _has(reached, keys)
        possible = frequent[:-1] & frequent[1:]
        keys = _longer_keys(keys[:-1], first[length:])


def _word_keys(texts: DataFrame) -> DataFrame:
    """The keys of all words, in rows that end where phrases do."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _passages(batches):
            keys = _first_keys(language, words)
            ends = np.flatnonzero(keys == 0) + 1
            cuts = np.unique(ends[np.searchsorted(ends, np.arange(ROW_KEYS, len(keys), ROW_KEYS))])
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in np.split(keys, cuts) if len(row)], pa.binary())], ["keys"])

    return texts.select("lang", "text").mapInArrow(encode, "keys binary")


def _counted_keys(word_keys: DataFrame, first_round: bool, filters: np.ndarray) -> DataFrame:
    """Occurrences of the phrases to count, summed up within each task, as (``length``, ``key``, ``found``)."""
    shared = word_keys.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, recent = shared.value
        held: dict[int, list[np.ndarray]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for length, parts in held.items():
                keys, found = np.unique(np.concatenate(parts), return_counts=True)
                columns = [np.full(len(keys), length, np.int8), keys.view(np.int64), found.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["length", "key", "found"])
            held.clear()

        for batch in batches:
            rows = batch.column(0).to_pylist()
            spans = np.cumsum([len(row) for row in rows]) // (8 * SPAN_KEYS)
            for span in np.unique(spans):
                start, end = np.searchsorted(spans, [span, span + 1])
                fresh = None
                for length, (keys, due) in enumerate(_keys_by_length(np.frombuffer(b"".join(rows[start:end]), np.uint64), reached), 1):
                    if fresh is not None:
                        due = due & (fresh[:-1] | fresh[1:])
                    if length > 1 or first_round:
                        held.setdefault(length, []).append(keys[due])
                    fresh = _has(recent, keys)
                if sum(len(keys) for parts in held.values() for keys in parts) > HELD_KEYS:
                    yield from flush()
        yield from flush()

    return word_keys.mapInArrow(count, "length byte, key long, found long")


def _counted_phrases(texts: DataFrame, reached: np.ndarray) -> DataFrame:
    """Occurrences of the phrases in a filter, summed up within each task, as (``lang``, ``phrase``, ``found``).

    An empty phrase stands for every word.
    """
    shared = texts.sparkSession.sparkContext.broadcast(reached)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for language, tally in tallies.items():
                phrases = pa.array([phrase.decode() for phrase in tally], pa.string())
                columns = [pa.array([language] * len(tally), pa.string()), phrases, pa.array(tally.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "found"])
            tallies.clear()

        for language, words in _passages(batches):
            tally = tallies.setdefault(language, Counter())
            for length, (keys, possible) in enumerate(_keys_by_length(_first_keys(language, words), shared.value), 1):
                if length == 1:
                    tally[b""] += int(possible.sum())
                places = np.flatnonzero(possible & _has(shared.value, keys)).tolist()
                tally.update([b" ".join(words[i : i + length]) for i in places] if length > 1 else [words[i] for i in places])
            if sum(map(len, tallies.values())) > HELD_PHRASES:
                yield from flush()
        yield from flush()

    return texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, found long")


def _filters(frequent: DataFrame, since: int) -> np.ndarray | None:
    """Two filters: of all keys that reached the threshold, and of those that did so from step ``since`` on.

    None where there are none of the latter.
    """
    count, recent = frequent.select(F.count("*"), F.count_if(F.col("reached") >= since)).first()
    if not recent:
        return None
    bits = min(max(BITMAP_BITS, 1 << (count * BITS_PER_PHRASE).bit_length()), MAX_FILTER_BITS)
    place = F.col("key").bitwiseAND(F.lit(bits - 1).cast("long"))
    position = place % BITMAP_BITS
    bitmaps = frequent.groupBy(F.floor(place / BITMAP_BITS).alias("number")).agg(
        F.bitmap_construct_agg(position).alias("all"), F.bitmap_construct_agg(F.when(F.col("reached") >= since, position)).alias("recent")
    )
    filters = np.zeros((2, bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for number, *both in bitmaps.toLocalIterator():
        filters[:, number] = [np.frombuffer(bitmap, np.uint8) for bitmap in both]
    return filters.reshape(2, -1)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS) -> DataFrame:
    """Phrases of up to 4 words that occur ``min_count`` times in a language, as (``lang``, ``phrase``, ``count``).

    Takes ``text`` and ``lang``, null languages being ``und``. The count of the empty phrase is that of all words.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))
    nothing = np.zeros((2, BITMAP_BITS // 8), np.uint8)
    word_keys = [stored(_word_keys(texts.where(shard == number)), "word-keys") for number in range(shards)]
    filters, scans, frequent = nothing, [], []
    while filters is not None or len(scans) < shards:
        step = len(scans)
        found = _counted_keys(word_keys[step % shards], step < shards, nothing if filters is None else filters)
        scans.append(stored(found, "phrase-scans"))
        last_round = reduce(DataFrame.unionAll, scans[-shards:])
        totals = last_round.groupBy("length", "key").agg(F.sum("found").alias("count")).where(F.col("count") >= min_count)
        frequent.append(stored(totals.select("length", "key", F.lit(step).alias("reached")), "frequent-keys"))
        so_far = reduce(DataFrame.unionAll, frequent).groupBy("length", "key").agg(F.min("reached").alias("reached"))
        filters = _filters(so_far.where(F.col("length") < LONGEST_PHRASE), step + 1 - shards)
    everything = _filters(so_far, 0)
    counted = _counted_phrases(texts, (nothing if everything is None else everything)[0])
    return counted.groupBy("lang", "phrase").agg(F.sum("found").alias("count")).where(F.col("count") >= min_count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = 2000) -> DataFrame:
    """The phrases of 2 to 4 words of each language whose parts occur least without each other.

    Takes ``text`` and ``lang``; other columns are ignored. Texts are compared with A to Z in lower
    case; phrases do not reach across punctuation or line ends. A phrase occurs ``a`` times, at least
    ``min_count``. Cut in two, its parts occur ``l`` and ``r`` times; of all cuts the one with the
    smallest ``score``, 2,000,000 a / (l + r) rounded down, counts, then the first. Phrases that lie
    inside a longer one with at least 80% of their occurrences are left out. Returns the ``top`` of each
    language by score, ``a`` and phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, the
    words of the language, and ``score``.

    Null texts count as empty, null languages as ``und``. Repeated rows count repeatedly. An empty
    table gives no row.
    """
    counts = stored(frequent_phrases(docs, min_count), "frequent-phrases")
    candidates = counts.where("contains(phrase, ' ')").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    inner = """flatten(transform(sequence(1, size(words) - 1), i ->
        transform(sequence(2, size(words) - i + 1), n -> array_join(slice(words, i, n), ' '))))"""
    covered = (
        candidates.where("size(words) > 2")
        .select("lang", "a", F.col("phrase").alias("longer"), F.explode(F.expr(inner)).alias("phrase"))
        .where("phrase != longer")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("covered"))
    )
    kept = candidates.join(covered, ["lang", "phrase"], "left").where(
        "covered is null or 100 * cast(covered as decimal(20)) < 80 * cast(a as decimal(20))"
    )
    parts = kept.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).selectExpr(
        "lang", "phrase", "a", "cut", "substring_index(phrase, ' ', cut) as first", "substring_index(phrase, ' ', cut - size(words)) as rest"
    )
    scored = (
        parts.join(counts.selectExpr("lang", "phrase as first", "count as l"), ["lang", "first"])
        .join(counts.selectExpr("lang", "phrase as rest", "count as r"), ["lang", "rest"])
        .withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").selectExpr("lang", "count as n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
