"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full sets confirm.

Documents with the same shingle set form one class, and only one set per class goes on. MinHash
samples of a set are cut into bands, and classes that share a band are candidates. The samples are
also folded into a parity bitmap, an odd sketch: the population count of two sketches' XOR
estimates a high similarity closely, so that few full sets have to be fetched and compared.

A group of many near copies shares most bands. Its classes are therefore not paired with one
another: each is compared with two leaders of the band. Where that leaves a band with several
components, its classes are described by how they differ from what most of their neighbourhood
has in common. Close ones are linked through the most central class; for all others, similarity
demands a number of shared differences, and edits are rarely shared. No link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.components import component_labels
from snapmart.llm.storage import document_key, stored
from snapmart.llm.words import mixed, shingle_hashes, words_of

BANDS = 20
ROWS = 4
# 20 bands of 4 samples miss a pair of similarity 0.8 with a chance of 3 in 100,000, one of 0.85
# with a chance of 4 in 10 million.
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8  # of 64 bits
# Sketches estimate with a standard error of about 0.045. Pairs this far below the threshold are
# still confirmed, so that a sketch misses a link no more often than the bands do.
SKETCH_MARGIN = 0.25

# Differences from a neighbourhood, as a share of the set's size, are told apart in steps of 1 / 20.
STEPS = 20
TOP_STEP = 40

SKETCHES = "doc_id long, _key string, n_shingles long, digest binary, bands array<long>, sketch array<long>"

_SEEDS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the sample hash functions over a set, in blocks of the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    seeds = (_SEEDS >> np.uint64(32)).astype(np.uint32)[:, None]
    best = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), 1024):
        # Multiplying by an odd number after the XOR permutes the 32-bit values.
        block = (values[at : at + 1024] ^ seeds) * (seeds | np.uint32(1))
        np.minimum(best, block.min(axis=1), out=best)
    return best.astype(np.uint64)


def _sketch(samples: np.ndarray) -> np.ndarray:
    bits = mixed(samples ^ _SEEDS) % np.uint64(64 * SKETCH_WORDS)
    parity = np.bincount(bits.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _bands(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _shingles(text: str | None, width: int) -> np.ndarray:
    return np.unique(shingle_hashes(words_of(text, lower=True), width))


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """The size, digest, bands and sketch of each document's shingle set."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                shingles = _shingles(text, width)
                if len(shingles):
                    samples = _minhashes(shingles)
                    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    rows.append((len(shingles), digest, _bands(samples), _sketch(samples)))
                else:
                    rows.append((0, None, None, None))
            found = pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "sketch"], index=batch.index)
            yield pd.concat([batch.astype({"doc_id": "Int64"}), found], axis=1)

    return docs.select(F.col("doc_id").cast("long"), document_key().alias("_key"), "text").mapInPandas(sketches, SKETCHES)


def sketch_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets, estimated from their odd sketches."""
    differing = F.aggregate(
        F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    bits = 64.0 * SKETCH_WORDS
    left_over = F.greatest(1 - 2 * differing / F.lit(bits), F.lit(1 / bits))
    return 1 + F.lit(bits / (4.0 * SAMPLES)) * F.log(left_over)


def _alike(percent: int) -> Column:
    """Whether the sizes and sketches of two classes allow the similarity asked for."""
    return (100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")) & (
        sketch_similarity(F.col("a.sketch"), F.col("b.sketch")) >= percent / 100 - SKETCH_MARGIN
    )


def _full_sets(digests: DataFrame, docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of the classes named by ``digest``."""

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for digest, text in batch.itertuples(index=False):
                yield pd.DataFrame({"digest": [digest], "shingles": [_shingles(text, width).view(np.int64)]})

    needed = digests.select("digest").distinct().join(classes, "digest").select("digest", "_key")
    return stored(
        docs.select(document_key().alias("_key"), "text")
        .join(needed, "_key")
        .select("digest", "text")
        .mapInPandas(full_sets, "digest binary, shingles array<long>")
        .dropDuplicates(["digest"]),
        "full-sets",
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return stored(
        pairs.join(sets.select("digest", "shingles").toDF("a", "set_a"), "a")
        .join(sets.select("digest", "shingles").toDF("b", "set_b"), "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared")))
        .select("a", "b"),
        "confirmed-links",
    )


def _sifted(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sizes and sketches allow a link."""
    sketches = classes.select("digest", "n_shingles", "sketch")
    return stored(
        pairs.join(sketches.alias("a"), F.col("a") == F.col("a.digest"))
        .join(sketches.alias("b"), F.col("b") == F.col("b.digest"))
        .where(_alike(percent))
        .select(F.col("a.digest").alias("a"), F.col("b.digest").alias("b")),
        "sifted-pairs",
    )


def _leader_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Each class with the leaders of its bands: the smallest and the largest digest in each."""
    leaders = stored(
        members.groupBy("band").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low != high"),
        "band-leaders",
    )
    pairs = (
        members.join(leaders, "band")
        .select("digest", F.explode(F.array("low", "high")).alias("leader"))
        .where("digest != leader")
        .select(F.least("digest", "leader").alias("a"), F.greatest("digest", "leader").alias("b"))
        .distinct()
    )
    return _sifted(pairs, classes, percent)


def _neighbourhoods(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The classes of bands that hold several components, as (``digest``, ``hood``).

    Classes that share such a band are in one neighbourhood.
    """
    placed = members.join(labels.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "component", F.coalesce("component", "digest")
    )
    apart = stored(
        placed.groupBy("band")
        .agg(F.min("digest").alias("a"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("band", "a"),
        "mixed-bands",
    )
    return component_labels(members.join(apart, "band").select("a", F.col("digest").alias("b"))).toDF("digest", "hood")


def _differences(sets: DataFrame) -> DataFrame:
    """How each class differs from the shingles that over half of its neighbourhood has.

    Takes and returns ``digest``, ``hood`` and ``shingles``, adds the ``difference``.
    """
    sizes = sets.groupBy("hood").agg(F.count("*").alias("classes"))
    common = stored(
        sets.select("hood", F.explode("shingles").alias("shingle"))
        .groupBy("hood", "shingle")
        .count()
        .join(sizes, "hood")
        .where("2 * count > classes")
        .groupBy("hood")
        .agg(F.collect_list("shingle").alias("common")),
        "common-shingles",
    )
    usual = F.coalesce("common", F.array().cast("array<long>"))
    difference = F.concat(F.array_except("shingles", usual), F.array_except(usual, "shingles"))
    return stored(sets.join(common, "hood", "left").withColumn("difference", difference).drop("common"), "differences")


def _links_within(hoods: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Certain links and candidate pairs, (a, b) each, that together connect all similar classes.

    Takes the result of ``_differences``. Let two sets of sizes m and n have differences of sizes
    d and e, of which x are shared. Then they are similar enough exactly if 2 (100 + percent) x is
    at least the sum of their scores, a score being (100 + percent) d - (100 - percent) m. If the
    sum is not positive the two are linked for certain, and so is each of them with the class of
    the lowest score, the centre. Other pairs must share x differences, so that the rarest one they share
    stands before the last x - 1 of either, in order of rarity: only those are joined.
    """
    both, rest = 100 + percent, 100 - percent
    scored = hoods.select("hood", "digest", F.size("shingles").alias("n"), F.size("difference").alias("apart")).withColumn(
        "score", both * F.col("apart").cast("long") - rest * F.col("n")
    )
    centres = stored(scored.groupBy("hood").agg(F.min(F.struct("score", "digest")).alias("centre")), "centres")
    scored = scored.join(centres, "hood").withColumn("outside", F.col("score") + F.col("centre.score") > 0)
    certain = scored.where("not outside and digest != centre.digest").select("digest", "centre.digest").toDF("a", "b")

    each = hoods.select("hood", "digest", F.explode("difference").alias("shingle"))
    repeated = stored(each.groupBy("hood", "shingle").count().where("count > 1"), "repeated-differences")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    ordered = each.join(repeated, ["hood", "shingle"]).groupBy("digest").agg(rarest_first.alias("repeated"))

    # The least score of a partner whose difference is at least ``theirs`` steps of its size, and the
    # number of differences to share with it. Sizes of similar sets are at most ``percent`` apart.
    slope = f"({both} * theirs / {STEPS} - {rest})"
    least = f"n * {slope} * if({slope} > 0, {percent} / 100, 100 / {percent})"
    needed = f"greatest(1, ceil((score + {least}) / {2 * both} - 0.001))"
    joinable = stored(
        scored.join(ordered, "digest")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(TOP_STEP))).alias("theirs"))
        .withColumn("needed", F.expr(needed))
        .where(f"theirs = {TOP_STEP} or needed <= (theirs + 1) * n * 100 / {percent} / {STEPS}")
        # Differences that no other class has come first; they cannot be shared.
        .withColumn("length", F.expr("cast(size(repeated) - needed + 1 as int)"))
        .where("length > 0")
        .select(
            "digest",
            "hood",
            "outside",
            F.expr(f"cast(least({TOP_STEP}, apart * {STEPS} div n) as int)").alias("mine"),
            "theirs",
            F.explode(F.slice("repeated", F.lit(1), F.col("length"))).alias("shingle"),
        ),
        "rare-differences",
    )
    left, right = joinable.where("outside").alias("l"), joinable.alias("r")
    same = [F.col(f"l.{x}") == F.col(f"r.{y}") for x, y in (("hood", "hood"), ("shingle", "shingle"), ("mine", "theirs"), ("theirs", "mine"))]
    candidates = (
        left.join(right, same)
        .where("l.digest < r.digest or (l.digest > r.digest and not r.outside)")
        .select(F.least("l.digest", "r.digest").alias("a"), F.greatest("l.digest", "r.digest").alias("b"))
        .distinct()
    )
    return certain, candidates


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the group) and ``kept`` (whether the row has that id), a row per input row, with
    ``_key``, the row's ``document_key``, and ``_group``, which names its group with or without ids. A set holds the distinct windows of ``width`` words, A-Z
    lower-cased; a shorter text is one window. Null texts and texts without words have empty sets
    and stand alone. Rows with a null id join the groups of their copies but represent none that has
    an id; in a group without any id, ``component_id`` is null and the rows are kept.
    """
    sets = stored(sketched(docs, width), "sketches")
    classes = stored(
        sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by(F.struct("_key", "n_shingles", "bands", "sketch"), "_key").alias("first"),
        )
        .select("digest", "doc_id", "first.*"),
        "shingle-classes",
    )
    members = classes.select("digest", F.explode("bands").alias("band"))
    pairs = _leader_pairs(members, classes, percent)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("digest"))
    links = _confirmed(pairs, _full_sets(paired, docs, classes, width), percent)
    hoods = _neighbourhoods(members, component_labels(links))
    if not hoods.isEmpty():
        described = _differences(_full_sets(hoods, docs, classes, width).join(hoods, "digest"))
        certain, candidates = _links_within(described, percent)
        links = links.unionAll(certain).unionAll(_confirmed(_sifted(candidates, classes, percent), described, percent))
    labels = component_labels(links).withColumnRenamed("node", "digest")
    grouped = labels.join(classes.select("digest", "doc_id"), "digest")
    smallest = stored(grouped.groupBy("component").agg(F.min("doc_id").alias("smallest")), "smallest-ids")
    # Classes without links are their own component.
    named = stored(
        classes.select("digest", "doc_id")
        .join(labels, "digest", "left")
        .join(smallest, "component", "left")
        .select("digest", F.coalesce("smallest", "doc_id").alias("component_id"), F.hex(F.coalesce("component", "digest")).alias("_group")),
        "component-ids",
    )
    return sets.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("doc_id").eqNullSafe(F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))).alias("kept"),
        "_key",
        F.coalesce("_group", "_key").alias("_group"),
    )
