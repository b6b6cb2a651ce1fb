"""URL filtering: host and path rules, and exact blocklist membership by a Bloom filter cascade.

A Bloom filter of the listed keys lets some others through. Since all keys of the corpus are known,
those false positives can be listed too, in a second filter, whose own false positives among the
listed keys go into a third, and so on until none is left. The levels together answer exactly for
every key of the corpus, in a few bits per listed key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.storage import stored

BITS_PER_KEY = 10
HASHES = 7
# Levels are sent to every task, so a list is refused that needs more than this: 400 million keys.
MAX_LEVEL_BYTES = 512 * 2**20

Level = tuple[np.ndarray, int]


def _places(seed: int, bits: int, key: str = "key") -> Column:
    """The bits of a key: two hashes, combined as often as needed."""
    first, second = F.xxhash64(key, F.lit(2 * seed)), F.xxhash64(key, F.lit(2 * seed + 1))
    return F.array(*[F.pmod(first.bitwiseAND(2**40 - 1) + i * second.bitwiseAND(2**40 - 1), F.lit(bits)) for i in range(HASHES)])


def _level(keys: DataFrame, count: int, seed: int) -> Level:
    bits = 64 * math.ceil(count * BITS_PER_KEY / 64)
    if bits // 8 > MAX_LEVEL_BYTES:
        raise ValueError(f"A list of {count} keys is too long for a filter held by every task")
    words = (
        keys.select(F.explode(_places(seed, bits)).alias("bit"))
        .groupBy((F.col("bit") / 64).cast("long").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
        .toPandas()
    )
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["value"].to_numpy()
    return table, bits


def _passing(keys: DataFrame, level: Level, seed: int) -> DataFrame:
    """The keys that a level lets through."""
    shared = keys.sparkSession.sparkContext.broadcast(level[0])

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                places = np.stack(batch.pop("places").to_numpy())
                hits = (shared.value[places >> 6] >> (places & 63)) & 1
                yield batch[hits.all(axis=1)]

    return keys.select("key", _places(seed, level[1]).alias("places")).mapInPandas(test, "key string")


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell listed keys from all others in ``universe``; both have a column ``key``.

    Nulls are left out and repeated keys count once. Without listed keys there are no levels.
    """
    inside = stored(listed.select("key").where("key is not null").distinct(), "listed-keys")
    outside = universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti")
    outside = stored(outside, "other-keys")
    levels: list[Level] = []
    while count := inside.count():
        levels.append(_level(inside, count, len(levels)))
        wrong = stored(_passing(outside, levels[-1], len(levels) - 1), "false-positives")
        inside, outside = wrong, inside
    return levels


def is_listed(df: DataFrame, key: str, levels: list[Level], name: str = "listed") -> DataFrame:
    """Add whether ``key`` is listed, exact for the keys of the cascade's universe; null is not."""
    if not levels:
        return df.withColumn(name, F.lit(False))
    shared = df.sparkSession.sparkContext.broadcast([table for table, _ in levels])

    @F.pandas_udf("boolean")
    def member(places: pd.DataFrame) -> pd.Series:
        depth = np.zeros(len(places), np.int64)
        inside = np.ones(len(places), bool)
        for number, table in enumerate(shared.value):
            at = np.stack(places.iloc[:, number].to_numpy()) if len(places) else np.zeros((0, 1), np.int64)
            inside &= (((table[at >> 6] >> (at & 63)) & 1) == 1).all(axis=1)
            depth += inside
        # A key stops at the first level that rejects it: after an odd number of levels it is listed.
        return pd.Series(depth % 2 == 1)

    columns = [_places(seed, bits, key).alias(f"level_{seed}") for seed, (_, bits) in enumerate(levels)]
    return df.withColumn(name, F.col(key).isNotNull() & member(F.struct(*columns)))


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty for null and where ``://`` is missing."""
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
        .withColumn("host", F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), upper, upper.lower()))
        .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1))
        .drop("_rest")
    )


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (``rule``, ``verdict``); null if none does.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the path starts like
    its own. Rules are a short list, written out as conditions.
    """
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice
