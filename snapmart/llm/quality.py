"""Quality rules: documents whose statistics lie far outside those of their language and source.

Fixed limits reject very short and very repetitive texts. For the others, a vector of transformed
statistics is compared with a robust centre and covariance of the document's language and source:
the minimum covariance determinant, fitted by concentration steps over all documents. Each step
keeps the closest three quarters of a group and takes their mean and covariance, so that junk does
not shape the estimate that is to reject it. Documents beyond a Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.storage import document_key, stored
from snapmart.llm.words import SPACES, words_of

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

STATISTICS = ("word_length", "symbols", "capitals", "repeats")
# The least spread taken for each statistic. Groups without any symbols or repeats would otherwise
# reject the first document that has one. That of symbols is small enough to reject lists with a
# symbol after every other word.
LEAST_SPREAD = (0.35, 0.05, 0.1, 0.1)
CORE_SHARE = 0.75
STEPS = 4
# Squared distance that one in a million documents exceeds if the statistics are normal
# (chi-squared with four degrees of freedom).
MAX_DISTANCE = 33.4
# Smaller groups give no estimate; their documents pass.
MIN_GROUP = 20

MEASURES = (
    "doc_id long, _key string, lang string, source string, n_words long, word_chars long, n_symbols long,"
    " n_dup_lines long, n_repeat_words long, vector array<double>"
)


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``width`` words (a power of two) that occur twice or more."""
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    ranks = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    span = 1
    while span < width:
        # Ranks of windows twice as long, from pairs of ranks: equal ranks are equal windows.
        pairs = ranks[:-span] * (len(words) + 1) + ranks[span:]
        _, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        span *= 2
    starts = np.flatnonzero(counts[ranks] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _measure(text: str | None) -> tuple:
    text = text or ""
    words = words_of(text)
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = repeated_words(words)
    capitals = sum(word.isupper() and len(word) > 1 for word in words)
    share = max(n_words, MIN_WORDS)
    vector = [word_chars / max(n_words, 1), np.log1p(symbols / share), np.sqrt(capitals / share), np.sqrt(repeats / share)]
    return n_words, word_chars, symbols, len(lines) - len(set(lines)), repeats, vector


def measured(docs: DataFrame) -> DataFrame:
    """The statistics of each document's whole text; a null text has no words."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "vector"]
        for batch in batches:
            found = pd.DataFrame([_measure(text) for text in batch.pop("text")], columns=names, index=batch.index)
            yield pd.concat([batch.astype({"doc_id": "Int64"}), found], axis=1)

    columns = [F.col("doc_id").cast("long"), document_key().alias("_key")]
    columns += [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(*columns, "text").mapInPandas(measure, MEASURES)


def _distance(model: str = "") -> str:
    """Squared Mahalanobis distance of ``vector`` from ``centre`` under the flat ``inverse``."""
    p = len(STATISTICS)
    return " + ".join(
        f"inverse[{i * p + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])" for i in range(p) for j in range(p)
    )


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant ``centre`` and ``inverse`` covariance per language and source."""
    p = len(STATISTICS)
    group = ["lang", "source"]
    floor = np.square(LEAST_SPREAD)

    def inverted(sums: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sums:
            rows = []
            for row in batch.itertuples(index=False):
                spread = np.array(row.products).reshape(p, p) + np.diag(floor)
                rows.append((row.lang, row.source, row.centre, np.linalg.inv(spread).ravel()))
            yield pd.DataFrame(rows, columns=[*group, "centre", "inverse"])

    schema = "lang string, source string, centre array<double>, inverse array<double>"
    # The steps start from the median of each statistic and its least spread.
    medians = F.array(*[F.percentile_approx(F.col("vector")[i], 0.5) for i in range(p)])
    start = F.array(*[F.lit(float(1 / floor[i]) if i == j else 0.0) for i in range(p) for j in range(p)])
    estimates = stored(
        vectors.groupBy(*group).agg(medians.alias("centre"), F.count("*").alias("n")).where(F.col("n") >= MIN_GROUP)
        .select(*group, "centre", start.alias("inverse")),
        "quality-start",
    )
    for _ in range(STEPS):
        apart = vectors.join(estimates, group).select(*group, "vector", F.expr(_distance()).alias("distance"))
        limits = apart.groupBy(*group).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = apart.join(limits, group).where("distance <= limit")
        means = F.array(*[F.avg(F.col("vector")[i]) for i in range(p)])
        products = F.array(
            *[F.coalesce(F.covar_pop(F.col("vector")[i], F.col("vector")[j]), F.lit(0.0)) for i in range(p) for j in range(p)]
        )
        sums = core.groupBy(*group).agg(means.alias("centre"), products.alias("products"))
        estimates = stored(sums.mapInPandas(inverted, schema), "quality-step")
    return estimates


def judged(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each document, a row per input row.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; returns the statistics, ``base_failed``,
    ``distance`` (null where the group is too small for an estimate), ``kept`` and ``_key``, the
    row's ``document_key``. Null languages and sources count as empty names. Null and empty texts
    fail the fixed limits.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measures = stored(measured(docs).withColumn("base_failed", failed), "measures")
    estimates = robust_estimates(measures.where("not base_failed").select("lang", "source", "vector"))
    return (
        measures.join(estimates, ["lang", "source"], "left")
        .withColumn("distance", F.expr(_distance()))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True)))
        .drop("centre", "inverse", "vector")
    )
