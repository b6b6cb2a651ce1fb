"""Secrets in texts: credential formats, and runs of characters that look drawn at random.

Three fixed formats are always reported: a value assigned to a name such as ``password`` or
``api_key``, cloud access keys, and long hexadecimal strings. Other candidates are runs of token
characters. Two character Markov models, one of random strings and one of ordinary words and
identifiers, are trained from labelled samples; a run is a secret where the log-likelihood ratio
of the two is high. All of it is column expressions: no Python runs on the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.spans import let, match_spans

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]+"
ACCESS_LENGTH = 20
# The look behind keeps the search from starting again at every character of a run.
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

TOKEN_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
WIDTH = len(TOKEN_CHARACTERS) + 1  # code 0 stands for any other character

# Shorter runs hold too few transitions to tell a random string from a rare word.
RUN_LENGTH = 16
RUN = r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}+" % RUN_LENGTH

# Natural log of the odds that a run must show. Random runs are far rarer than words, which the
# prior odds of about 1 to 160,000 stand for.
MIN_LOG_RATIO = 12.0

# Weight, in transitions, of a character's overall frequency against the transitions counted.
BACK_OFF = 10.0

# Bound on the documents from which labelled samples are drawn.
SAMPLE_DOCUMENTS = 300
SAMPLE_PARTITIONS = 16


def _codes(token: Column) -> Column:
    """Character codes of a token: 1 to 68 by place in TOKEN_CHARACTERS, else 0."""
    return F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(TOKEN_CHARACTERS)))


def random_string_model(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character transitions, from labelled samples.

    ``samples`` has ``token`` (string) and ``is_random`` (boolean); rows with a null in either are
    left out. Returns, for each pair of character codes, the log of the transition's probability
    in random strings over that in ordinary ones. Rare transitions lean on how often their second
    character occurs in the class at all; a class without samples is uniform. The transition counts, at most two tables of 69 x 69, are all that reaches
    the driver.
    """
    codes = samples.where("token is not null and is_random is not null").select("is_random", _codes(F.col("token")).alias("codes"))
    pairs = codes.where(F.size("codes") > 1).select(
        "is_random",
        F.explode(
            F.expr(f"transform(sequence(1, size(codes) - 1), i -> codes[i - 1] * {WIDTH} + codes[i])")
        ).alias("pair"),
    )
    counts = np.zeros((2, WIDTH * WIDTH))
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[int(row["is_random"]), row["pair"]] += row["count"]
    counts = counts.reshape(2, WIDTH, WIDTH)
    characters = counts.sum(axis=1, keepdims=True) + 1
    expected = BACK_OFF * characters / characters.sum(axis=2, keepdims=True)
    logs = np.log((counts + expected) / (counts.sum(axis=2, keepdims=True) + BACK_OFF))
    return (logs[1] - logs[0]).ravel()


def log_ratio(token: Column, model: np.ndarray) -> Column:
    """How much likelier the random-string model makes a token than the ordinary one, as a log."""
    table = F.lit(model)
    return let(
        _codes(token),
        lambda codes: F.aggregate(
            F.slice(codes, 2, F.size(codes)),
            F.struct(F.get(codes, F.lit(0)).alias("last"), F.lit(0.0).alias("sum")),
            lambda state, code: F.struct(
                code.alias("last"), (state["sum"] + F.get(table, state["last"] * WIDTH + code)).alias("sum")
            ),
            lambda state: state["sum"],
        ),
    )


def labelled_samples(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled training tokens (``token``, ``is_random``) from a bounded sample of documents.

    The ``max_documents`` documents with the smallest text hashes are used. Ordinary tokens are
    their words outside the fixed secret formats, numbers included, and words joined as
    identifiers, paths and addresses are. Random strings are digests of those words, written as hexadecimal and as base 64,
    so that a corpus without any secret trains the same model.
    """
    sample = (
        docs.select(F.coalesce("text", F.lit("")).alias("text"))
        .orderBy(F.xxhash64("text"), "text")
        .limit(max_documents)
        .repartition(SAMPLE_PARTITIONS)
    )
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGNED, " "), ACCESS, " "), HEX, " ")
    words = sample.select(F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_.=-]{4,64}"), F.lit(0))).alias("token")).distinct()
    digest = F.unhex(F.sha2("token", 256))
    random = F.array(F.base64(digest), F.substring(F.sha2("token", 256), 1, 40))
    lower = F.lower("token")
    joined = [F.concat_ws(sign, "token", lower, "token") for sign in ("_", "-", ".", "/")]
    ordinary = F.array(F.col("token"), F.upper("token"), *joined, F.concat(lower, F.initcap("token")))
    return words.select(F.explode(ordinary).alias("token"), F.lit(False).alias("is_random")).unionAll(
        words.select(F.explode(random).alias("token"), F.lit(True).alias("is_random"))
    )


def _kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with each span written as blanks of the same length; spans are sorted and do not overlap."""
    return F.concat(
        F.concat_ws(
            "",
            F.transform(
                spans,
                lambda s, i: let(
                    F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(F.lit(0)),
                    lambda before: F.concat(
                        F.substr(text, (before + 1).cast("int"), (s["start"] - before).cast("int")),
                        F.repeat(F.lit(" "), (s["end"] - s["start"]).cast("int")),
                    ),
                ),
            ),
        ),
        F.substr(text, (F.get(spans, F.size(spans) - 1)["end"] + 1).cast("int"), F.length(text)),
    )


def _without_kind(text: Column, spans: Column, kind: int) -> Column:
    return let(
        F.filter(spans, lambda s: s["kind"] == kind),
        lambda own: F.when(F.size(own) == 0, text).otherwise(let(text, lambda t: _blanked(t, own))),
    )


def _without_fixed(text: Column, spans: Column) -> Column:
    """The text with all spans of the fixed formats blanked: kind by kind, since those of one kind do not overlap."""
    for kind in range(KINDS.index("random")):
        text = _without_kind(text, spans, kind)
    return text


def find_secrets(docs: DataFrame, model: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Add ``secrets`` to documents: an array of (start, kind, end) over the whole ``text``.

    Positions count code points, ends are exclusive, and ``kind`` is an index into KINDS. Spans
    are sorted by start, then kind. A null or empty text has none. Runs judged by the model never
    overlap the spans of the fixed formats; those are reported as they are, also where they overlap
    one another. Rows are handled one by one: repeated rows give repeated results, and other columns
    are kept.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(
        match_spans(text, ASSIGNED),
        lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 2)) >= ASSIGNED_VALUE_LENGTH,
    )
    access = F.filter(match_spans(text, ACCESS), lambda s: s["end"] - s["start"] >= ACCESS_LENGTH)
    digits = match_spans(text, HEX)
    fixed = docs.withColumn(
        "secrets", F.array_sort(F.concat(_kind(assigned, 0), _kind(access, 1), _kind(digits, 2)))
    )
    random = F.filter(
        match_spans(F.col("_rest"), RUN), lambda s: log_ratio(s["match"], model) >= min_log_ratio
    )
    return (
        fixed.withColumn("_rest", F.when(F.size("secrets") > 0, _without_fixed(text, F.col("secrets"))).otherwise(text))
        .withColumn("_random", _kind(random, 3))
        .withColumn("secrets", F.array_sort(F.concat("secrets", "_random")))
        .drop("_rest", "_random")
    )


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
