"""Repeated passages across a corpus, found as overlapping windows of three lines.

Every three consecutive lines with text are hashed. Where a window occurs again, in the same or
another document, the later occurrence is removed: the lines that its windows cover are merged
and cut. The first occurrence, by document id and then position, stays. A text of one or two lines
is one window of all its lines, compared with other such texts. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.storage import document_key, stored


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove later occurrences of repeated three-line windows from ``text``.

    Takes ``doc_id`` and ``text``; other columns are kept. Adds ``n_removed_lines`` (long). Lines
    are compared without surrounding white space; lines without text belong to no window and stay.
    A text of fewer than three lines is cut where a text of the same lines came before. Null and empty
    texts stay as they are. Rows that repeat both
    id and text are one document and get the same result.
    """
    keyed = docs.withColumn("_key", document_key())
    lines = F.expr(
        r"filter(transform(split(text, '\n'), (l, i) -> struct(i as i, trim(BOTH ' \t\r' FROM l) as l)), s -> s.l != '')"
    )
    windows = (
        keyed.select("doc_id", "_key", lines.alias("lines"))
        .where(F.size("lines") > 0)
        .select(
            "doc_id",
            "_key",
            F.explode(
                F.expr(
                    "transform(sequence(0, greatest(size(lines) - 3, 0)), k -> struct("
                    r"unhex(md5(concat_ws('\n', lines[k].l, get(lines, k+1).l, get(lines, k+2).l))) as hash,"
                    " lines[k].i as first, get(lines, k+1).i as second, get(lines, k+2).i as third))"
                )
            ).alias("w"),
        )
        .select("doc_id", "_key", "w.*")
    )
    windows = stored(windows, "line-windows")
    place = F.struct("doc_id", "_key", "first")
    # Read back from a table, the two sides of the join below are shuffled by Spark alone, which can
    # then split a window that a large part of the corpus shares over many tasks.
    repeated = stored(
        windows.groupBy("hash")
        .agg(F.count("*").alias("copies"), F.min(place).alias("kept"))
        .where("copies > 1")
        .select("hash", "kept"),
        "repeated-windows",
    )
    covered = (
        windows.join(repeated, "hash")
        .where(~place.eqNullSafe(F.col("kept")))
        .select("_key", F.explode(F.array("first", "second", "third")).alias("line"))
        .groupBy("_key")
        .agg(F.collect_set("line").alias("_lines"))
    )
    kept = F.expr(r"array_join(filter(split(text, '\n'), (l, i) -> not array_contains(_lines, i)), '\n')")
    return (
        keyed.join(covered, "_key", "left")
        .withColumn("n_removed_lines", F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long"))
        .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept))
        .select(*docs.columns, "n_removed_lines")
    )
