"""Snapshot policies: pinned, latest, and latest per day.

Every policy picks whole snapshots by key, per group such as a competition.

Latest picks run in one pass over their input, as a two-level aggregate: the rows of each
snapshot are gathered into one list (a snapshot's rows are one document's worth, whatever the
size of the competition), then each group keeps the list of its greatest key with ``max_by``.
Spark combines that map-side, so each task ships at most one list per group, and the input is
read, deduplicated and parsed once, not once for the maximum and again for a join back. Input
already partitioned by snapshot folder needs no shuffle for the first level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.expressions import snapshot_day


def _pick_latest(df: DataFrame, by: Sequence[str], key: str, group: Sequence[Column], counts: Column | None) -> DataFrame:
    cols = df.columns
    rest = [c for c in cols if c not in (*by, key)]
    source = df if counts is None else df.where(counts)
    per_snapshot = source.groupBy(*by, key).agg(F.collect_list(F.struct(*rest)).alias("_rows"))
    keyed = per_snapshot.select(*by, key, "_rows", *[g.alias(f"_g{i}") for i, g in enumerate(group)])
    gkeys = [f"_g{i}" for i in range(len(group))]
    best = keyed.groupBy(*by, *gkeys).agg(F.max_by(F.struct(key, "_rows"), key).alias("_best"))
    return best.select(*by, F.col(f"_best.{key}").alias(key), F.inline("_best._rows")).select(*cols)


def keep_latest(df: DataFrame, by: Sequence[str], key: str = "snap_shot_date") -> DataFrame:
    """Rows of the greatest ``key`` per ``by`` group (all rows of that snapshot)."""
    return _pick_latest(df, by, key, [], None)


def keep_latest_per_day(
    df: DataFrame,
    by: Sequence[str],
    key: str = "snapshot_date",
    counts: Column | None = None,
) -> DataFrame:
    """Rows of each day's last snapshot per ``by`` group.

    The day is the text of the key before '_'. The group is the day alone, so a row missing from
    the day's last snapshot has no row that day; earlier snapshots of the day contribute nothing.
    ``counts``, when given, keeps only the rows that may compete.
    """
    return _pick_latest(df, by, key, [snapshot_day(F.col(key))], counts)


def keep_pinned(df: DataFrame, pins: DataFrame, by: Sequence[str], key: str = "snap_shot_date",
                pinned: str = "pinned_snapshot") -> DataFrame:
    """Rows whose key equals their group's pinned key, compared as exact text.

    The pins table has one row per competition, so the semi join is a broadcast when Spark's size
    estimate allows and a shuffle join otherwise.
    """
    wanted = pins.select(*by, F.col(pinned).alias(key))
    return df.join(wanted, [*by, key], "left_semi")
