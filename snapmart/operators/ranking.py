"""Leaders, records and top-k per group, without gathering a group into one task.

A best row per group is an aggregate, not a window: the minimum of a struct whose leading fields
are the sort keys. Spark combines it map-side, so a competition holding a third of the rows costs
one small partial result per task. Ties with the maximum are a grouped maximum joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Key:
    """One sort key: a column, its direction, and where nulls go."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def _sort_fields(keys: Sequence[Key]) -> list[Column]:
    fields = []
    for i, k in enumerate(keys):
        c = F.col(k.column)
        # Null placement comes first: false sorts before true under min().
        fields.append((c.isNotNull() if k.nulls_first else c.isNull()).alias(f"_n{i}"))
        if k.descending:
            # Only numeric columns are sorted descending; negate in a wider type.
            fields.append((-c.cast("double")).alias(f"_k{i}"))
        else:
            fields.append(c.alias(f"_k{i}"))
    return fields


def top_one(df: DataFrame, by: Sequence[str], keys: Sequence[Key], columns: Sequence[str]) -> DataFrame:
    """The first row of each ``by`` group under ``keys``, keeping ``columns``.

    Give enough keys to make the order total, so the answer does not depend on the plan.
    """
    payload = F.struct(*[F.col(c) for c in columns]).alias("_row")
    best = df.groupBy(*by).agg(F.min(F.struct(*_sort_fields(keys), payload)).alias("_best"))
    return best.select(*by, *[F.col(f"_best._row.{c}").alias(c) for c in columns])


def top_with_ties(df: DataFrame, by: Sequence[str], metric: str) -> DataFrame:
    """Rows whose ``metric`` equals the greatest non-null value of their group; none if all null."""
    best = df.groupBy(*by).agg(F.max(metric).alias("_max")).where(F.col("_max").isNotNull())
    joined = df.join(best, list(by), "inner")
    return joined.where(F.col(metric) == F.col("_max")).drop("_max")


def top_k_names(df: DataFrame, by: Sequence[str], name: str, metric: str, k: int) -> DataFrame:
    """The ``k`` names with the greatest peak ``metric`` per group, ranked 1..k.

    Null names are dropped; a name with only null values ranks after every valued name; ties go to
    the smallest name. The peaks are one row per name, so ranking them in a window is small.
    """
    from pyspark.sql import Window

    peaks = df.where(F.col(name).isNotNull()).groupBy(*by, name).agg(F.max(metric).alias("_peak"))
    order = Window.partitionBy(*by).orderBy(F.col("_peak").desc_nulls_last(), F.col(name).asc())
    return peaks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("_peak")


def joined_names(df: DataFrame, by: Sequence[str], name: str, alias: str = "names") -> DataFrame:
    """The group's names joined with ', ' in binary order; meant for tied leaders, a few per group.

    Null names are left out; without any other name the result is null.
    """
    names = F.array_join(F.array_sort(F.collect_list(name)), ", ")
    return df.groupBy(*by).agg(F.when(F.count(name) > 0, names).alias(alias))
