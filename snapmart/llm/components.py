"""Connected components of a link table, by contracting it round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.storage import stored


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (``node``, ``component``).

    ``links`` has two columns, ``a`` and ``b``, of one orderable type, without nulls. In each round
    every node moves to its smallest neighbour, and links are rewritten between the nodes moved to;
    only links that still join two different nodes go on. Every round is written to a table.
    """
    labels = None
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    while not links.isEmpty():
        moves = stored(
            links.unionAll(links.select("b", "a"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("to"))
            .select("node", F.least("node", "to").alias("to")),
            "moves",
        )
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            step = moves.withColumnRenamed("node", "component")
            labels = stored(
                labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")),
                "labels",
            )
        links = stored(
            links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
