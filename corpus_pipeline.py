"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables), works on all that the stage before it kept, and
returns a DataFrame. ``run`` writes every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.decontamination import benchmark_matches
from snapmart.llm.line_dedup import drop_repeated_lines
from snapmart.llm.near_duplicates import near_duplicate_groups
from snapmart.llm.packing import packed
from snapmart.llm.quality import judged
from snapmart.llm.queries import table, tokenizer_file
from snapmart.llm.storage import document_key, stored


def _chosen(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The documents whose key is among ``keys`` (``left_semi``) or is not (``left_anti``)."""
    return docs.withColumn("_key", document_key()).join(keys.select("_key"), "_key", how).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _chosen(docs, judged(docs).where("not kept"), "left_anti")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred before; ``n_chars`` follows the text.

    Documents of which no text is left are dropped.
    """
    cut = drop_repeated_lines(docs).where(r"n_removed_lines = 0 or text rlike '[^ \\t\\r\\n]'").drop("n_removed_lines")
    return cut.selectExpr(*["length(text) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns]).selectExpr(
        *[f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`" for f in docs.schema]
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id if there are ids."""
    order = F.struct(F.isnull("doc_id"), "doc_id", "_key")
    first = near_duplicate_groups(docs).groupBy("_group").agg(F.min_by("_key", order).alias("_key"))
    # Repeated rows share their key.
    return docs.withColumn("_key", document_key()).join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _chosen(docs, benchmark_matches(docs, table(spark, folder, "benchmark")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it, token ids included, into training sequences."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
