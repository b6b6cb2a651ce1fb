"""The corpus jobs as functions of (spark, folder of tables)."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import byte_pairs, secrets, url_filter, web_archive
from snapmart.llm.collocations import collocations
from snapmart.llm.decontamination import benchmark_matches
from snapmart.llm.line_dedup import drop_repeated_lines
from snapmart.llm.near_duplicates import near_duplicate_groups
from snapmart.llm.packing import packed
from snapmart.llm.pseudonyms import pseudonymized
from snapmart.llm.quality import judged
from snapmart.session import fresh_folder

# Used where the session does not set spark.snapmart.pseudonymKey. It is public, so it hides nothing.
TRIAL_KEY = "for trials only"

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
# An example of a list of junk sites, by a label of their hosts. Give your own for real pages.
JUNK_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates, e-mail names and IPv4 addresses replaced by keyed pseudonyms."""
    key = spark.conf.get("spark.snapmart.pseudonymKey", TRIAL_KEY)
    return pseudonymized(table(spark, folder, "documents"), key.encode())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by fixed format, a digest of those, and all spans."""
    docs = table(spark, folder, "documents")
    model = secrets.random_string_model(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs.select("doc_id", "text"), model)
    fixed = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("random"))
    counts = [
        F.expr(f"size(filter(secrets, s -> s.kind = {kind}))").cast("long").alias(f"n_{name}")
        for kind, name in enumerate(secrets.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts[:-1],
        F.sha2(secrets.spelled(fixed), 256).alias("base_sha256"),
        secrets.spelled(F.col("secrets")).alias("spans"),
        counts[-1],
    )


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later occurrences of passages that repeat across the corpus."""
    return drop_repeated_lines(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judged(table(spark, folder, "documents")).drop("_key")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), width=3, percent=85).drop("_key", "_group")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages by content, read the archive back, and report each record."""
    path = fresh_folder(spark, "corpus/archive")
    web_archive.write_archive(table(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 2048 tokens."""
    return packed(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, folder: str, junk_sites: Iterable[str] = JUNK_SITES) -> DataFrame:
    """Allow or block every page: by the longest rule that fits, else by the list of junk sites.

    The list has whole hosts, or single labels that stand for every host that has them.
    """
    pages = url_filter.with_address(table(spark, folder, "pages").select("page_id", "url"))
    hosts = pages.select(F.col("host").alias("key")).distinct()
    names = F.array_append(F.split("key", r"\."), F.col("key"))
    junk = hosts.where(F.arrays_overlap(names, F.lit(list(junk_sites)).cast("array<string>")))
    levels = url_filter.build_cascade(junk, hosts)
    listed = url_filter.is_listed(pages, "host", levels).withColumn("_rule", url_filter.matching_rule(URL_RULES))
    return listed.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode them again, and report digests of both."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    tokens = byte_pairs.encoded(table(spark, folder, "documents"), tokenizer)
    return byte_pairs.decoded(tokens, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(table(spark, folder, "documents"))
