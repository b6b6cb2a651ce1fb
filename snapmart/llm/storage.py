"""Intermediate tables in the shared folder, the key that tells documents apart, and helpers that tasks share."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.session import fresh_folder

Given = TypeVar("Given")
Made = TypeVar("Made")


def file_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def per_process(spark: SparkSession, make: Callable[[Given], Made], definition: Given) -> Callable[[], Made]:
    """A function that gives tasks ``make(definition)``, made once per Python process.

    The process keeps a broadcast value from task to task, and with it what the object remembers.
    """
    shared = spark.sparkContext.broadcast({"definition": definition})

    def get() -> Made:
        if "made" not in shared.value:
            shared.value["made"] = make(shared.value["definition"])
        return shared.value["made"]

    return get


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    The result no longer depends on the executors that computed it, and is computed once however
    often it is used.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, f"corpus/{purpose}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """Identifies a document by its id and text, nulls included; repeated rows share the key."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
