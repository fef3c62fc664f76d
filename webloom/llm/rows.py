"""Input columns as the text operators read them."""

from __future__ import annotations

import math

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.session import shared_dir

def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """Columns ``doc_id`` and ``text`` of every row; a null text counts as empty.

    Other columns stay behind, unless given as ``more``, so their names cannot
    clash with an operator's own.
    """
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *more)


def ids_repeat(rows: DataFrame) -> bool:
    """Whether two rows share a ``doc_id``; reads that column alone."""
    return not rows.groupBy("doc_id").count().where("count > 1").isEmpty()


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a unique ``_row`` that rises with ``doc_id``, for tables
    where ids repeat or are missing.

    Rows equal in id and text collapse into the smallest of them; a null text
    counts as empty. Different texts under one id, or under none, all stay, in
    an order that depends on the texts alone. Missing ids come first.
    """
    shared_dir(rows.sparkSession)
    rest = [F.col(f"`{c}`") for c in rows.columns if c != "doc_id"]
    text = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    return (rows.groupBy("doc_id", text.alias("_text")).agg(F.min(F.struct(*rest)).alias("_least"))
            .repartitionByRange("doc_id", "_text").sortWithinPartitions("doc_id", "_text")
            .select("doc_id", "_least.*", F.monotonically_increasing_id().alias("_row")).checkpoint())


def parts_for(rows: DataFrame, chars_per_part: int) -> int:
    """How many parts the keys of these texts are dealt over, by total length."""
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(1, math.ceil(total / chars_per_part))


def share(spark: SparkSession, definition: str) -> Broadcast:
    """A tokenizer's definition for ``in_worker``."""
    return spark.sparkContext.broadcast({"definition": definition})


def in_worker(shared: Broadcast, kind: type):
    """The tokenizer of this Python worker, made on first use. It stays with the
    broadcast value, so that later tasks find the words it has seen."""
    held = shared.value
    if "made" not in held:
        held["made"] = kind(held["definition"])
    return held["made"]
