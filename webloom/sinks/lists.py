"""Plain-text list outputs: sorted entity lists and comma-separated token files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_sorted_lines(df: DataFrame, column: str, path: str) -> None:
    """One value per line in ascending code-point order, as a single text file
    (the list is meant for hand editing). Use only for lists whose size is
    bounded by a curated input, such as entities from a gazetteer."""
    df.select(column).repartition(1).sortWithinPartitions(column).write.mode("errorifexists").text(path)


def write_token_file(df: DataFrame, tokens: str, path: str, order_by: str = "doc_id") -> None:
    """One line per document: its tokens joined by commas. Parts are written
    in ``order_by`` order (range-partitioned, sorted within each part)."""
    (df.repartitionByRange(order_by).sortWithinPartitions(order_by)
     .select(F.concat_ws(",", F.col(tokens)).alias("value")).write.mode("errorifexists").text(path))
