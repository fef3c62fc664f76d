"""Row numbers within groups without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webloom.session import shared_dir


def number_within(df: DataFrame, key: str, order: str, out: str = "line_no") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``key`` group
    in ascending ``order``.

    Rows are range-partitioned on (key, order), so each partition holds a
    contiguous, size-balanced slice of the ordering. Positions are counted
    inside each (partition, key) piece; a small table of piece sizes gives
    each piece its offset (the sizes of the earlier pieces of the same key).
    No group is ever gathered into a single task.
    """
    # Stored once: a second range partitioning could cut the pieces elsewhere.
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(key, order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_piece", key).orderBy(order)))
    sizes = ranged.groupBy(key, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), [key, "_piece"])
            .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop("_piece", "_pos", "_offset"))
