"""Broadcast only behind a size check, and spread scans of few large files.

Curated lists (stop words, lexicon, gazetteer, entity lists) and top-n results
are small by construction, but a user can hand in any table. ``bounded``
measures it first and marks the frame for broadcast only when it is under both
bounds; beyond them Spark plans a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows and bytes (written as JSON) up to which a lookup table is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTES = 256 << 20


def bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``."""
    width = F.octet_length(F.to_json(F.struct(*df.columns)))
    rows, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum("width")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def spread(scan: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a table scan over at least the session's parallelism.

    A table stored as a few large-row files scans as a few tasks, and every
    per-row text step after it would run on those few cores. When the scan
    has fewer partitions than the cluster's parallelism the rows are
    redistributed round-robin (only the columns a query keeps travel); a
    large input, already split into many tasks, is returned unchanged.

    Call it before any join, grouping or ``distinct``: those spread their rows
    themselves, and counting their partitions would run them.
    """
    target = partitions or scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < target:
        return scan.repartition(target)
    return scan
