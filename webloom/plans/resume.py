"""Derivative job over many archive files that can stop and restart.

Files are grouped into batches (files sharing a base name stay together,
batches follow file_id order, and the batch's file ids are pushed to the
scan, so parquet row-group statistics skip records of other files). Each batch is one Spark
job that writes its pages partitioned by the file's base name and id with dynamic
partition overwrite: output appears only when the job commits, and redoing a
batch replaces exactly its own partitions. After the commit the batch's files
are appended to a completion table; a restart skips every completed file.
A stop at any point therefore leaves each file either fully written and
recorded, or invisible/replaced on the next run: no page missing, none twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom import fs
from webloom.operators.archive import archive_inventory, base_name
from webloom.operators.pages import derivative
from webloom.session import ensure_utc, join_path, run_dir
from webloom.sources.tables import read_table

PROGRESS_SCHEMA = "file_id bigint, base_name string, pages bigint, completed_at timestamp"


FILES_PER_ARCHIVE = 4


def _progress(spark: SparkSession, output: str) -> DataFrame:
    path = join_path(output, "_progress")
    if fs.exists(spark, path):
        return spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    return spark.createDataFrame([], PROGRESS_SCHEMA)


# Archive bytes per batch. Each batch is one Spark job, so a batch should be
# large enough to keep a whole cluster busy (1000 executors reading 128 MB
# splits take about this much per wave); a restart redoes at most one batch.
BATCH_BYTES = 256 << 30


def plan_batches(files: list[tuple[int, str, int]], batch_bytes: int = BATCH_BYTES) -> list[list[tuple[int, str]]]:
    """Cut (file_id, base_name, size_bytes) triples into batches of about
    ``batch_bytes`` archive bytes: files sharing a base name stay together and
    batches follow file_id order."""
    by_name: dict[str, list[tuple[int, str, int]]] = {}
    for file_id, name, size in files:
        by_name.setdefault(name, []).append((file_id, name, size or 0))
    groups = sorted(by_name.values(), key=lambda g: (min(f for f, _, _ in g), g[0][1]))
    plan, current, volume = [], [], 0
    for group in groups:
        group_bytes = sum(size for _, _, size in group)
        if current and volume + group_bytes > batch_bytes:
            plan.append(current)
            current, volume = [], 0
        current.extend((f, n) for f, n, _ in group)
        volume += group_bytes
    if current:
        plan.append(current)
    return plan


def run_resumable_derivative(spark: SparkSession, archive_files: DataFrame, captures: DataFrame, output: str,
                             mode: int = 1, batch_bytes: int = BATCH_BYTES, max_batches: int | None = None) -> int:
    """Write the derivative of every archive file under ``output/data``
    (partition ``base_name=<file base name>/file_id=<id>``, as files in different
    folders can share a name), skipping completed files.

    The pending-file list is metadata (one row per archive file) and is
    planned into batches on the driver. ``max_batches`` stops after that many
    batches (a planned stop); returns the number of batches run.
    """
    ensure_utc(spark)
    files = archive_inventory(archive_files).select("file_id", base_name("path").alias("base_name"), "size_bytes")
    pending = files.join(_progress(spark, output).select("file_id"), "file_id", "left_anti")
    plan = plan_batches([(r["file_id"], r["base_name"], r["size_bytes"]) for r in pending.collect()], batch_bytes)
    done = 0
    for members in plan:
        if max_batches is not None and done >= max_batches:
            break
        ids = [f for f, _ in members]
        # A batch's member list is bounded by the batch size: broadcast it.
        member_df = F.broadcast(spark.createDataFrame(members, "file_id bigint, base_name string"))
        pages = derivative(captures.where(F.col("file_id").isin(ids)), mode=mode, with_ids=True)
        # A few files for each archive, however many tasks the batch has.
        piece = F.pmod(F.xxhash64("capture_id"), F.lit(FILES_PER_ARCHIVE))
        # Kept until they are counted: reading them back would list the files of all batches so far.
        pages = pages.join(member_df, "file_id").repartition("file_id", piece).persist(StorageLevel.DISK_ONLY)
        (pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("base_name", "file_id").parquet(join_path(output, "data")))
        written = pages.groupBy("file_id").agg(F.countDistinct("capture_id").alias("pages"))
        record = (member_df.join(written, "file_id", "left")
                  .select("file_id", "base_name", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
                          F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("completed_at")))
        record.write.mode("append").parquet(join_path(output, "_progress"))
        pages.unpersist()
        done += 1
    return done


def file_summary(spark: SparkSession, archive_files: DataFrame, output: str) -> DataFrame:
    """Per archive file: file_id, base_name, pages in the written derivative,
    as counted when the file was completed."""
    files = archive_inventory(archive_files).select("file_id", base_name("path").alias("base_name"))
    counts = _progress(spark, output).groupBy("file_id").agg(F.max("pages").alias("pages"))
    return files.join(counts, "file_id", "left").select(
        "file_id", "base_name", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"))


def derivative_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Run the resumable derivative with a stop after its first batch, restart
    it to completion, and report pages per archive file."""
    output = run_dir(spark, "derivative-resume")
    archive_files = read_table(spark, tables, "archive_files")
    captures = read_table(spark, tables, "captures")
    run_resumable_derivative(spark, archive_files, captures, output, max_batches=1)
    run_resumable_derivative(spark, archive_files, captures, output)
    return file_summary(spark, archive_files, output)


derivative_resume_SQL = """
SELECT f.file_id,
       regexp_replace(regexp_extract(f.path, '([^/]*)$', 1), '(\\.warc\\.gz|\\.arc\\.gz|\\.warc|\\.arc)$', '')
         AS base_name,
       coalesce(p.pages, 0) AS pages
FROM archive_files f LEFT JOIN (
  SELECT file_id, count(DISTINCT capture_id) AS pages FROM captures
  WHERE record_type = 'response' AND http_status = 200 AND mime_type IN ('text/html', 'application/xhtml+xml')
  GROUP BY file_id) p USING (file_id)
WHERE regexp_matches(f.path, '(\\.warc\\.gz|\\.arc\\.gz|\\.warc|\\.arc)$')"""
