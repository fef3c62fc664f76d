"""Streaming derivative and running crawl counts.

Both jobs read archive records as a file stream with a declared schema and
keep their progress in a checkpoint folder, so a restart resumes where the
last committed micro-batch ended.

- ``start_derivative_stream`` writes each page exactly once: re-delivered
  records are dropped by a de-duplication on capture_id held in the state
  store, and the file sink commits each micro-batch atomically through its
  metadata log.
- ``start_frequency_stream`` keeps running (domain, month) counts in state,
  so late records (ingested long after their crawl) still count. Updated
  counts of each micro-batch are written to their own ``updates/batch=<id>``
  folder (overwritten if the batch is replayed after a failure) and merged into
  one table from time to time; the current table is the latest version of every
  key. Updates up to the last merged table are no longer read and may be archived.

At scale the exact de-duplication state grows with the number of distinct
records; it lives in the RocksDB state store (see ``use_rocksdb``), or can be
bounded with a watermark horizon (see ``drop_redelivered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webloom import fs
from webloom.functions.dates import parse_record_date, to_14_digits
from webloom.functions.urls import url_host
from webloom.operators.pages import is_page, with_text
from webloom.session import ensure_utc, join_path
from webloom.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS = "domain string, bucket date, pages bigint"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the
    session already names a provider. Call before a query's first start."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_capture_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Archive records arriving as parquet files under ``source``."""
    reader = spark.readStream.schema(SCHEMAS["captures"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def drop_redelivered(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop re-delivered copies of records (same capture_id).

    Without ``horizon`` every capture_id ever seen is kept in state: exact,
    with state growing with the number of records. With a horizon such as
    '7 days', a watermark on ingested_at bounds the state; a copy carries its
    original's ingested_at, so a copy arriving after the horizon has passed
    is dropped as late. This relies on records arriving in ingested_at order
    (up to the horizon): a first delivery later than that would be dropped too.
    """
    if horizon is None:
        return records.dropDuplicates(["capture_id"])
    return records.withWatermark("ingested_at", horizon).dropDuplicatesWithinWatermark(["capture_id"])


def start_derivative_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            mode: int = 1, available_now: bool = True,
                            dedupe_horizon: str | None = None) -> StreamingQuery:
    """Stream newly ingested records into a parquet derivative table. ``mode``
    is the text mode of :func:`webloom.operators.pages.derivative`."""
    ensure_utc(spark)
    pages = drop_redelivered(with_text(read_capture_stream(spark, source).where(is_page()), mode).select(
        "capture_id", "ingested_at",
        to_14_digits(parse_record_date("crawl_date")).alias("crawl_date"),
        url_host("url").alias("domain"),
        "url",
        F.col("_text").alias("content"),
    ), dedupe_horizon).drop("ingested_at")
    writer = pages.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def start_frequency_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           available_now: bool = True, dedupe_horizon: str | None = None,
                           merge_every: int = 100) -> StreamingQuery:
    """Running page counts per (domain, last day of crawl month). Counts are
    kept per key without a watermark on crawl time, so records crawled years
    before they arrive still count; the state is one row per (domain, month).
    After every ``merge_every`` micro-batches all counts so far are written as
    one table, so that readers need only the updates since."""
    ensure_utc(spark)
    pages = (drop_redelivered(read_capture_stream(spark, source).where(is_page())
                              .select("capture_id", "ingested_at", url_host("url").alias("domain"),
                                      parse_record_date("crawl_date").alias("crawl_time")), dedupe_horizon)
             .where(F.col("domain").isNotNull() & F.col("crawl_time").isNotNull()))
    counts = pages.groupBy("domain", F.last_day("crawl_time").alias("bucket")).agg(F.count(F.lit(1)).alias("pages"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(output, "updates", f"batch={batch_id}"))
        if (batch_id + 1) % merge_every == 0:
            merged = current_counts(batch.sparkSession, output, before=batch_id)
            merged.write.mode("overwrite").parquet(join_path(output, "merged", f"batch={batch_id}"))

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """Latest count of every (domain, bucket): the last complete merged table
    and the updates since. ``before`` leaves out merged tables from that
    micro-batch on, so that a replayed batch can write its own again."""
    if not fs.exists(spark, join_path(output, "updates")):
        return spark.createDataFrame([], COUNTS)
    merged = join_path(output, "merged")
    tables = [name for name in fs.child_names(spark, merged) if fs.exists(spark, join_path(merged, name, "_SUCCESS"))]
    last = max((n for n in (int(name.removeprefix("batch=")) for name in tables) if before is None or n < before), default=-1)
    counts = spark.read.schema(f"{COUNTS}, batch bigint").parquet(join_path(output, "updates")).where(F.col("batch") > last)
    if last >= 0:
        table = spark.read.schema(COUNTS).parquet(join_path(merged, f"batch={last}"))
        counts = counts.unionByName(table.withColumn("batch", F.lit(last).cast("bigint")))
    return counts.groupBy("domain", "bucket").agg(F.max_by("pages", "batch").alias("pages"))


def run_derivative_stream(spark: SparkSession, source: str, output: str, mode: int = 1) -> DataFrame:
    """Process every record file now under ``source`` into the derivative table
    under ``output`` (resuming from ``output/checkpoint``) and return it."""
    use_rocksdb(spark)
    query = start_derivative_stream(spark, source, join_path(output, "table"), join_path(output, "checkpoint"), mode)
    query.awaitTermination()
    return (spark.read.schema("capture_id bigint, crawl_date string, domain string, url string, content string")
            .parquet(join_path(output, "table")))


def run_frequency_stream(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Process every record file now under ``source`` into running monthly
    counts under ``output`` (resuming from ``output/checkpoint``); return them."""
    use_rocksdb(spark)
    query = start_frequency_stream(spark, source, output, join_path(output, "checkpoint"))
    query.awaitTermination()
    return current_counts(spark, output)
