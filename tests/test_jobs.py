import os
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from webloom import fs
from webloom.operators.pages import derivative
from webloom.plans import resume
from webloom.sources.tables import read_table
from webloom.streaming import archive as streams


def test_resumable_derivative_survives_stops(spark, sf001, scratch):
    files = read_table(spark, sf001, "archive_files")
    caps = read_table(spark, sf001, "captures")
    out = os.path.join(scratch, "resume")
    # Stop after every batch and restart until nothing is left.
    runs = 0
    while resume.run_resumable_derivative(spark, files, caps, out, batch_bytes=1 << 30, max_batches=1):
        runs += 1
    assert runs >= 2
    summary = resume.file_summary(spark, files, out)
    assert_same(summary, duck(sf001), resume.derivative_resume_SQL)
    data = spark.read.parquet(os.path.join(out, "data"))
    assert data.count() == data.select("capture_id").distinct().count()
    # A batch redone after a crash between commit and record replaces its own output only.
    before = data.count()
    resume.run_resumable_derivative(spark, files, caps, os.path.join(scratch, "resume"), batch_bytes=1 << 30)
    assert spark.read.parquet(os.path.join(out, "data")).count() == before


def test_batches_keep_base_names_together():
    files = [(1, "a", 5), (2, "b", 5), (3, "a", 5), (4, "c", 20), (5, "d", 1)]
    plan = resume.plan_batches(files, batch_bytes=10)
    assert plan == [[(1, "a"), (3, "a")], [(2, "b")], [(4, "c")], [(5, "d")]]


def test_derivative_resume_job(spark, sf001):
    assert_same(resume.derivative_resume(spark, sf001), duck(sf001), resume.derivative_resume_SQL)


def _arrivals(spark, sf001, src):
    caps = read_table(spark, sf001, "captures")
    ordered = caps.withColumn("part", F.ntile(3).over(Window.orderBy("ingested_at")))
    for part in (1, 2, 3):
        # Each arrival is a new file; the second arrival also re-delivers the first one's rows.
        chunk = ordered.where(F.col("part") == part).drop("part")
        if part == 2:
            chunk = chunk.union(ordered.where(F.col("part") == 1).drop("part"))
        chunk.write.parquet(os.path.join(src, f"arrival={part}"))
        yield part


def test_stream_derivative_keeps_main_text(spark, sf001, scratch):
    src = os.path.join(scratch, "incoming")
    read_table(spark, sf001, "captures").write.parquet(os.path.join(src, "arrival=1"))
    got = streams.run_derivative_stream(spark, src, os.path.join(scratch, "out"), mode=2)
    want = derivative(read_table(spark, sf001, "captures"), mode=2)
    assert rows_of_spark(got.drop("capture_id")) == rows_of_spark(want)


def test_a_batch_of_the_derivative_leaves_earlier_output_unread(spark, sf001, scratch):
    files, caps = read_table(spark, sf001, "archive_files"), read_table(spark, sf001, "captures")
    out = os.path.join(scratch, "resume")
    resume.run_resumable_derivative(spark, files, caps, out, batch_bytes=1 << 30, max_batches=1)
    # A folder that doesn't fit the partitions makes every reading of the whole output fail.
    caps.limit(1).write.parquet(os.path.join(out, "data", "other=1"))
    assert resume.run_resumable_derivative(spark, files, caps, out, batch_bytes=1 << 30, max_batches=1) == 1
    assert resume.file_summary(spark, files, out).agg(F.sum("pages")).first()[0] > 0
