"""Archive-file inventory and record validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.functions.dates import parse_record_date
from webloom.functions.urls import url_host

# Archive suffixes, matched case-sensitively at the end of a path; the dot is
# part of the suffix, so 'xwarc.gz' does not match.
ARCHIVE_SUFFIXES = (".warc.gz", ".arc.gz", ".warc", ".arc")
_SUFFIX_RE = r"(\.warc\.gz|\.arc\.gz|\.warc|\.arc)$"


def archive_suffix(path) -> F.Column:
    """The longest archive suffix the path ends with, else NULL."""
    path = F.col(path) if isinstance(path, str) else path
    suffix = F.regexp_extract(path, _SUFFIX_RE, 1)
    return F.when(suffix != "", suffix)


def base_name(path) -> F.Column:
    """Last path segment without its archive suffix."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), _SUFFIX_RE, "")


def archive_inventory(listing: DataFrame) -> DataFrame:
    """W/ARC files of a listing (file_id, path, size_bytes, modified_at):
    file_id, path, suffix, size_bytes, modified_at."""
    return (listing.select("file_id", "path", archive_suffix("path").alias("suffix"), "size_bytes", "modified_at")
            .where(F.col("suffix").isNotNull()))


# Reasons a response record cannot become a page cleanly.
QUARANTINE_REASONS = ("no_status", "bad_date", "no_host", "no_content")


def quarantine(captures: DataFrame) -> DataFrame:
    """One row per (capture_id, reason) of a response record: file_id too.
    Reasons are found before re-delivered records are dropped, so that their
    content is not shuffled."""
    reasons = F.array(
        F.when(F.col("http_status").isNull(), F.lit("no_status")),
        F.when(parse_record_date("crawl_date").isNull(), F.lit("bad_date")),
        F.when(url_host("url").isNull(), F.lit("no_host")),
        F.when(F.col("content").isNull() | (F.col("content") == ""), F.lit("no_content")),
    )
    return (captures.where(F.col("record_type") == "response")
            .select("capture_id", "file_id", F.array_compact(reasons).alias("reasons")).dropDuplicates(["capture_id"])
            .select("capture_id", "file_id", F.explode("reasons").alias("reason")))


def quarantine_per_file(quarantined: DataFrame) -> DataFrame:
    """Quarantined records per archive file (records, not reasons)."""
    return quarantined.groupBy("file_id").agg(F.countDistinct("capture_id").alias("records"))
