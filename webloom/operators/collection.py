"""Collection overview: domain counts, date ranges and crawl frequencies.

Input is an analysis table with at least ``domain``, ``crawl_date``
(timestamp) and ``url``. Domains are compared exactly as stored; NULL domains
never count.

Crawl frequency is one grouped pass: rows are pre-aggregated per (domain,
period) with map-side partial aggregation, so a domain holding a large share
of the rows costs one partial count per task, not a hot shuffle partition.
Each domain's periods then form one row, as long as the time span at most, so
the top n domains are n rows, which are filled with zeros between their own
first and last bucket.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.functions.dates import parse_frequency, period_index, period_label


def _bound(value) -> Column:
    if isinstance(value, datetime):
        return F.lit(value)
    return F.lit(str(value)).cast("timestamp")


def date_range_filter(df: DataFrame, start=None, end=None, column: str = "crawl_date",
                      end_of_day: bool = False) -> DataFrame:
    """Rows with start <= column <= end (inclusive instants). A missing bound
    is open on that side; NULL dates never qualify. An end given as a day
    means its midnight; ``end_of_day=True`` keeps the whole end day instead."""
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= _bound(start))
    if end is not None:
        if end_of_day:
            cond = cond & (F.col(column) < F.date_add(F.to_date(_bound(end)), 1).cast("timestamp"))
        else:
            cond = cond & (F.col(column) <= _bound(end))
    return df.where(cond)


def domain_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null domain: domain, crawls."""
    return df.where(F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("crawls"))


def top_n(counts: DataFrame, n: int, value: str = "crawls", key: str = "domain") -> DataFrame:
    """The n rows with the largest ``value``, ties by ``key`` ascending, with
    rank 1..n. Planned as a bounded top-k (TakeOrderedAndProject); the rank
    window then runs over at most n rows."""
    top = counts.orderBy(F.desc(value), F.asc(key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc(key)))
    return top.select(rank.alias("rank"), key, value)


def top_domains(df: DataFrame, n: int = 10) -> DataFrame:
    """rank, domain, crawls of the n most frequent domains."""
    return top_n(domain_counts(df), n)


def distinct_domains(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Number of distinct non-null domains (exact, or HyperLogLog++)."""
    if approximate:
        return df.agg(F.approx_count_distinct("domain", rsd).alias("domains"))
    return df.agg(F.countDistinct("domain").alias("domains"))


def crawl_date_range(df: DataFrame) -> DataFrame:
    return df.agg(F.min("crawl_date").alias("first_crawl"), F.max("crawl_date").alias("last_crawl"))


def domain_column_counts(df: DataFrame, columns=("crawl_date", "url", "content", "language")) -> DataFrame:
    """Per non-null domain, the non-null count of each other column."""
    return (df.where(F.col("domain").isNotNull()).groupBy("domain")
            .agg(*[F.count(c).alias(f"{c}_count") for c in columns]))


def crawl_frequency(df: DataFrame, n: int = 10, freq: str = "1M", start=None, end=None,
                    counts: dict[str, str] | None = None) -> DataFrame:
    """Zero-filled crawl counts of the top-n domains per time bucket.

    ``freq`` is '<k><unit>' with unit H, D, W, M, Q or Y ('1M' months, '1W'
    Monday-Sunday weeks labelled by their Sunday, '3M' three-month buckets
    anchored at each domain's first month). ``counts`` maps output column to
    the input column whose non-null values are counted (default
    ``{"crawls": "url"}``). Output: domain, bucket, one column per count.
    """
    counts = counts or {"crawls": "url"}
    step, unit = parse_frequency(freq)
    kept = date_range_filter(df, start, end).where(F.col("domain").isNotNull())

    per_period = (kept.groupBy("domain", period_index(F.col("crawl_date"), unit).cast("long").alias("idx"))
                  .agg(F.count(F.lit(1)).alias("_rows"), *[F.count(src).alias(out) for out, src in counts.items()]))
    top = (per_period.groupBy("domain")
           .agg(F.sum("_rows").alias("_total"), F.min("idx").alias("_first"),
                F.collect_list(F.struct("idx", *counts)).alias("_periods"))
           .orderBy(F.desc("_total"), F.asc("domain")).limit(n))

    def bucket(idx: Column) -> Column:
        """First period of the bucket that a period falls into."""
        offset = (idx - F.col("_first")) / step
        rounded = F.floor(offset) if unit in ("D", "H") else F.ceil(offset)
        return (F.col("_first") + rounded * step).cast("long")

    crawled = F.transform("_periods", lambda p: F.struct(bucket(p["idx"]).alias("idx"), *[p[c].alias(c) for c in counts]))
    last = F.array_max(F.transform("_periods", lambda p: bucket(p["idx"])))
    empty = F.transform(F.sequence(F.col("_first"), last, F.lit(step).cast("long")),
                        lambda i: F.struct(i.alias("idx"), *[F.lit(0).cast("long").alias(c) for c in counts]))
    filled = (top.select("domain", F.explode(F.concat(crawled, empty)).alias("p")).select("domain", "p.*")
              .groupBy("domain", "idx").agg(*[F.sum(c).alias(c) for c in counts]))
    return filled.select("domain", period_label(F.col("idx"), unit).alias("bucket"), *counts)


def domain_totals(freq: DataFrame) -> DataFrame:
    """Per domain: total crawls and 1-based position by total ascending (ties
    by domain), the drawing order of the overview. One row per top domain."""
    totals = freq.groupBy("domain").agg(F.sum("crawls").alias("total"))
    return totals.select("domain", "total",
                         F.row_number().over(Window.orderBy("total", "domain")).alias("position"))


def peak_crawl_count(freq: DataFrame) -> DataFrame:
    return freq.agg(F.max("crawls").alias("peak"))


def legend_sizes(freq: DataFrame, inflation: float = 2.5) -> DataFrame:
    """Distinct non-zero crawl counts with marker size count ** inflation."""
    return (freq.where(F.col("crawls") != 0).select("crawls").distinct()
            .select("crawls", F.pow(F.col("crawls").cast("double"), F.lit(float(inflation))).alias("size")))


def bucket_ordinals(freq: DataFrame) -> DataFrame:
    """0-based position of each distinct bucket on the time axis. The distinct
    buckets are bounded by the time span, so one ordered window is cheap."""
    buckets = freq.select("bucket").distinct()
    return buckets.select("bucket", (F.row_number().over(Window.orderBy("bucket")) - 1).alias("ordinal"))


def crawl_series(freq: DataFrame) -> DataFrame:
    """domain, position (by total ascending), ordinal of the bucket, crawls."""
    positions = domain_totals(freq).select("domain", "position")
    ordinals = bucket_ordinals(freq)
    return (freq.join(F.broadcast(positions), "domain").join(F.broadcast(ordinals), "bucket")
            .select("domain", "position", "ordinal", "crawls"))
