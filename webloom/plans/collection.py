"""Collection overview jobs over a text derivative (the ``page_text`` table).

The derivative is read as-is, crawl dates are parsed per row, and the jobs
answer: which domains dominate, over what period, and how often each of the
top domains was crawled per time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators import collection as ops
from webloom.plans.sqlparts import ANALYSIS_SQL, MONTHLY_SQL, frequency_sql
from webloom.session import ensure_utc, run_dir
from webloom.sources.derivatives import analysis_table, read_derivative, unparsed_dates
from webloom.sources.tables import table_path

RANGE_START = "2015-01-01 00:00:00"
RANGE_END = "2019-12-31 00:00:00"
CHOSEN_DOMAIN = "harbourgazette.example"


def load_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """The derivative of the collection as an analysis table."""
    ensure_utc(spark)
    return analysis_table(read_derivative(spark, table_path(tables, "page_text"), file_type="parquet"))


def derivative_load(spark: SparkSession, tables: str, report: str | None = None) -> DataFrame:
    """Derivative as an analysis table: crawl_date parsed per row plus the
    original text, other columns as stored. Empty texts are null, whether the
    derivative is stored as Parquet or as CSV, which can't tell them apart. The folder ``report`` (a new one in
    the shared folder, if not given) gets the rows whose date does not parse."""
    table = load_analysis(spark, tables)
    table = table.select("crawl_date", *[F.nullif(c, F.lit("")).alias(c) for c in table.columns if c != "crawl_date"])
    (unparsed_dates(table).select("crawl_date_text", "domain", "url")
     .write.mode("errorifexists").parquet(report or run_dir(spark, "unparsed-dates")))
    return table


derivative_load_SQL = f"""
SELECT ts AS crawl_date, NULLIF(crawl_date_text, '') AS crawl_date_text, NULLIF(domain, '') AS domain, NULLIF(url, '') AS url,
       NULLIF(content, '') AS content, NULLIF(language, '') AS language FROM {ANALYSIS_SQL}"""


def top_domains(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The n most frequently crawled domains: rank, domain, crawls."""
    return ops.top_domains(load_analysis(spark, tables), n)


top_domains_SQL = """
SELECT CAST(row_number() OVER (ORDER BY crawls DESC, domain) AS INTEGER) AS rank, domain, crawls
FROM (SELECT domain, count(*) AS crawls FROM page_text WHERE domain IS NOT NULL GROUP BY domain
      ORDER BY crawls DESC, domain LIMIT 10)"""


def distinct_domains(spark: SparkSession, tables: str) -> DataFrame:
    return ops.distinct_domains(load_analysis(spark, tables))


distinct_domains_SQL = "SELECT count(DISTINCT domain) AS domains FROM page_text"


def crawl_date_range(spark: SparkSession, tables: str) -> DataFrame:
    return ops.crawl_date_range(load_analysis(spark, tables))


crawl_date_range_SQL = f"SELECT min(ts) AS first_crawl, max(ts) AS last_crawl FROM {ANALYSIS_SQL}"


def domain_column_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.domain_column_counts(load_analysis(spark, tables))


domain_column_counts_SQL = f"""
SELECT domain, count(ts) AS crawl_date_count, count(url) AS url_count, count(content) AS content_count,
       count(language) AS language_count
FROM {ANALYSIS_SQL} WHERE domain IS NOT NULL GROUP BY domain"""


def top_domains_in_range(spark: SparkSession, tables: str, n: int = 10,
                         start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    table = ops.date_range_filter(load_analysis(spark, tables), start, end)
    return ops.top_domains(table, n)


top_domains_in_range_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY crawls DESC, domain) AS INTEGER) AS rank, domain, crawls
FROM (SELECT domain, count(*) AS crawls FROM {ANALYSIS_SQL}
      WHERE domain IS NOT NULL AND ts >= TIMESTAMP '{RANGE_START}' AND ts <= TIMESTAMP '{RANGE_END}'
      GROUP BY domain ORDER BY crawls DESC, domain LIMIT 10)"""


def domain_rows(spark: SparkSession, tables: str, domain: str = CHOSEN_DOMAIN) -> DataFrame:
    """All derivative rows of one domain, as stored."""
    ensure_utc(spark)
    derivative = read_derivative(spark, table_path(tables, "page_text"), file_type="parquet")
    return derivative.where(F.col("domain") == F.lit(domain))


domain_rows_SQL = f"SELECT crawl_date, domain, url, content, language FROM page_text WHERE domain = '{CHOSEN_DOMAIN}'"


def date_range_rows(spark: SparkSession, tables: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    table = ops.date_range_filter(load_analysis(spark, tables), start, end)
    return table.select("crawl_date", "domain", "url", "content", "language")


date_range_rows_SQL = f"""
SELECT ts AS crawl_date, domain, url, content, language FROM {ANALYSIS_SQL}
WHERE ts >= TIMESTAMP '{RANGE_START}' AND ts <= TIMESTAMP '{RANGE_END}'"""


def _frequency(spark: SparkSession, tables: str, freq: str, counts=None) -> DataFrame:
    return ops.crawl_frequency(load_analysis(spark, tables), n=10, freq=freq, counts=counts)


def crawl_frequency(spark: SparkSession, tables: str, n: int = 10, freq: str = "1M", start=None, end=None) -> DataFrame:
    """Zero-filled crawl counts of the top ``n`` domains (the overview), by
    month unless ``freq`` says otherwise, between ``start`` and ``end``."""
    return ops.crawl_frequency(load_analysis(spark, tables), n=n, freq=freq, start=start, end=end)


crawl_frequency_SQL = MONTHLY_SQL


def crawl_frequency_weekly(spark: SparkSession, tables: str) -> DataFrame:
    return _frequency(spark, tables, "1W")


crawl_frequency_weekly_SQL = frequency_sql(
    "CAST(DATE '1970-01-05' + CAST(s.idx * 7 + 6 AS INTEGER) AS DATE)",
    "CAST(floor(date_diff('day', DATE '1970-01-05', CAST(ts AS DATE)) / 7) AS BIGINT)", "1")


def crawl_frequency_daily(spark: SparkSession, tables: str) -> DataFrame:
    return _frequency(spark, tables, "1D")


crawl_frequency_daily_SQL = frequency_sql(
    "CAST(DATE '1970-01-01' + CAST(s.idx AS INTEGER) AS DATE)",
    "date_diff('day', DATE '1970-01-01', CAST(ts AS DATE))", "1")


def crawl_frequency_multi_month(spark: SparkSession, tables: str) -> DataFrame:
    """Three-month buckets anchored at each domain's first crawl month."""
    return _frequency(spark, tables, "3M")


crawl_frequency_multi_month_SQL = f"""
WITH kept AS (SELECT * FROM {ANALYSIS_SQL} WHERE ts IS NOT NULL AND domain IS NOT NULL),
top AS (SELECT domain FROM kept GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 10),
raw AS (SELECT k.domain, year(ts) * 12 + month(ts) - 1 AS i, k.url FROM kept k JOIN top USING (domain)),
anch AS (SELECT domain, min(i) AS a FROM raw GROUP BY domain),
per AS (SELECT r.domain, a + 3 * CAST(ceil((i - a) / 3.0) AS BIGINT) AS idx, count(url) AS crawls
        FROM raw r JOIN anch USING (domain) GROUP BY ALL),
ext AS (SELECT domain, min(idx) AS lo, max(idx) AS hi FROM per GROUP BY domain),
spine AS (SELECT domain, unnest(range(lo, hi + 1, 3)) AS idx FROM ext)
SELECT s.domain, last_day(make_date(CAST(s.idx // 12 AS BIGINT), CAST(s.idx % 12 + 1 AS BIGINT), 1)) AS bucket,
       coalesce(p.crawls, 0) AS crawls
FROM spine s LEFT JOIN per p ON s.domain = p.domain AND s.idx = p.idx"""


def crawl_frequency_quarterly(spark: SparkSession, tables: str) -> DataFrame:
    return _frequency(spark, tables, "1Q")


crawl_frequency_quarterly_SQL = frequency_sql(
    "last_day(make_date(CAST(s.idx // 4 AS BIGINT), CAST((s.idx % 4) * 3 + 3 AS BIGINT), 1))",
    "(year(ts) * 4 + quarter(ts) - 1)", "1")


def crawl_frequency_yearly(spark: SparkSession, tables: str) -> DataFrame:
    return _frequency(spark, tables, "1Y")


crawl_frequency_yearly_SQL = frequency_sql("make_date(CAST(s.idx AS BIGINT), 12, 31)", "year(ts)", "1")


def crawl_frequency_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return _frequency(spark, tables, "1H")


crawl_frequency_hourly_SQL = frequency_sql(
    "CAST(to_timestamp(s.idx * 3600) AS TIMESTAMP)", "CAST(floor(epoch(ts) / 3600) AS BIGINT)", "1")


def crawl_frequency_all_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly non-null counts of every derivative column for the top domains."""
    counts = {"domain_count": "domain", "url_count": "url", "content_count": "content",
              "language_count": "language"}
    return _frequency(spark, tables, "1M", counts=counts)


crawl_frequency_all_columns_SQL = f"""
WITH kept AS (SELECT * FROM {ANALYSIS_SQL} WHERE ts IS NOT NULL AND domain IS NOT NULL),
top AS (SELECT domain FROM kept GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 10),
per AS (SELECT k.domain, year(ts) * 12 + month(ts) - 1 AS idx, count(k.domain) AS domain_count,
               count(k.url) AS url_count, count(k.content) AS content_count, count(k.language) AS language_count
        FROM kept k JOIN top USING (domain) GROUP BY ALL),
ext AS (SELECT domain, min(idx) AS lo, max(idx) AS hi FROM per GROUP BY domain),
spine AS (SELECT domain, unnest(range(lo, hi + 1)) AS idx FROM ext)
SELECT s.domain, last_day(make_date(CAST(s.idx // 12 AS BIGINT), CAST(s.idx % 12 + 1 AS BIGINT), 1)) AS bucket,
       coalesce(p.domain_count, 0) AS domain_count, coalesce(p.url_count, 0) AS url_count,
       coalesce(p.content_count, 0) AS content_count, coalesce(p.language_count, 0) AS language_count
FROM spine s LEFT JOIN per p ON s.domain = p.domain AND s.idx = p.idx"""


def domain_totals(spark: SparkSession, tables: str) -> DataFrame:
    return ops.domain_totals(crawl_frequency(spark, tables))


domain_totals_SQL = f"""
SELECT domain, total, CAST(row_number() OVER (ORDER BY total, domain) AS INTEGER) AS position
FROM (SELECT domain, sum(crawls) AS total FROM ({MONTHLY_SQL}) GROUP BY domain)"""


def peak_crawl_count(spark: SparkSession, tables: str) -> DataFrame:
    return ops.peak_crawl_count(crawl_frequency(spark, tables))


peak_crawl_count_SQL = f"SELECT max(crawls) AS peak FROM ({MONTHLY_SQL})"


def legend_sizes(spark: SparkSession, tables: str, inflation: float = 2.5) -> DataFrame:
    return ops.legend_sizes(crawl_frequency(spark, tables), inflation)


legend_sizes_SQL = f"SELECT DISTINCT crawls, pow(crawls, 2.5) AS size FROM ({MONTHLY_SQL}) WHERE crawls <> 0"


def bucket_ordinals(spark: SparkSession, tables: str) -> DataFrame:
    return ops.bucket_ordinals(crawl_frequency(spark, tables))


bucket_ordinals_SQL = f"""
SELECT bucket, CAST(row_number() OVER (ORDER BY bucket) - 1 AS INTEGER) AS ordinal
FROM (SELECT DISTINCT bucket FROM ({MONTHLY_SQL}))"""


def crawl_series(spark: SparkSession, tables: str) -> DataFrame:
    return ops.crawl_series(crawl_frequency(spark, tables))


crawl_series_SQL = f"""
WITH f AS ({MONTHLY_SQL}),
pos AS (SELECT domain, CAST(row_number() OVER (ORDER BY sum(crawls), domain) AS INTEGER) AS position
        FROM f GROUP BY domain),
ord AS (SELECT bucket, CAST(row_number() OVER (ORDER BY bucket) - 1 AS INTEGER) AS ordinal
        FROM (SELECT DISTINCT bucket FROM f))
SELECT f.domain, pos.position, ord.ordinal, f.crawls FROM f JOIN pos USING (domain) JOIN ord USING (bucket)"""

