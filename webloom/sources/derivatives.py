"""Reading text derivatives into analysis tables.

A derivative folder holds ``crawl_date, domain, url, content`` and optionally
``language``; CSV (with header, quoted multi-line fields) or Parquet. Reading
uses a declared schema: no type inference, so crawl dates stay text until they
are parsed row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.functions.dates import parse_crawl_date

DERIVATIVE_SCHEMA = "crawl_date string, domain string, url string, content string, language string"
BASE_SCHEMA = "crawl_date string, domain string, url string, content string"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_derivative(spark: SparkSession, path: str, file_type: str = "csv", with_language: bool | None = None) -> DataFrame:
    """Read a derivative folder. A missing ``language`` column reads as NULL."""
    if file_type == "parquet":
        df = spark.read.parquet(path)
        if "language" not in df.columns:
            df = df.withColumn("language", F.lit(None).cast("string"))
        return df.select("crawl_date", "domain", "url", "content", "language")
    if file_type != "csv":
        raise ValueError("file_type must be 'csv' or 'parquet'")
    if with_language is None:
        header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
        with_language = "language" in header
    schema = DERIVATIVE_SCHEMA if with_language else BASE_SCHEMA
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    if not with_language:
        df = df.withColumn("language", F.lit(None).cast("string"))
    return df


def analysis_table(derivative: DataFrame) -> DataFrame:
    """Derivative with crawl_date parsed per row (NULL when unparseable) and
    the original text kept as crawl_date_text."""
    return derivative.select(
        parse_crawl_date("crawl_date").alias("crawl_date"),
        F.col("crawl_date").alias("crawl_date_text"),
        "domain", "url", "content", "language",
    )


def unparsed_dates(table: DataFrame) -> DataFrame:
    """Rows of an analysis table whose crawl_date text did not parse."""
    return table.where(F.col("crawl_date").isNull())
