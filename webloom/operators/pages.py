"""From archive records to web pages.

A page is a successful HTML response: record_type 'response', HTTP status 200
and MIME type 'text/html' or 'application/xhtml+xml'. Records re-delivered
under the same capture_id count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.functions.dates import parse_crawl_date, parse_record_date, to_14_digits
from webloom.functions.html import absolute_links, html_language, link_targets, page_text
from webloom.functions.urls import url_host
from webloom.operators.boilerplate import main_text
from webloom.operators.sizing import spread

HTML_TYPES = ("text/html", "application/xhtml+xml")


def is_page() -> F.Column:
    return ((F.col("record_type") == "response") & (F.col("http_status") == 200)
            & F.col("mime_type").isin(*HTML_TYPES))


def html_pages(captures: DataFrame) -> DataFrame:
    """Successful HTML responses, once per capture_id.

    The filter runs before the de-duplication so it is pushed to the scan; the
    de-duplication shuffles on capture_id, a uniformly spread key.
    """
    return captures.where(is_page()).dropDuplicates(["capture_id"])


def webpages(captures: DataFrame) -> DataFrame:
    """Web-page table: capture_id, crawl_date (timestamp), domain, url,
    mime_type, language (from ``<html lang>``), content."""
    return html_pages(captures).select(
        "capture_id",
        parse_crawl_date("crawl_date").alias("crawl_date"),
        url_host("url").alias("domain"),
        "url",
        "mime_type",
        html_language("content").alias("language"),
        "content",
    )


def unparsed_page_dates(captures: DataFrame) -> DataFrame:
    """Pages whose crawl_date text does not parse: capture_id, file_id,
    crawl_date as stored, reason 'bad_date' (for the quarantine table). Only
    these are compared for repeats, and their content isn't read."""
    return (html_pages(captures.where(parse_crawl_date("crawl_date").isNull()))
            .select("capture_id", "file_id", "crawl_date", F.lit("bad_date").alias("reason")))


def page_filter_counts(captures: DataFrame) -> DataFrame:
    """How many records the page filter keeps and drops, by record type."""
    return (captures.groupBy("record_type")
            .agg(F.count(F.when(is_page(), 1)).alias("kept"),
                 F.count(F.when(~is_page() | is_page().isNull(), 1)).alias("dropped")))


def with_text(pages: DataFrame, mode: int) -> DataFrame:
    """Add ``_text``, the text of each page's content in one of the text modes
    of :func:`derivative`. Works on streams too."""
    if mode not in (0, 1, 2):
        raise ValueError("text mode must be 0, 1 or 2")
    return main_text(pages, out="_text") if mode == 2 else pages.withColumn("_text", page_text("content", mode))


def derivative(captures: DataFrame, mode: int = 0, with_ids: bool = False, with_language: bool = False) -> DataFrame:
    """Text derivative rows: crawl_date (14 digits), domain, url, content, and
    on request language (from ``<html lang>``), by which topic jobs pick pages.

    ``mode`` 0 keeps header text, 1 drops the header block, 2 also drops
    boilerplate (:mod:`webloom.operators.boilerplate`). Text is extracted
    before re-delivered copies are dropped, so the de-duplication shuffle
    carries the extracted text rather than the raw HTML.
    """
    rows = with_text(spread(captures.where(is_page())), mode).select(
        "capture_id", "file_id",
        to_14_digits(parse_record_date("crawl_date")).alias("crawl_date"),
        url_host("url").alias("domain"),
        "url",
        F.col("_text").alias("content"),
        *([html_language("content").alias("language")] if with_language else []),
    ).dropDuplicates(["capture_id"])
    return rows if with_ids else rows.drop("capture_id", "file_id")


def page_times(captures: DataFrame, once: bool = True) -> DataFrame:
    """Pages with domain and record time, NULL domains or times dropped. With
    ``once=False`` re-delivered copies stay, for results they cannot change."""
    return ((html_pages(captures) if once else captures.where(is_page()))
            .select(url_host("url").alias("domain"), parse_record_date("crawl_date").alias("crawl_date"),
                    "url")
            .where(F.col("domain").isNotNull() & F.col("crawl_date").isNotNull()))


def link_occurrences(captures: DataFrame, *more: Column) -> DataFrame:
    """One row per absolute '<a href>' link of a page: src_domain, dst_domain,
    and columns of the page given as ``more``."""
    pages = (spread(captures.where(is_page()))
             .select("capture_id", url_host("url").alias("src_domain"), *more, absolute_links("content").alias("hrefs"))
             .dropDuplicates(["capture_id"]).drop("capture_id"))
    links = pages.where(F.col("src_domain").isNotNull()).select("*", F.explode("hrefs").alias("href")).drop("hrefs")
    return links.withColumn("dst_domain", url_host("href")).drop("href").where(F.col("dst_domain").isNotNull())


def url_address(url) -> Column:
    """Host, path and query of a URL, without scheme, port and fragment; an
    empty path is '/'. NULL without a host."""
    url = F.col(url) if isinstance(url, str) else url
    path = F.when(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1) == "", F.lit("/")).otherwise(F.lit(""))
    return F.concat(url_host(url), path, F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1))


def link_addresses(captures: DataFrame) -> DataFrame:
    """One row per '<a href>' link of a page, links within the page's own host
    included: src_domain, address and domain of what it links to."""
    pages = (spread(captures.where(is_page())).select("capture_id", url_host("url").alias("src_domain"), link_targets("content").alias("hrefs"))
             .where(F.col("src_domain").isNotNull()).dropDuplicates(["capture_id"]))
    links = pages.select("src_domain", F.explode("hrefs").alias("href"))
    full = F.when(F.col("href").startswith("/"), F.concat(F.lit("http://"), "src_domain", "href")).otherwise(F.col("href"))
    links = links.select("src_domain", full.alias("href"))
    return links.select("src_domain", url_address("href").alias("address"), url_host("href").alias("domain")).where("address is not null")


def page_languages(captures: DataFrame) -> DataFrame:
    """Domain and language of every page; pages without a domain are left out."""
    return (captures.where(is_page()).select("capture_id", url_host("url").alias("domain"), html_language("content").alias("language"))
            .where(F.col("domain").isNotNull()).dropDuplicates(["capture_id"]))
