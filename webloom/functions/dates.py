"""Crawl-time parsing and time buckets.

Crawl times come as text in several layouts. Each row is parsed on its own
(one row's layout never decides another's); text that is not one of the
accepted layouts, or names an impossible instant, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a guard regex and the matching Spark datetime pattern.
DIGITS_14 = (r"^[0-9]{14}$", "yyyyMMddHHmmss")
DIGITS_8 = (r"^[0-9]{8}$", "yyyyMMdd")
ISO_ZULU = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$", "yyyy-MM-dd'T'HH:mm:ss'Z'")
ISO_SPACE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss")
ISO_DAY = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")

DERIVATIVE_LAYOUTS = (DIGITS_14, DIGITS_8, ISO_ZULU, ISO_SPACE, ISO_DAY)
RECORD_LAYOUTS = (ISO_ZULU, DIGITS_14)


def _parse(c: Column, layouts) -> Column:
    parsed = [F.when(c.rlike(guard), F.try_to_timestamp(c, F.lit(fmt))) for guard, fmt in layouts]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def parse_crawl_date(c) -> Column:
    """Derivative crawl_date text -> UTC timestamp (14 or 8 digits, ISO forms)."""
    c = F.col(c) if isinstance(c, str) else c
    return _parse(c, DERIVATIVE_LAYOUTS)


def parse_record_date(c) -> Column:
    """Archive-record time (WARC ISO ``...Z`` or ARC 14 digits) -> timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return _parse(c, RECORD_LAYOUTS)


def to_14_digits(ts) -> Column:
    """Timestamp -> ``yyyyMMddHHmmss`` text, the derivative's date layout."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyyMMddHHmmss")


# --- time buckets -----------------------------------------------------------
# A bucket is an integer period index (so spines step exactly) plus a label.
# Month index: year*12 + month - 1; quarter: year*4 + quarter - 1; year: year;
# Monday-based week: floor(days since Monday 1970-01-05 / 7); day: days since
# 1970-01-01; hour: floor(epoch seconds / 3600).

UNITS = ("H", "D", "W", "M", "Q", "Y")
_MONDAY = "1970-01-05"


def period_index(ts: Column, unit: str) -> Column:
    if unit == "M":
        return F.year(ts) * 12 + F.month(ts) - 1
    if unit == "Q":
        return F.year(ts) * 4 + F.quarter(ts) - 1
    if unit == "Y":
        return F.year(ts)
    if unit == "W":
        return F.floor(F.datediff(F.to_date(ts), F.lit(_MONDAY).cast("date")) / 7).cast("int")
    if unit == "D":
        return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
    if unit == "H":
        return F.floor(F.unix_seconds(ts) / 3600)
    raise ValueError(f"unknown bucket unit {unit!r}; use one of {UNITS}")


def period_label(idx: Column, unit: str) -> Column:
    """Label of a period index: the period's last day (a DATE), the Sunday
    ending a Monday-Sunday week, the day itself, or the hour's start."""
    if unit == "M":
        return F.last_day(F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)))
    if unit == "Q":
        return F.last_day(F.make_date(F.floor(idx / 4).cast("int"), ((idx % 4) * 3 + 3).cast("int"), F.lit(1)))
    if unit == "Y":
        return F.make_date(idx.cast("int"), F.lit(12), F.lit(31))
    if unit == "W":
        return F.date_add(F.lit(_MONDAY).cast("date"), (idx * 7 + 6).cast("int"))
    if unit == "D":
        return F.date_add(F.lit("1970-01-01").cast("date"), idx.cast("int"))
    if unit == "H":
        return F.timestamp_seconds(idx * 3600)
    raise ValueError(f"unknown bucket unit {unit!r}; use one of {UNITS}")


def parse_frequency(freq: str) -> tuple[int, str]:
    """'1M' -> (1, 'M'), '3M' -> (3, 'M'), 'W' -> (1, 'W'), '2h' -> (2, 'H')."""
    text = freq.strip()
    digits = ""
    while text and text[0].isdigit():
        digits, text = digits + text[0], text[1:]
    unit = text.upper()
    if unit not in UNITS:
        raise ValueError(f"unsupported frequency {freq!r}")
    step = int(digits) if digits else 1
    if step < 1:
        raise ValueError(f"frequency step must be positive: {freq!r}")
    return step, unit
