"""Host names of URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url, strip_www: bool = True) -> Column:
    """Lower-cased host of a URL: the text after the first '://' up to '/',
    '?', '#' or the end, without ``user@`` and ``:port``; one leading ``www.``
    removed. NULL when the URL is NULL, has no '://', or the host is empty."""
    url = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(url, r"://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":.*$", ""))
    name = F.regexp_replace(host, r"^www\.", "") if strip_www else host
    return F.when(url.contains("://") & (host != ""), name)
