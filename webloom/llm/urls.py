"""URL filter: listed hosts and path prefixes, allowed or blocked.

Every listed URL prefix is a key. A URL could be covered by a few keys only: one
for each suffix of its host and each listed path length. A blocked Bloom filter
(all bits of a key lie in one 256-bit block, so one look-up tests it) drops
nearly all of those, and an exact hash join on the key removes the false
positives among the rest. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.sources.tables import read_table

# Filter bits per listed key, and the filter size up to which it is broadcast.
BITS_PER_KEY = 16
BROADCAST_BYTES = 64 << 20
RANK = 1 << 24

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, path prefix, verdict.
DOMAIN_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    shape = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, shape, 1), UPPER, LOWER), F.regexp_extract(url, shape, 2)


def _bits(key: Column) -> list[Column]:
    """One bit in each of the four words of the key's block."""
    spread = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int"))
            for i in range(4)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks).cast("bigint"))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of column ``key``: one row for each used block."""
    return (keys.select(_block(F.col("key"), blocks).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("key")))])
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)]))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Judge every row's URL by the longest rule that covers it.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (allow or block). A
    rule covers its host and all subdomains where the URL's path starts with
    the rule's. URLs that no rule covers get ``default``. Returns the rows of
    ``pages`` with a struct column ``judged``: ``host``, ``path``, ``rule``
    (null if none) and ``verdict``.

    Each different URL is judged once. A null URL, or one without ``://``, has
    an empty host and path. Of equal rules with both verdicts, block wins;
    rules without a host or path are left out.
    """
    # The rank orders rules by length and tells where the host ends and whether it blocks.
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", (F.col("verdict") == "block").cast("int").alias("block_it"))
             .dropna().groupBy("host", "path").agg(F.max("block_it").alias("block_it"))
             .select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), F.length("path").alias("path_length"),
                     (F.length(F.concat("host", "path")).cast("bigint") * RANK + F.length("host") * 2 + F.col("block_it")).alias("rank")))
    count, lengths = rules.agg(F.count("*"), F.collect_set("path_length")).first()
    blocks = max(1, count * BITS_PER_KEY // 256)
    bloom = bloom_filter(rules, blocks)
    if blocks * 40 <= BROADCAST_BYTES:
        bloom = F.broadcast(bloom)

    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = (rows.select("host", "path").distinct()
             .withColumn("suffix", F.explode(suffixes))
             .withColumn("n", F.explode(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"))).where(F.col("n") <= F.length("path"))
             .select("host", "path", F.length("suffix").alias("host_length"), F.concat("suffix", F.substring(F.col("path"), F.lit(1), F.col("n"))).alias("key")))
    probed = tried.select("*", _block(F.col("key"), blocks).alias("block"), *[b.alias(f"b{i}") for i, b in enumerate(_bits(F.col("key")))])
    possible = probed.join(bloom, "block").where(" and ".join(f"(w{i} & b{i}) = b{i}" for i in range(4)))
    best = (possible.select("host", "path", "host_length", "key").join(rules.select("key", "host_length", "rank"), ["key", "host_length"])
            .groupBy("host", "path").agg(F.max("rank").alias("rank")))

    length = F.floor(F.col("rank") / RANK).cast("int")
    host_length = F.floor(F.pmod("rank", F.lit(RANK)) / 2).cast("int")
    rule = F.concat(F.right("host", host_length), F.substring(F.col("path"), F.lit(1), length - host_length))
    verdict = F.when(F.col("rank").isNull(), default).when(F.pmod("rank", F.lit(2)) == 1, "block").otherwise("allow")
    return (rows.join(best, ["host", "path"], "left")
            .select("row.*", F.struct("host", "path", rule.alias("rule"), verdict.alias("verdict")).alias("judged")))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every crawled page's host, path, the domain rule that covers it and the verdict."""
    rules = spark.createDataFrame(DOMAIN_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, tables, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")
