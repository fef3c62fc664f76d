"""Jobs that follow words and names through the collection: trends, the words
that set a domain apart, words in context, page search, and names that are
mentioned together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.functions.text import TOKEN_PATTERN, word_tokens
from webloom.operators import text as ops
from webloom.operators.sizing import bounded, spread
from webloom.plans.sqlparts import STOP_SQL
from webloom.session import ensure_utc, shared_dir
from webloom.sources.tables import read_table

_TOKENS_SQL = "regexp_extract_all(lower({c}), '([\\pL_]+)', 1)"


def _kept_tokens(rows: DataFrame, text: str, stop_terms: DataFrame) -> DataFrame:
    """One row per token of ``text`` that isn't a stop term, with the other columns."""
    others = [c for c in rows.columns if c != text]
    tokens = rows.select(*others, F.explode(word_tokens(F.col(text))).alias("token"))
    stops = bounded(ops.clean_terms(stop_terms).withColumnRenamed("term", "token"))
    return tokens.join(stops, "token", "left_anti")


def trends(speeches: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Per year and word: occurrences, documents with the word, and its share of
    all words of that year."""
    per_doc = (_kept_tokens(speeches.select("year", "doc_id", "text"), "text", stop_terms)
               .groupBy("year", "token", "doc_id").agg(F.count(F.lit(1)).alias("n")))
    words = per_doc.groupBy("year", "token").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents"))
    shared_dir(speeches.sparkSession)
    words = words.checkpoint()
    totals = bounded(words.groupBy("year").agg(F.sum("occurrences").alias("total")))
    return words.join(totals, "year").select("year", "token", "occurrences", "documents", (F.col("occurrences") / F.col("total")).alias("share"))


def word_trends(spark: SparkSession, tables: str) -> DataFrame:
    """How often each word is used per year in the speeches."""
    return trends(spread(read_table(spark, tables, "speeches")), read_table(spark, tables, "stop_terms"))


word_trends_SQL = f"""
WITH t AS (SELECT year, doc_id, unnest({_TOKENS_SQL.format(c='text')}) AS token FROM speeches),
k AS (SELECT * FROM t WHERE token NOT IN (SELECT term FROM {STOP_SQL}))
SELECT year, token, count(*) AS occurrences, count(DISTINCT doc_id) AS documents, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM k GROUP BY year, token"""


def distinctive(pages: DataFrame, stop_terms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each domain with the highest tf-idf weight, a domain
    being one document: domain, rank, token, score. Scores equal at 9 decimals
    rank by word. Counts are summed before they are shuffled, so a large domain
    is no hot group."""
    shared_dir(pages.sparkSession)
    counts = _kept_tokens(pages.select("domain", "content"), "content", stop_terms).groupBy("domain", "token").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    domains = counts.agg(F.countDistinct("domain")).first()[0]
    spread_over = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    scored = counts.join(spread_over, "token").select("domain", "token", (F.col("tf") * F.log(F.lit(domains) / F.col("df"))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc(F.round("score", 9)), "token"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select("domain", "rank", "token", "score")


def distinctive_words(spark: SparkSession, tables: str) -> DataFrame:
    """The words that set each domain's English pages apart."""
    pages = (read_table(spark, tables, "page_text")
             .where(F.col("domain").isNotNull() & F.col("content").isNotNull() & (F.col("language") == "en")).distinct())
    return distinctive(pages, read_table(spark, tables, "stop_terms"))


distinctive_words_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM page_text WHERE domain IS NOT NULL AND content IS NOT NULL AND language = 'en'),
t AS (SELECT domain, unnest({_TOKENS_SQL.format(c='content')}) AS token FROM p),
c AS (SELECT domain, token, count(*) AS tf FROM t WHERE token NOT IN (SELECT term FROM {STOP_SQL}) GROUP BY ALL),
s AS (SELECT domain, token, tf * ln((SELECT count(DISTINCT domain) FROM c) / count(*) OVER (PARTITION BY token)) AS score FROM c)
SELECT domain, CAST(k AS INTEGER) AS rank, token, score FROM (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY round(score, 9) DESC, token) AS k FROM s) WHERE k <= 10"""


def in_context(docs: DataFrame, word: str, window: int = 5) -> DataFrame:
    """Every occurrence of ``word``, in any case, with up to ``window`` tokens on
    either side: doc_id, position (from 1), left_context, keyword,
    right_context. Contexts are cut out within the row."""
    tokens = docs.select("doc_id", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), F.lit(1)).alias("tokens"))
    places = F.filter(F.transform("tokens", lambda t, i: F.when(F.lower(t) == word.lower(), i)), lambda i: i.isNotNull())
    found = tokens.select("doc_id", "tokens", F.explode(places).alias("i"))
    start = F.greatest(F.col("i") - window, F.lit(0))
    return found.select("doc_id", (F.col("i") + 1).alias("position"), F.array_join(F.slice("tokens", start + 1, F.col("i") - start), " ").alias("left_context"),
                        F.get("tokens", F.col("i")).alias("keyword"), F.array_join(F.slice("tokens", F.col("i") + 2, window), " ").alias("right_context"))


def keyword_in_context(spark: SparkSession, tables: str, word: str = "however", window: int = 5) -> DataFrame:
    """Every occurrence of a word in the speeches with the words around it."""
    return in_context(spread(read_table(spark, tables, "speeches")), word, window)


keyword_in_context_SQL = """
WITH t AS (SELECT doc_id, regexp_extract_all(text, '([\\pL_]+)', 1) AS toks FROM speeches),
p AS (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM t)
SELECT doc_id, CAST(i AS INTEGER) AS position, array_to_string(toks[greatest(i - 5, 1) : i - 1], ' ') AS left_context, toks[i] AS keyword,
       array_to_string(toks[i + 1 : i + 5], ' ') AS right_context
FROM p WHERE lower(toks[i]) = 'however'"""


def search(pages: DataFrame, phrases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best pages for each phrase by BM25 (k1 1.2, b 0.75): search,
    rank, url, crawl_date, score.

    Only tokens that some phrase holds are counted, so what is shuffled grows
    with the hits. Scores equal at 9 decimals rank by url, then crawl_date.
    """
    shared_dir(pages.sparkSession)
    terms = phrases.select(F.col("phrase").alias("search"), F.explode(F.array_distinct(word_tokens(F.col("phrase")))).alias("token")).distinct().checkpoint()
    docs = pages.distinct().select("url", "crawl_date", F.sha2(F.to_json(F.struct(*pages.columns)), 256).alias("page"),
                                   word_tokens(F.col("content")).alias("tokens")).where(F.size("tokens") > 0)
    docs = docs.withColumn("length", F.size("tokens"))
    total, mean = docs.agg(F.count(F.lit(1)), F.avg("length")).first()
    hits = (docs.select("page", "url", "crawl_date", "length", F.explode("tokens").alias("token")).join(bounded(terms.select("token").distinct()), "token")
            .groupBy("page", "url", "crawl_date", "length", "token").agg(F.count(F.lit(1)).alias("tf")).checkpoint())
    df = hits.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    weight = F.log(1 + (F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = weight * 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean or 1.0)))
    scored = (hits.join(bounded(terms.join(df, "token")), "token").groupBy("search", "page", "url", "crawl_date").agg(F.sum(weight).alias("score")))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc(F.round("score", 9)), "url", F.asc_nulls_first("crawl_date")))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select("search", "rank", "url", "crawl_date", "score")


def page_search(spark: SparkSession, tables: str) -> DataFrame:
    """The best pages of the collection for each entry of the entity list."""
    phrases = ops.clean_phrases(read_table(spark, tables, "entity_list")).select(F.lower("phrase").alias("phrase")).distinct()
    return search(spread(read_table(spark, tables, "page_text")), phrases)


page_search_SQL = f"""
WITH q AS (SELECT DISTINCT lower(trim(line, ' ' || chr(9))) AS search FROM entity_list),
w AS (SELECT DISTINCT search, unnest({_TOKENS_SQL.format(c='search')}) AS token FROM q),
d AS (SELECT *, row_number() OVER () AS id, {_TOKENS_SQL.format(c='content')} AS toks FROM (SELECT DISTINCT * FROM page_text)),
n AS (SELECT count(*) AS n, avg(len(toks)) AS mean FROM d WHERE len(toks) > 0),
h AS (SELECT id, token, count(*) AS tf FROM (SELECT id, unnest(toks) AS token FROM d) GROUP BY ALL),
f AS (SELECT token, count(*) AS df FROM h GROUP BY token),
s AS (SELECT w.search, h.id, sum(ln(1 + (n.n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(d.toks) / n.mean))) AS score
      FROM w JOIN h USING (token) JOIN f USING (token) JOIN d USING (id), n GROUP BY ALL)
SELECT search, CAST(k AS INTEGER) AS rank, url, crawl_date, score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, url, crawl_date NULLS FIRST) AS k FROM s JOIN d USING (id)) WHERE k <= 10"""


def mentioned_together(speeches: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Names that speeches mention together: year, entity_a, entity_b,
    documents, strength (of the speeches that mention either, the share that
    mentions both).

    A mention inside a longer name's mention doesn't count. Pairs are formed
    within a speech, from its different names, which the gazetteer bounds.
    """
    entities = ops.gazetteer_entities(gazetteer)
    docs = speeches.select("doc_id", word_tokens(F.col("text")).alias("tokens"))
    found = ops.phrase_matches(docs, "tokens", entities, ops.entity_sizes(entities)).withColumn("stop", F.col("start") + F.col("n"))
    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    whole = found.withColumn("reach", F.max("stop").over(earlier)).where("reach is null or reach < stop")
    shared_dir(speeches.sparkSession)
    names = (whole.groupBy("doc_id").agg(F.array_sort(F.collect_set("entity")).alias("names"))
             .join(speeches.select("doc_id", "year"), "doc_id").checkpoint())
    alone = bounded(names.select("year", F.explode("names").alias("entity")).groupBy("year", "entity").agg(F.count(F.lit(1)).alias("n")))
    pairs = (names.select("year", "names", F.posexplode("names").alias("i", "entity_a"))
             .select("year", "entity_a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("entity_b"))
             .groupBy("year", "entity_a", "entity_b").agg(F.count(F.lit(1)).alias("documents")))
    either = F.col("n_a") + F.col("n_b") - F.col("documents")
    return (pairs.join(alone.toDF("year", "entity_a", "n_a"), ["year", "entity_a"]).join(alone.toDF("year", "entity_b", "n_b"), ["year", "entity_b"])
            .select("year", "entity_a", "entity_b", "documents", (F.col("documents") / either).alias("strength")))


def entity_network(spark: SparkSession, tables: str) -> DataFrame:
    """Network of the names that speeches mention together, per year."""
    ensure_utc(spark)
    return mentioned_together(spread(read_table(spark, tables, "speeches")), read_table(spark, tables, "gazetteer"))


entity_network_SQL = f"""
WITH e AS (SELECT DISTINCT array_to_string({_TOKENS_SQL.format(c='phrase')}, ' ') AS entity, len({_TOKENS_SQL.format(c='phrase')}) AS n FROM gazetteer
  WHERE label IN ('EVENT','FAC','GPE','LANGUAGE','LAW','LOC','NORP','ORG','PERSON','PRODUCT','WORK_OF_ART') AND len({_TOKENS_SQL.format(c='phrase')}) > 0),
t AS (SELECT doc_id, year, {_TOKENS_SQL.format(c='text')} AS toks FROM speeches),
p AS (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM t),
m AS (SELECT doc_id, year, i, s.n, array_to_string(toks[i : i + s.n - 1], ' ') AS entity FROM p, (SELECT DISTINCT n FROM e) s WHERE i + s.n - 1 <= len(toks)),
f AS (SELECT m.* FROM m JOIN e ON e.entity = m.entity AND e.n = m.n),
w AS (SELECT DISTINCT doc_id, year, entity FROM f WHERE NOT EXISTS (
  SELECT 1 FROM f g WHERE g.doc_id = f.doc_id AND g.n > f.n AND g.i <= f.i AND g.i + g.n >= f.i + f.n)),
c AS (SELECT year, entity, count(*) AS n FROM w GROUP BY ALL),
b AS (SELECT x.year, x.entity AS entity_a, y.entity AS entity_b, count(*) AS documents FROM w x JOIN w y ON x.doc_id = y.doc_id AND x.entity < y.entity GROUP BY ALL)
SELECT b.*, documents / (ca.n + cb.n - documents) AS strength
FROM b JOIN c ca ON ca.year = b.year AND ca.entity = entity_a JOIN c cb ON cb.year = b.year AND cb.entity = entity_b"""
