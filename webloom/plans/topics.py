"""Topic modelling of the English pages of a derivative.

Corpus: derivative rows with content and language exactly 'en', exact
repeats once; rows sharing (url, crawl_date) form one document. Tokens are
accent-stripped, lower-cased letter runs of 2-15 code points, stop terms
removed, kept only when the lexicon tags them with a content or function word
class, and replaced by their lemma. The vocabulary is therefore bounded by the
lexicon, which is why ranking it with one ordered window and handing it to
``CountVectorizerModel`` on the driver stays small at any corpus size.

The model is Spark ML's online LDA (Hoffman, Blei and Bach 2010) with k topics,
a fixed seed and the document concentration estimated from the data.
Models that are compared with each other are fitted together, by the same method
(``operators.topicmodels``).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.functions.dates import parse_crawl_date
from webloom.functions.text import plain_tokens
from webloom.operators.coherence import coherences
from webloom.operators.pages import derivative
from webloom.operators.sizing import bounded, spread
from webloom.operators.text import TOPIC_POS, clean_terms, drop_terms
from webloom.operators.topicmodels import fit_together
from webloom.plans.sqlparts import PLAIN_TOKENS_SQL, STOP_SQL
from webloom.session import ensure_utc, join_path, run_dir, shared_dir
from webloom.sources.tables import read_table

DOC_KEYS = ("url", "crawl_date")
# Online LDA: each step reads this share of the documents, so 50 steps pass over
# the corpus ten times, whatever its size.
SUBSAMPLING_RATE = 0.2
LDA_STEPS = 50
TOPIC_COUNTS = (2, 5, 10, 15, 20, 25)


def english_rows(page_text: DataFrame, dedupe: bool = True) -> DataFrame:
    rows = page_text.where(F.col("content").isNotNull() & (F.col("language") == "en"))
    return rows.distinct() if dedupe else rows


def _row_tokens(spark: SparkSession, tables: str) -> DataFrame:
    rows = english_rows(read_table(spark, tables, "page_text"))
    rows = rows.select("url", "crawl_date", F.sha2(F.to_json(F.struct(*rows.columns)), 256).alias("row_key"),
                       plain_tokens(F.col("content")).alias("tokens"))
    return drop_terms(rows, "tokens", clean_terms(read_table(spark, tables, "stop_terms")), keys=("row_key",))


def _long_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per kept token occurrence: url, crawl_date, row_key, pos, token
    (the lemma of a token whose word class is allowed)."""
    lexicon = bounded(read_table(spark, tables, "lexicon").where(F.col("pos").isin(*TOPIC_POS))
                      .select(F.col("token").alias("raw"), "lemma"))
    # Outer, as Spark would otherwise compute the tokens a second time to test
    # that there are any; the join drops the null token of a row without tokens.
    exploded = _row_tokens(spark, tables).select("url", "crawl_date", "row_key",
                                                 F.posexplode_outer("tokens").alias("pos", "raw"))
    return exploded.join(lexicon, "raw").select("url", "crawl_date", "row_key", "pos",
                                                F.coalesce("lemma", "raw").alias("token"))


def topic_texts(spark: SparkSession, tables: str) -> DataFrame:
    """url, crawl_date, prepared tokens of every distinct English row."""
    rows = _row_tokens(spark, tables).select("url", "crawl_date", "row_key")
    kept = _long_tokens(spark, tables)
    grouped = kept.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("items"))
    return (rows.join(grouped, "row_key", "left")
            .select("url", "crawl_date", F.coalesce(F.transform("items", lambda s: s["token"]),
                                                    F.array().cast("array<string>")).alias("tokens")))


def _doc_counts(spark: SparkSession, tables: str) -> DataFrame:
    return _long_tokens(spark, tables).groupBy("url", "crawl_date", "token").agg(F.count(F.lit(1)).alias("cnt"))


def vocabulary(doc_counts: DataFrame) -> DataFrame:
    """token_id (0-based, by coll_freq desc then token), token, doc_freq, coll_freq."""
    stats = doc_counts.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("cnt").alias("coll_freq"))
    rank = F.row_number().over(Window.orderBy(F.desc("coll_freq"), F.asc("token"))) - 1
    return stats.select(rank.alias("token_id"), "token", "doc_freq", "coll_freq")


def topic_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    return vocabulary(_doc_counts(spark, tables))


def topic_bag_of_words(spark: SparkSession, tables: str) -> DataFrame:
    shared_dir(spark)
    counts = _doc_counts(spark, tables).checkpoint()
    vocab = bounded(vocabulary(counts).select("token", "token_id"))
    return counts.join(vocab, "token").select("url", "crawl_date", "token_id", "cnt")


def word_frequencies(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The n most frequent non-stop tokens of the English rows (repeats count)."""
    page_text = read_table(spark, tables, "page_text")
    rows = spread(english_rows(page_text, dedupe=False)).select(plain_tokens(F.col("content")).alias("tokens"))
    tokens = rows.select(F.explode_outer("tokens").alias("token")).where(F.col("token").isNotNull())
    stops = bounded(clean_terms(read_table(spark, tables, "stop_terms")).withColumnRenamed("term", "token"))
    counts = tokens.join(stops, "token", "left_anti").groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.desc("occurrences"), F.asc("token")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("token")))
    return top.select(rank.alias("rank"), "token", "occurrences")


# --- the model ----------------------------------------------------------------

def prepared(rows: DataFrame, stop_terms: DataFrame, lexicon: DataFrame, text: str = "content") -> DataFrame:
    """Documents with their prepared ``tokens``, in no set order. Rows that
    agree in all columns but ``text`` form one document; one left with no tokens
    stays."""
    keys = [c for c in rows.columns if c != text]
    tokens = drop_terms(rows.select(*keys, plain_tokens(F.col(text)).alias("tokens")), "tokens", clean_terms(stop_terms))
    words = bounded(lexicon.where(F.col("pos").isin(*TOPIC_POS)).select(F.col("token").alias("raw"), F.coalesce("lemma", "token").alias("kept")))
    return (tokens.select(*keys, F.explode_outer("tokens").alias("raw")).join(words, "raw", "left")
            .groupBy(*keys).agg(F.collect_list("kept").alias("tokens")))


def topic_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The English documents of the derivative with their token arrays."""
    rows = english_rows(read_table(spark, tables, "page_text")).select(*DOC_KEYS, "content")
    return prepared(rows, read_table(spark, tables, "stop_terms"), read_table(spark, tables, "lexicon"))


def _token_counts(docs: DataFrame) -> DataFrame:
    keys = [c for c in docs.columns if c not in ("tokens", "features")]
    return docs.select(*keys, F.explode("tokens").alias("token")).groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("cnt"))


def _featured(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Documents with ``features``, their counts of the vocabulary's tokens."""
    words = [r["token"] for r in vocab.orderBy("token_id").collect()]
    return CountVectorizerModel.from_vocabulary(words or ["_"], inputCol="tokens", outputCol="features").transform(docs)


def _check_count(k: int) -> None:
    if not 2 <= k <= 25:
        raise ValueError("k must lie between 2 and 25")


def _lda(featured: DataFrame, k: int, seed: int):
    _check_count(k)
    return LDA(k=k, seed=seed, optimizer="online", optimizeDocConcentration=True,
               subsamplingRate=SUBSAMPLING_RATE, maxIter=LDA_STEPS).fit(featured)


def fit_documents(docs: DataFrame, k: int = 5, seed: int = 100, save_to: str | None = None):
    """Fit LDA on documents with ``tokens``; returns (model, documents with
    features, vocabulary). With ``save_to`` the model, its documents, their bag
    of words and the vocabulary are stored in that folder, for ``load_topics``."""
    shared_dir(docs.sparkSession)
    docs = docs.checkpoint()
    vocab = vocabulary(_token_counts(docs)).checkpoint()
    featured = _featured(docs, vocab)
    model = _lda(featured, k, seed)
    if save_to:
        docs.write.parquet(join_path(save_to, "texts"))
        (_token_counts(docs).join(bounded(vocab.select("token", "token_id")), "token").drop("token")
         .write.parquet(join_path(save_to, "corpus")))
        vocab.write.parquet(join_path(save_to, "vocabulary"))
        model.write().save(join_path(save_to, "model"))
    return model, featured, vocab


def fit_topics(spark: SparkSession, tables: str, k: int = 5, seed: int = 100, save_to: str | None = None):
    """``fit_documents`` on the English documents of the derivative."""
    return fit_documents(topic_corpus(spark, tables), k, seed, save_to)


def load_topics(spark: SparkSession, path: str, docs: DataFrame | None = None):
    """A topic model saved by ``fit_documents``, in the form that it returns.
    With ``docs``, these take the place of the documents it was fitted on; words
    that the model doesn't know are ignored. Nothing in the folder changes."""
    vocab = spark.read.parquet(join_path(path, "vocabulary"))
    docs = spark.read.parquet(join_path(path, "texts")) if docs is None else docs
    return LocalLDAModel.load(join_path(path, "model")), _featured(docs, vocab), vocab


def _topics(spark: SparkSession, tables: str, k: int, saved: str | None):
    return load_topics(spark, saved) if saved else fit_topics(spark, tables, k=k)


def topic_terms(model, vocab: DataFrame, terms: int) -> DataFrame:
    """topic, term_rank, token, weight (the token's probability in the topic)."""
    described = model.describeTopics(terms)
    exploded = described.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("r", "t"))
    names = bounded(vocab.select(F.col("token_id").alias("tid"), "token"))
    return (exploded.select(F.col("topic").cast("int").alias("topic"), (F.col("r") + 1).alias("term_rank"),
                            F.col("t.termIndices").alias("tid"), F.col("t.termWeights").alias("weight"))
            .join(names, "tid").select("topic", "term_rank", "token", "weight"))


def lda_topics(spark: SparkSession, tables: str, k: int = 5, name: str = "lda_k5") -> DataFrame:
    """Fit the topic model, save model and inputs under the model name, and
    report each topic's 15 most probable terms."""
    target = join_path(run_dir(spark, "topics"), name)
    model, _, vocab = fit_topics(spark, tables, k=k, save_to=target)
    return topic_terms(model, vocab, 15)


def document_topics(spark: SparkSession, tables: str, k: int = 5, saved: str | None = None) -> DataFrame:
    """url, crawl_date, topic, share: each document's topic mixture, under a
    new model of ``k`` topics or the one in the folder ``saved``."""
    model, featured, _ = _topics(spark, tables, k, saved)
    return topic_shares(model, featured)


def topics_of_new_pages(spark: SparkSession, tables: str, k: int = 5, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """url, crawl_date, topic, share of the English pages crawled ``since`` a
    day, under a model fitted on the older ones, saved, and loaded by its path.
    Pages without a readable crawl date are left out."""
    ensure_utc(spark)
    rows = english_rows(read_table(spark, tables, "page_text")).select(*DOC_KEYS, "content")
    lists = read_table(spark, tables, "stop_terms"), read_table(spark, tables, "lexicon")
    new = parse_crawl_date("crawl_date") >= F.lit(since).cast("timestamp")
    saved = join_path(run_dir(spark, "topics"), "older-pages")
    fit_documents(prepared(rows.where(~new), *lists), k, save_to=saved)
    model, featured, _ = load_topics(spark, saved, prepared(rows.where(new), *lists))
    return topic_shares(model, featured)


def archive_topic_trends(spark: SparkSession, tables: str, k: int = 5, output: str | None = None) -> DataFrame:
    """From archive records to topics over time: year, topic, pages of the year,
    and the topic's mean share in them.

    Stores the text derivative with its language column (``derivative``) and
    the model fitted on its English pages (``topics``) in ``output``.
    """
    ensure_utc(spark)
    output = output or run_dir(spark, "topic-trends")
    pages = derivative(read_table(spark, tables, "captures"), mode=1, with_ids=True, with_language=True)
    pages.write.parquet(join_path(output, "derivative"))
    english = (spark.read.parquet(join_path(output, "derivative")).where("language = 'en' and crawl_date is not null")
               .select("capture_id", F.substring("crawl_date", 1, 4).cast("int").alias("year"), F.coalesce("content", F.lit("")).alias("content")))
    docs = prepared(english, read_table(spark, tables, "stop_terms"), read_table(spark, tables, "lexicon"))
    model, featured, _ = fit_documents(docs, k, save_to=join_path(output, "topics"))
    return topic_shares(model, featured).groupBy("year", "topic").agg(F.count(F.lit(1)).alias("pages"), F.avg("share").alias("share"))


def compare_topic_counts(docs: DataFrame, counts=TOPIC_COUNTS, terms: int = 15, seed: int = 100) -> DataFrame:
    """One model for each number of topics in ``counts``, and how well its topics
    hold together: k, topic, its ``terms`` most probable tokens, their coherence,
    and model_coherence, the mean over the model's topics.

    ``docs`` have their ``tokens`` in text order. They are prepared once for all
    models, which are fitted together. No rows if there are no tokens.
    """
    for k in counts:
        _check_count(k)
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select("tokens").checkpoint()
    vocab = vocabulary(_token_counts(docs.withColumn("doc", F.monotonically_increasing_id()))).checkpoint()
    words = [r["token"] for r in vocab.orderBy("token_id").collect()]
    models = fit_together(_featured(docs, vocab), len(words), counts, LDA_STEPS, SUBSAMPLING_RATE, seed) if words and counts else []
    topics = [(k, topic, [words[i] for i in np.argsort(-weights, kind="stable")[:terms]])
              for k, model in zip(counts, models) for topic, weights in enumerate(model)]
    rows = [(*topic, value) for topic, value in zip(topics, coherences(docs, [t[2] for t in topics]))] if topics else []
    scored = spark.createDataFrame(rows, "k int, topic int, terms array<string>, coherence double")
    return scored.withColumn("model_coherence", F.avg("coherence").over(Window.partitionBy("k")))


def topic_count_choice(spark: SparkSession, tables: str) -> DataFrame:
    """``compare_topic_counts`` over the English rows of the derivative, with 2 to 25 topics."""
    return compare_topic_counts(topic_texts(spark, tables))


def topic_mixtures(model, featured: DataFrame) -> DataFrame:
    """Documents with ``d``, their topic mixture as an array. Spark returns an
    all-zero vector for a document without known tokens; its inferred mixture is
    the prior, the document concentration normalised to sum 1."""
    alpha = model.estimatedDocConcentration().toArray().tolist()
    prior = F.array(*[F.lit(a / sum(alpha)) for a in alpha])
    mixed = model.transform(featured).withColumn("d", vector_to_array("topicDistribution"))
    return mixed.withColumn("d", F.when(F.array_max("d") == 0, prior).otherwise(F.col("d")))


def topic_shares(model, featured: DataFrame) -> DataFrame:
    """One row per document and topic: the document's keys, topic, share."""
    keys = [c for c in featured.columns if c not in ("tokens", "features")]
    return (topic_mixtures(model, featured).select(*keys, F.posexplode("d").alias("topic", "share"))
            .withColumn("topic", F.col("topic").cast("int")))


def _topic_word_probs(model, vocab: DataFrame) -> DataFrame:
    size = model.vocabSize()
    return topic_terms(model, vocab, size).select("topic", "token", F.col("weight").alias("p"))


def topic_relevance(spark: SparkSession, tables: str, k: int = 5, lam: float = 0.6, top: int = 30,
                    saved: str | None = None) -> DataFrame:
    """Top tokens per topic by relevance lam*ln(p_wt) + (1-lam)*ln(p_wt/p_w)
    (Sievert and Shirley 2014), with the topic's share of all tokens."""
    model, featured, vocab = _topics(spark, tables, k, saved)
    total = vocab.agg(F.sum("coll_freq")).first()[0] or 0
    p_w = vocab.select("token", (F.col("coll_freq") / F.lit(total)).alias("p_w"))
    probs = _topic_word_probs(model, vocab).join(bounded(p_w), "token")
    relevance = F.lit(lam) * F.log("p") + F.lit(1 - lam) * F.log(F.col("p") / F.col("p_w"))
    ranked = probs.select("topic", "token", relevance.alias("relevance"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("relevance"), F.asc("token")))
    best = ranked.withColumn("rank", rank).where(F.col("rank") <= top)
    mixed = topic_mixtures(model, featured).select(F.size("tokens").alias("len"), "d")
    shares = (mixed.select("len", F.posexplode("d").alias("topic", "share"))
              .groupBy(F.col("topic").cast("int").alias("topic"))
              .agg((F.sum(F.col("len") * F.col("share")) / F.lit(max(total, 1))).alias("topic_share")))
    return best.join(F.broadcast(shares), "topic").select("topic", "rank", "token", "relevance", "topic_share")


def topic_distance(spark: SparkSession, tables: str, k: int = 5, saved: str | None = None) -> DataFrame:
    """Jensen-Shannon divergence (natural log) between every pair of topics."""
    model, _, vocab = _topics(spark, tables, k, saved)
    probs = _topic_word_probs(model, vocab)
    a = probs.select(F.col("topic").alias("topic_a"), "token", F.col("p").alias("pa"))
    b = probs.select(F.col("topic").alias("topic_b"), "token", F.col("p").alias("pb"))
    m = (F.col("pa") + F.col("pb")) / 2
    term = 0.5 * F.col("pa") * F.log(F.col("pa") / m) + 0.5 * F.col("pb") * F.log(F.col("pb") / m)
    return (a.join(b, "token").groupBy("topic_a", "topic_b").agg(F.sum(term).alias("distance"))
            .select("topic_a", "topic_b", F.greatest(F.col("distance"), F.lit(0.0)).alias("distance")))


# --- check SQL --------------------------------------------------------------

_EN_ROWS = "(SELECT DISTINCT * FROM page_text WHERE content IS NOT NULL AND language = 'en')"
_ROW_TOKS = f"(SELECT *, row_number() OVER () AS rk, {PLAIN_TOKENS_SQL.format(c='content')} AS toks FROM {_EN_ROWS})"
_LONG = f"""(SELECT e.url, e.crawl_date, e.rk, e.pos, coalesce(l.lemma, e.token) AS token FROM
  (SELECT url, crawl_date, rk, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM {_ROW_TOKS}) e
  JOIN lexicon l ON l.token = e.token
  WHERE e.token NOT IN (SELECT term FROM {STOP_SQL})
    AND l.pos IN ('ADJ','ADP','ADV','AUX','CONJ','CCONJ','DET','INTJ','NOUN','PRON','SCONJ','VERB'))"""

topic_texts_SQL = f"""
WITH r AS {_ROW_TOKS}, k AS {_LONG}
SELECT r.url, r.crawl_date, coalesce((SELECT list(k.token ORDER BY k.pos) FROM k WHERE k.rk = r.rk), []) AS tokens
FROM r"""

_VOCAB = f"""(SELECT CAST(row_number() OVER (ORDER BY coll_freq DESC, token) - 1 AS INTEGER) AS token_id, token,
  doc_freq, coll_freq FROM (SELECT token, count(*) AS doc_freq, sum(cnt) AS coll_freq FROM
  (SELECT url, crawl_date, token, count(*) AS cnt FROM {_LONG} GROUP BY ALL) GROUP BY token))"""

topic_vocabulary_SQL = f"SELECT * FROM {_VOCAB}"

topic_bag_of_words_SQL = f"""
SELECT d.url, d.crawl_date, v.token_id, d.cnt
FROM (SELECT url, crawl_date, token, count(*) AS cnt FROM {_LONG} GROUP BY ALL) d JOIN {_VOCAB} v USING (token)"""

word_frequencies_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences FROM (
  SELECT token, count(*) AS occurrences FROM (
    SELECT unnest({PLAIN_TOKENS_SQL.format(c='content')}) AS token FROM page_text
    WHERE content IS NOT NULL AND language = 'en')
  WHERE token NOT IN (SELECT term FROM {STOP_SQL}) GROUP BY token ORDER BY occurrences DESC, token LIMIT 100)"""
