import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from webloom.operators.coherence import coherences, window_counts
from webloom.operators.pages import derivative
from webloom.operators.topicmodels import digamma, fit_together, infer, trigamma
from webloom.plans import topics as plans
from webloom.session import join_path

SQL_JOBS = ["topic_texts", "topic_vocabulary", "topic_bag_of_words", "word_frequencies"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_duckdb_sql(spark, name, which, request):
    tables = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, tables)
    assert_same(df, duck(tables), getattr(plans, f"{name}_SQL"))


def test_lda_topics_laws(spark, sf001):
    rows = plans.lda_topics(spark, sf001).collect()
    vocab = {r["token"] for r in plans.topic_vocabulary(spark, sf001).collect()}
    assert {r["topic"] for r in rows} == set(range(5))
    for t in range(5):
        mine = sorted((r for r in rows if r["topic"] == t), key=lambda r: r["term_rank"])
        assert [r["term_rank"] for r in mine] == list(range(1, min(15, len(vocab)) + 1))
        assert len({r["token"] for r in mine}) == len(mine) and all(r["token"] in vocab for r in mine)
        weights = [r["weight"] for r in mine]
        assert all(0 < w <= 1 for w in weights) and weights == sorted(weights, reverse=True)


def test_document_topics_sum_to_one(spark, sf001):
    df = plans.document_topics(spark, sf001)
    sums = df.groupBy("url", "crawl_date").agg(F.sum("share").alias("s"), F.count("*").alias("n")).collect()
    n_docs = duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT url, crawl_date FROM page_text WHERE content IS NOT NULL "
        "AND language = 'en')").fetchone()[0]
    assert len(sums) == n_docs
    assert all(abs(r["s"] - 1) < 1e-6 and r["n"] == 5 for r in sums)


def test_topic_relevance_and_distance_laws(spark, sf001):
    rel = plans.topic_relevance(spark, sf001).collect()
    shares = {r["topic"]: r["topic_share"] for r in rel}
    assert abs(sum(shares.values()) - 1) < 1e-6 and len(shares) == 5
    assert all(len([r for r in rel if r["topic"] == t]) == 30 for t in range(5))
    dist = {(r["topic_a"], r["topic_b"]): r["distance"] for r in plans.topic_distance(spark, sf001).collect()}
    assert len(dist) == 25
    for (a, b), d in dist.items():
        assert 0 <= d <= math.log(2) + 1e-12 and abs(d - dist[(b, a)]) < 1e-12
        if a == b:
            assert abs(d) < 1e-12


def test_new_pages_get_topics_from_the_saved_model(spark, sf001, scratch):
    rows = plans.topics_of_new_pages(spark, sf001).collect()
    sums = {}
    for r in rows:
        sums.setdefault((r["url"], r["crawl_date"]), []).append(r["share"])
    assert sums and all(len(s) == 5 and abs(sum(s) - 1) < 1e-6 for s in sums.values()) and all(crawled[:4] >= "2020" for _, crawled in sums)
    docs = spark.createDataFrame([("old", ["a", "b"] * 9), ("older", ["c", "d"] * 9)], "url string, tokens array<string>")
    plans.fit_documents(docs, 2, save_to=join_path(scratch, "m"))
    new = spark.createDataFrame([("new", ["a", "a", "b", "unseen"]), ("strange", ["unseen"]), ("empty", [])], "url string, tokens array<string>")
    model, featured, _ = plans.load_topics(spark, join_path(scratch, "m"), new)
    shares = {(r["url"], r["topic"]): r["share"] for r in plans.topic_shares(model, featured).collect()}
    assert len(shares) == 6 and shares["strange", 0] == shares["empty", 0] and abs(shares["strange", 0] + shares["strange", 1] - 1) < 1e-9


def test_topic_trends_of_archived_pages(spark, sf001, scratch):
    rows = plans.archive_topic_trends(spark, sf001, output=join_path(scratch, "trends")).collect()
    years = {r["year"] for r in rows}
    assert len(rows) == 5 * len(years) > 0
    for year in years:
        own = [r for r in rows if r["year"] == year]
        assert len({r["pages"] for r in own}) == 1 and abs(sum(r["share"] for r in own) - 1) < 1e-6
    assert spark.read.parquet(join_path(scratch, "trends/derivative")).where("language is not null").count() > 0


def brute_coherence(docs, terms, window=110):
    windows = [set(d[s:s + window]) for d in docs for s in range(max(len(d) - window + 1, min(len(d), 1)))]
    p = {(x, y): sum(x in w and y in w for w in windows) / len(windows) for x in terms for y in terms}
    v = [[math.log((p[x, y] + 1e-12) / (p[x, x] * p[y, y])) / -math.log(p[x, y] + 1e-12) for y in terms] for x in terms]
    whole = [sum(column) for column in zip(*v)]
    return sum(sum(a * b for a, b in zip(row, whole)) / math.hypot(*row) / math.hypot(*whole) for row in v) / len(terms)


def test_window_counts_across_blocks(spark):
    rng = random.Random(3)
    docs = [rng.choices("abcdefgh", [1, 1, 2, 3, 9, 50, 50, 90], k=n) for n in (0, 1, 9, 10, 11, 64, 500)]
    df = spark.createDataFrame([(d,) for d in [*docs, None]], "tokens array<string>").repartition(3)
    total, both = window_counts(df, list("abcdx"), window=10, block=7)
    windows = [set(d[s:s + 10]) for d in docs for s in range(max(len(d) - 9, min(len(d), 1)))]
    assert total == len(windows)
    assert both.tolist() == [[sum(x in w and y in w for w in windows) for y in "abcdx"] for x in "abcdx"]
    assert coherences(df, [["a", "x"], []]) == [None, None]


def test_topic_count_choice(spark, sf001):
    rows = plans.topic_count_choice(spark, sf001).collect()
    assert sorted((r["k"], r["topic"]) for r in rows) == [(k, t) for k in (2, 5, 10, 15, 20, 25) for t in range(k)]
    docs = [r["tokens"] for r in plans.topic_texts(spark, sf001).collect()]
    for k in (2, 5, 10, 15, 20, 25):
        own = [r for r in rows if r["k"] == k]
        assert all(len(set(r["terms"])) == 15 for r in own)
        assert all(abs(r["model_coherence"] - sum(o["coherence"] for o in own) / k) < 1e-9 for r in own)
        assert abs(own[0]["coherence"] - brute_coherence(docs, own[0]["terms"])) < 1e-6
    assert plans.compare_topic_counts(spark.createDataFrame([([],)], "tokens array<string>")).count() == 0


def test_digamma_and_trigamma():
    x = np.array([0.01, 0.5, 1, 7, 300])
    assert np.allclose(digamma(x + 1) - digamma(x), 1 / x) and np.allclose(trigamma(x) - trigamma(x + 1), 1 / x**2)
    assert abs(digamma(x)[2] + 0.5772156649) < 1e-8 and abs(trigamma(x)[2] - math.pi**2 / 6) < 1e-8


def test_topics_of_many_documents_settle_as_each_alone():
    rng = np.random.default_rng(5)
    known, times, prior = rng.random((40, 12, 4)) ** 8, rng.integers(0, 9, (40, 12)).astype(float), np.full(4, 0.25)
    start = rng.gamma(100, 0.01, (40, 4))
    together = infer(known, times, prior, start)
    assert np.allclose(together.sum(1), times.sum(1) + 1)
    for i in range(40):
        now, change = start[i], 1
        while change > 1e-6:
            theta = np.exp(digamma(now))
            new = prior + theta * ((times[i] / (known[i] @ theta)) @ known[i])
            now, change = new, np.abs(new - now).mean()
        assert np.abs(together[i] - now).max() < 0.2


def test_models_fitted_together_find_the_topics_in_one_pass_each_step(spark):
    rng = random.Random(7)
    kinds = ["abcdef", "ghijkl", "mnopqr"]
    docs = spark.createDataFrame([(rng.choices(kinds[i % 3], k=40),) for i in range(300)] + [([],)], "tokens array<string>")
    plans.shared_dir(spark)
    model = CountVectorizer(inputCol="tokens", outputCol="features").fit(docs)
    jobs = []
    for counts in ([3], [3, 2, 5]):
        group = f"fit {counts}"
        spark.sparkContext.setJobGroup(group, group)
        fitted = fit_together(model.transform(docs), 18, counts, steps=20, rate=0.3, seed=1)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert [m.shape for m in fitted] == [(k, 18) for k in counts]
        best = {"".join(sorted(model.vocabulary[i] for i in np.argsort(-topic)[:6])) for topic in fitted[0]}
        assert best == set(kinds)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_comparing_topic_counts_of_a_single_document(spark):
    rows = plans.compare_topic_counts(spark.createDataFrame([(["a", "b", "a"],)], "tokens array<string>"), counts=(2, 3)).collect()
    assert sorted((r["k"], r["topic"], sorted(r["terms"])) for r in rows) == [(k, t, ["a", "b"]) for k in (2, 3) for t in range(k)]
