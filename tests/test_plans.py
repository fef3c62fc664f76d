"""Physical-plan shape of key jobs: pruned and filtered scans, bounded top-k,
broadcast look-ups, partial per-group limits, and Python only where needed."""

from webloom.operators.pages import derivative
from webloom.plans import collection, corpus, topics
from webloom.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_domains_reads_one_column_and_takes_bounded_top_k(spark, sf001):
    plan = plan_of(collection.top_domains(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "[domain#" in scan and "PushedFilters: [IsNotNull(domain)]" in scan


def test_crawl_frequency_is_partially_aggregated_and_has_no_python(spark, sf001):
    plan = plan_of(collection.crawl_frequency(spark, sf001))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    assert "EvalPython" not in plan


def test_tokens_are_computed_once_for_each_scan(spark, sf001):
    for df in (topics.topic_vocabulary(spark, sf001), corpus.lemmatize_tokens(spark, sf001)):
        plan = plan_of(df)
        assert plan.count("ArrowEvalPython") <= plan.count("FileScan parquet") - plan.count("BroadcastExchange")


def test_lexicon_lookup_is_a_broadcast_join(spark, sf001):
    plan = plan_of(corpus.pos_filter(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_only_unicode_normalisation_runs_python(spark, sf001):
    assert "ArrowEvalPython" in plan_of(corpus.normalize_text(spark, sf001))
    captures = read_table(spark, sf001, "captures")
    for df in (corpus.clean_text(spark, sf001), corpus.impurity_scores(spark, sf001),
               corpus.corpus_tokens(spark, sf001), derivative(captures, mode=1), derivative(captures, mode=2)):
        assert "EvalPython" not in plan_of(df)
