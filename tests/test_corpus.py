import tracemalloc

import pyarrow as pa
import pytest

from tests.oracle import assert_same, duck
from webloom.functions import text
from webloom.functions.text import strip_accents
from webloom.plans import corpus as plans

SQL_JOBS = ["normalize_text", "impurity_scores", "clean_text", "most_impure_documents", "corpus_tokens",
            "gazetteer_entities", "document_entities", "missing_entities", "entity_list_load", "stopword_list",
            "remove_stopwords", "lemmatize_tokens", "pos_filter"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_duckdb_sql(spark, name, which, request):
    tables = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, tables)
    assert_same(df, duck(tables), getattr(plans, f"{name}_SQL"))


def test_accents_are_removed_a_few_texts_at_a_time():
    texts = pa.array(["é一" * 5_000, None, ""] * 400)
    tracemalloc.start()
    folded = strip_accents.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert folded.to_pylist() == ["e一" * 5_000, None, ""] * 400
    assert peak < 4_000_000  # all texts as Python strings take 8 MB, and so do the results


def test_only_runs_beyond_ascii_are_folded():
    # Texts made up for the test: accents, a ligature, marks after ASCII letters, Hangul.
    texts = ["plain", "caf\u00e9 \ufb01ne e\u0301\u0323x \ud55c\u0300 na\u00efve", None, ""]
    seen = []
    text._each(pa.array(texts), lambda run: seen.append(run) or run)
    assert seen == ["\u00e9", "\ufb01", "\u0301\u0323", "\ud55c\u0300", "\u00ef"]
    for fold in (text._strip_accents, text._nfc_then_strip_accents):
        assert text._each(pa.array(texts), fold).to_pylist() == [t and fold(t) for t in texts]
