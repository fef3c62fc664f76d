import re

import duckdb
import pytest

from webloom.plans import corpus as plans


def _tokens(text):
    return re.findall(r"(?:[^\W\d]|_)+", text.lower()) if text else []


def _merge(tokens, entries):
    by_len = sorted({len(e) for e in entries if len(e) >= 2}, reverse=True)
    out, i = [], 0
    while i < len(tokens):
        for n in by_len:
            if tuple(tokens[i:i + n]) in entries:
                out.append(" ".join(tokens[i:i + n]))
                i += n
                break
        else:
            out.append(tokens[i])
            i += 1
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_phrase_tokens_match_brute_force(spark, which, request):
    tables = request.getfixturevalue(which)
    con = duckdb.connect()
    docs = con.execute(f"SELECT doc_id, text FROM '{tables}/speeches.parquet' WHERE text IS NOT NULL").fetchall()
    lines = [r[0] for r in con.execute(f"SELECT line FROM '{tables}/entity_list.parquet'").fetchall()]
    entries = {tuple(re.findall(r"(?:[^\W\d]|_)+", ln.strip(" \t"))) for ln in lines if ln.strip(" \t")}
    want = {d: _merge(_tokens(t), entries) for d, t in docs}
    got = {r["doc_id"]: list(r["tokens"]) for r in plans.phrase_tokens(spark, tables).collect()}
    assert got == want
    assert any(" " in t for toks in got.values() for t in toks)
    for d, t in docs:
        assert " ".join(got[d]) == " ".join(_tokens(t))


def test_merge_prefers_longest_then_leftmost(spark):
    from webloom.operators.text import merge_phrases
    # Token lists and entries made up for the test.
    docs = spark.createDataFrame([(1, ["a", "b", "c", "d", "b", "c"]), (2, []), (3, ["b", "c", "d"])],
                                 "doc_id bigint, tokens array<string>")
    phrases = spark.createDataFrame([("a b",), ("b c d",), ("b c",), ("X y",), ("c d",)], "phrase string")
    got = {r["doc_id"]: r["tokens"] for r in merge_phrases(docs, "tokens", phrases).collect()}
    assert got == {1: ["a b", "c d", "b c"], 2: [], 3: ["b c d"]}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_capitalised_spans_match_python_regex(spark, which, request):
    tables = request.getfixturevalue(which)
    con = duckdb.connect()
    docs = con.execute(f"SELECT doc_id, text FROM '{tables}/speeches.parquet' WHERE text IS NOT NULL").fetchall()
    pattern = re.compile(r"(?<![^\W\d_])(?:[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+)(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+)+(?![^\W\d_])")
    want = {}
    for d, t in docs:
        for m in pattern.findall(t):
            want[(d, m)] = want.get((d, m), 0) + 1
    got = {(r["doc_id"], r["span"]): r["occurrences"] for r in plans.capitalised_spans(spark, tables).collect()}
    assert got == want
