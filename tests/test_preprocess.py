import re
import unicodedata

import duckdb
import pytest

from webloom.plans import corpus as plans

BULLETS = "\u2022\u2023\u2043\u25CF\u25E6\u25AA\u204C\u204D"
QUOTES = str.maketrans({c: "'" for c in "\u2018\u2019\u201A\u201B\u2032"} | {c: '"' for c in "\u201C\u201D\u201E\u201F\u2033"})


def normalize(s):
    s = re.sub(f"(^|[\\r\\n\\x0b])[{BULLETS}]", r"\1-", s)
    s = re.sub(r"([^\W\d_]{2,})-\s+([^\W\d_]{2,})", r"\1\2", s)
    s = s.translate(QUOTES)
    s = re.sub("[\u200B\u200C\u200D\u2060\uFEFF]", "", s)
    s = re.sub(r"(?:\r\n|[\n\x0b])+", "\n", s)
    s = re.sub(r"[^\S\n]+", " ", s).strip()
    s = unicodedata.normalize("NFKD", unicodedata.normalize("NFC", s))
    return "".join(c for c in s if not unicodedata.combining(c))


def clean(s):
    if len(s) < 10:
        return s
    s = re.sub(r"(\[|\()ibid\..*?(\]|\))", "", s.replace("\n", " "))
    return re.sub(r"\[.*?\d+.*?\]", "", s)


def merge(tokens, entries):
    sizes = sorted({len(e) for e in entries if len(e) >= 2}, reverse=True)
    out, i = [], 0
    while i < len(tokens):
        for n in sizes:
            if tuple(tokens[i:i + n]) in entries:
                out.append(" ".join(tokens[i:i + n]))
                i += n
                break
        else:
            out.append(tokens[i])
            i += 1
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_corpus_preprocess_matches_python(spark, which, request, scratch):
    tables = request.getfixturevalue(which)
    con = duckdb.connect()
    q = lambda sql: con.execute(sql.replace("T/", f"{tables}/")).fetchall()
    docs = q("SELECT doc_id, text FROM 'T/speeches.parquet' WHERE text IS NOT NULL")
    entries = {tuple(re.findall(r"[^\W\d]+", ln.strip(" \t"))) for (ln,) in q("SELECT line FROM 'T/entity_list.parquet'")
               if ln.strip(" \t")}
    stops = {t.strip().lower() for (t,) in q("SELECT term FROM 'T/stop_terms.parquet'")} - {""}
    lemmas = {t: l for t, l in q("SELECT token, lemma FROM 'T/lexicon.parquet'") if l is not None}
    want = {}
    for doc_id, text in docs:
        toks = re.findall(r"[^\W\d]+", clean(normalize(text)).lower())
        toks = [t for t in merge(toks, entries) if t not in stops]
        want[doc_id] = [lemmas.get(t, t) for t in toks]
    got = {r["doc_id"]: list(r["tokens"]) for r in plans.corpus_preprocess(spark, tables, output=scratch + "/out")
           .collect()}
    assert got == want
    lines = spark.read.text(scratch + "/out/tokens.txt").count()
    assert lines == len(want)
