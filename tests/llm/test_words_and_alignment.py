"""Spelling variants, tokenizer alignment and languages of words, on small rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from webloom.llm import alignment, languages, spelling
from webloom.llm.bpe import byte_characters

ODD = ["", "a", " a  b ", "it's 's  'S don'T", "x\x1cy \x85 z w", " \n\n  a\tb \r\n", "é ́x İ Σς", "日本 123４ ½²",
       "<|endoftext|>a</s> <s>", "\U0001f600\U0001f600 x​", "a\x00b", "▁ under", "word " * 3000, "same text here", "same text here", None]


def near(a, b):
    """Whether one inserted, deleted or replaced character tells a from b."""
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a != b and (a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:])


@pytest.mark.parametrize("part, alike", [(100_000, 100_000), (200, 5)])
def test_spelling_variants_match_brute_force(spark, monkeypatch, part, alike):
    monkeypatch.setattr(spelling, "WORDS_PER_PART", part)
    monkeypatch.setattr(spelling, "MOST_ALIKE", alike)
    rng = random.Random(6)
    words = ["".join(rng.choices("aBé", k=rng.randint(2, 8))) for _ in range(700)]
    texts = ["1 ".join(rng.choices(words, weights=range(1, len(words) + 1), k=40)) for _ in range(250)] + [("z" * 60 + ".") * 9 + "z" * 61 + "!" + "z" * 61 + "/" + "z" * 61]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (7, "")], "doc_id bigint, text string")
    count = Counter(w.lower() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    count = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    form, want = {}, {}
    for w, n in count.items():
        others = sorted((-count[v], v) for v in count if near(w, v))
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
        want[w] = (form[w], n, len(others), count.get(form[w]))
    for w, values in want.items():
        root = w
        while form[root]:
            root = form[root]
        want[w] = (values[0], root, *values[1:])
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spelling.words_of(docs)).collect()}
    assert {w: (v, got.get(w)) for w, v in want.items() if got.get(w) != v} == {} and len(got) == len(want)
    assert want["z" * 61][0] == "z" * 60 and len({w for w in want if want[w][0]}) > 50


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(spelling.words_of(spark.createDataFrame([(1, None)], "doc_id int, text string"))).count() == 0


def brute_alignment(text, a, b):
    """Token ids, groups and links of one text, byte by byte."""
    back = {c: i for i, c in byte_characters().items()}
    whole = (" " + (text or "")).encode()
    a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    a_bytes = [bytes(back[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return [], [], [], Counter()
    of_a, of_b = ([n for n, t in enumerate(tokens) for _ in t] for tokens in (a_bytes, b_bytes))
    links = Counter((a_ids[x], b_ids[y]) for x, y in set(zip(of_a, of_b)))
    ends = [i for i in range(len(whole)) if of_a[i:i + 1] != of_a[i + 1:i + 2] and of_b[i:i + 1] != of_b[i + 1:i + 2]]
    pieces, start = [], 0
    for end in ends:
        own = [sorted({of[i] for i in range(start, end + 1)}) for of in (of_a, of_b)]
        pieces.append(",".join(str(a_ids[i]) for i in own[0]) + "|" + ",".join(str(b_ids[i]) for i in own[1]))
        start = end + 1
    return a_ids, b_ids, pieces, links


def test_corpus_alignment_matches_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "AT_ONCE", 4_000)  # long texts are encoded in parts
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id bigint, text string, links int").write.parquet(f"{scratch}/documents.parquet")
    want = [brute_alignment(t, a, b) for t in ODD]
    count = sum((links for *_, links in want), Counter())
    best = {}
    for (_, y), n in count.items():
        best[y] = max(n, best.get(y, 0))
    rows = {r["doc_id"]: r for r in alignment.corpus_alignment(spark, scratch, folder).collect()}
    assert len(rows) == len(ODD) and sum(not a_ids for a_ids, *_ in want) >= 2
    for i, (a_ids, b_ids, pieces, links) in enumerate(want):
        assert tuple(rows[i])[1:] == (len(a_ids), len(b_ids), len(pieces), sum(links.values()), sum(n for p, n in links.items() if count[p] == best[p[1]]),
                                      sum(n * count[p] for p, n in links.items()), hashlib.sha256(";".join(pieces).encode()).hexdigest() if pieces else ""), ODD[i]


def test_align_returns_tokens_and_links(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        row = alignment.align(spark.createDataFrame([(1, "tokenizers differ")], "doc_id int, text string"), f.read(), g.read()).first()
    assert row["a_stops"][-1] == len(row["a_ids"]) and row["b_stops"][-1] == len(row["b_ids"]) and len(row["a_stops"]) == len(row["b_stops"])
    assert {x["a"] for x in row["links"]} == set(row["a_ids"]) and {x["b"] for x in row["links"]} == set(row["b_ids"])


# Made-up languages, each with syllables of its own.
SYLLABLES = {"xa": ["ka", "to", "ri", "mu"], "xb": ["sch", "ein", "ung", "tür"], "xc": ["eau", "oui", "çe", "lle"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_and_mixed_texts(spark, scratch):
    rng = random.Random(8)
    rows = [(i, made_up(rng, lang, rng.choice([3, 30, 200])), lang, "x") for i in range(400) for lang in [sorted(SYLLABLES)[i % 3]]]
    odd = [(1000, None), (1001, ""), (1002, "12 + 3 = ?"), (1003, made_up(rng, "xa", 60_000).upper())]
    spark.createDataFrame(rows + [(i, t, None, "x") for i, t in odd], "doc_id bigint, text string, lang string, lang_pred string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in languages.corpus_languages(spark, scratch).collect()}
    assert len(got) == 404 and sum(got[i]["lang_pred"] == lang for i, _, lang, _ in rows) >= 396 and 50 < sum(r["held_out"] for r in got.values()) < 150
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3 and got[1003]["lang_pred"] == "xa"
    tagger = languages.fit([(lang, text) for _, text, lang, _ in rows[:200]])
    text = made_up(rng, "xa", 20) + ". " + made_up(rng, "xb", 20)
    found = tagger.tag(languages.read_words([text], languages.np.zeros(1, int))).argmax(1)
    assert [tagger.labels[i] for i in found] == ["xa"] * 20 + ["xb"] * 20


def test_language_without_examples_or_with_one_language(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, None, "en")], "doc_id int, text string, lang string")
    empty = languages.train(docs.where("lang is null"))
    assert {tuple(r) for r in languages.identify(docs, empty).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert {tuple(r) for r in languages.identify(docs, languages.train(docs)).collect()} == {(1, "en", 1.0), (2, "und", 0.0)}
    assert languages.identify(docs.limit(0), empty).count() == 0
