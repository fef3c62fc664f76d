"""Tokenizers, packing, chats, vector searches and URL rules on small rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from webloom.llm import bpe, chat, neighbours, packing, topk
from webloom.llm.neighbours import nearest
from webloom.llm.topk import top_k
from webloom.llm.urls import filter_urls

ODD = ["", "a", "it's 's  'S don'T", "x\x1cy \x85 z\u00a0w", " \n\n  a\tb \r\n", "e\u0301 \u0301x \u0130 \u03a3\u03c2", "\u65e5\u672c 123\uff14 \u00bd\u00b2",
       "<|endoftext|>a", "\U0001f600\U0001f600 x\u200b", "a\x00b", "word " * 9000, None]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_agrees_with_tiktoken_and_decodes(spark):
    ranks = bpe.read_ranks(folder("byte_bpe_multi_50k.tiktoken"))
    known, made = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}), bpe.definition(ranks)
    encoded = bpe.encode(spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string"), made)
    for r in encoded.collect():
        text = ODD[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text)
        assert r["offsets"] == known.decode_with_offsets(r["ids"])[1]
    assert {r["doc_id"]: bytes(r["text"]).decode() for r in bpe.decode(encoded, made).collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    with open(folder("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack(packing.token_pieces(spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string"), definition, length=64), 64).collect()
    for i, text in enumerate(ODD):
        assert sum(r["length"] for r in rows if r["doc_id"] == i) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        pieces = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        assert [t for _, ids in pieces for t in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for r in rows:
        assert len(r["ids"]) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_get_the_ids_of_the_whole_text(name):
    with open(folder(name), encoding="utf-8") as f:
        encoder = packing.WordTokenizer(f.read())
    assert encoder.by_words == (name == "word_bpe_49k.json")
    rng, plain = random.Random(6), [chr(c) for c in (*range(33, 127), *range(161, 256))]
    some = [*plain, "'s", "'LL", "Ab", "12", "\u212a", "\u1e9e", "\u0130", "e\u0301", "<|", "|>"]
    words = [*plain, *(f"a{c}B" for c in plain), *("".join(rng.choices(some, k=rng.randrange(1, 9))) for _ in range(5000))]
    for at in range(0, len(words), 50):
        text = " ".join(words[at:at + 50])
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_repeated_pieces_keep_their_own_ids(spark):
    rows = [(1, 0, 0, 2, [5, 6]), (1, 0, 0, 2, [7, 8]), (None, 0, 0, 1, [9])]
    packed = packing.pack(spark.createDataFrame(rows, packing.PIECES), 4).collect()
    assert sorted(r["ids"] for r in packed) == [[5, 6], [7, 8], [9]]
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == 3


def test_digest_of_a_slice():
    ids = pa.array([[1], [2, 3], []], pa.list_(pa.int32()))
    assert packing.digest(ids[1:]).to_pylist() == [zlib.crc32(np.array([2, 3], "<u4").tobytes()), 0]


def test_lower_bound_and_best_fit():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 21, 40)
        bins, _, fill = packing.best_fit(lengths, 20)
        assert packing.lower_bound(np.bincount(lengths, minlength=21)) <= len(fill) == len(set(bins)) and fill.max() <= 20
    assert packing.lower_bound(np.bincount([11] * 5, minlength=21)) == 5


def test_chats_survive_the_round_trip():
    rng = random.Random(4)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<\\/s>", "\n", "user", "ok", "[\\\\INST]", "assistant", ""]
    for _ in range(2000):  # made-up turns full of control strings
        turns = [(rng.choice(["user", "assistant", "", "a\nb", "x</s>", "c\\n"]), "".join(rng.choices(parts, k=rng.randrange(6)))) for _ in range(rng.randrange(5))]
        text, spans = chat.format_turns(turns)
        assert chat.parse(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def vectors():
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(60)]  # one very common vector
    return rows + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [float("inf")] * 8), (904, [0.0] * 8)]


@pytest.mark.parametrize("search, zero", [(top_k, True), (nearest, False)])
def test_searches_match_brute_force(spark, search, zero, monkeypatch):
    monkeypatch.setattr(topk, "PART", 60)  # several index parts and pieces of a leaf
    monkeypatch.setattr(neighbours, "PIECE", 60)
    df = spark.createDataFrame(vectors(), "vec_id bigint, embedding array<double>")
    sound = [(i, np.array(v)) for i, v in vectors() if i < 900 or zero and i == 904]
    got, hits, total = {}, 0, 0
    for r in search(df, F.col("vec_id") % 10 == 0, k=7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for i, q in sound:
        if i % 10 == 0:
            want = sorted((-float(v @ q), j) for j, v in sound if j != i)[:7]
            mine = sorted(got[i])
            assert [m[0] for m in mine] == list(range(1, 8))
            if search is top_k:
                assert np.allclose([m[2] for m in mine], [-s for s, _ in want])
            hits += sum(m[2] >= -want[-1][0] - 1e-9 for m in mine)
            total += 7
    assert hits >= 0.9 * total
    assert search(df.limit(0), F.lit(True)).count() == 0


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/a", "block"), ("example.org", "/ab", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://EXAMPLE.org/abc?q": ("example.org", "/abc", "example.org/ab", "allow"), "x://www.example.org/a": ("www.example.org", "/a", "example.org/a", "block"),
            "http://badexample.org/a#f": ("badexample.org", "/a", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"), "example.org/a": ("", "", None, "allow"),
            None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "extra") for u in [*urls, None]], "url string, host string")
    got = filter_urls(pages, rules).collect()
    assert len(got) == 7 and all(tuple(r["judged"]) == urls[r["url"]] and r["host"] == "extra" for r in got)
