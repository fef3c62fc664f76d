"""The jobs over a folder of tables, against brute force: digests, ties, odd
rows, extra columns and empty tables."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from webloom.llm import bpe, credentials, neighbours, packing, repeats, similarity, topk, urls

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int"


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def made_up(seed=2):
    """Made-up texts with credentials, a shared passage, copies and odd rows."""
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    secrets = ["password = hunter22", "API-key: no", "api_key:'abc/def='", "AKIA" + "Z9" * 9, "AKIA12", "0123456789abcdef" * 2, 'token"  : "x.y-z_1"', "secretsecret=abcdef", "é PassWd=ÄÖ"]
    texts = [" ".join([*rng.choices(words, k=rng.choice([1, 30, 300])), rng.choice([passage, "", ""]), *rng.sample(secrets, 2), "end"]) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", "", "   ", None, "x" * 70_000, "long " * 30_000]
    return [(i, t, "en", "s", len(t or ""), 1) for i, t in enumerate(texts)]


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame(made_up(), DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_secrets(spark, tables):
    rules = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": ("(AKIA[A-Z0-9]+)", 1, 20), "hex": ("([0-9a-f]+)", 1, 24)}
    got = {r["doc_id"]: r for r in credentials.corpus_secrets(spark, tables).collect()}
    for doc, text, *_ in made_up():
        found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(rules.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        spans = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))
        assert got[doc]["spans"] == spans and got[doc]["base_sha256"] == sha(spans)
        assert [got[doc][f"n_{k}"] for k in rules] == [sum(f[3] == k for f in found) for k in rules]


def test_tokens_and_packing(spark, tables):
    folder = os.environ["TOKENIZER_DIR"]
    known = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")), special_tokens={})
    encoded = {r["doc_id"]: tuple(r)[1:] for r in bpe.encoded_corpus(spark, tables, folder).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    packed = packing.packed_corpus(spark, tables, folder).collect()
    for doc, text, *_ in made_up():
        ids = known.encode_ordinary(text or "")
        assert encoded[doc] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or ""))
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed if r["doc_id"] == doc)
        assert own == [(i, s, len(ids[s:s + 4096]), zlib.crc32(ids[s:s + 4096].tobytes())) for i, s in enumerate(range(0, len(ids), 4096))]
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in map(sorted, sequences.values()):
        ends = np.cumsum([n for _, n in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_repeats_and_near_copies(spark, tables):
    kept = {r["doc_id"]: r for r in repeats.corpus_without_repeats(spark, tables).collect()}
    seen = set()
    for doc, text, *_ in made_up():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        gone = np.zeros(len(words), bool)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            gone[s:s + 20] |= window in seen
            seen.add(window)
        assert tuple(kept[doc])[1:] == (len(words), gone.sum(), sha(" ".join(w for w, g in zip(words, gone) if not g)))
    classes = {r["doc_id"]: r["component_id"] for r in similarity.corpus_near_copies(spark, tables).collect()}
    assert classes[60] == classes[0] == 0 and classes[62] == 62 and classes[64] == 64


def test_searches_with_ties(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(500)] + [(600, None), (650, [float("nan")] * 6), (700, [0.0] * 6)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    sound = {i: np.floor(256 * np.array(v)) for i, v in rows if i not in (600, 650)}
    got = {}
    for r in topk.corpus_top_k(spark, scratch).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    assert set(got) == {i for i in sound if i % 50 == 0}
    for q, found in got.items():
        want = sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q)[:5]
        assert sorted(found) == [(k + 1, *w) for k, w in enumerate(want)]
    near = {}
    for r in neighbours.corpus_neighbours(spark, scratch).collect():
        near.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    assert set(near) == {i for i in sound if i % 20 == 0 and i != 700}
    assert all(len(found) == 20 and [f[1:] for f in sorted(found)] == sorted(f[1:] for f in found) for found in near.values())


def test_urls(spark, scratch):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    found = [f"{s}{h}{p}" for s in ("http://", "HTTPS://") for h in ("example.org", "www.Example.ORG", "badexample.org", "a.com", "com", "x.net")
             for p in ("", "/", "/es/a", "/es", "/en/12?x", "/fr/#y", "/de/b", "?q=/de/")] + [None, "", "no scheme/de/"]
    spark.createDataFrame(list(enumerate(found)), "page_id bigint, url string").write.parquet(f"{scratch}/pages.parquet")
    for r in urls.judged_pages(spark, scratch).collect():
        m = re.match(r".*?://([^/?#]*)([^?#]*)", found[r["page_id"]] or "", re.S)
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h) + len(p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert r["verdict"] == max(fits)[2] if fits else r["verdict"] in ("allow", "block")
