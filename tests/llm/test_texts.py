"""Text operators against brute force, on small rows with odd cases."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
from webloom.llm import repeats, similarity
from webloom.llm.credentials import RULES, redacted, scan
from webloom.llm.repeats import without_repeats
from webloom.llm.similarity import near_copies
from webloom.session import shared_dir

SCHEMA = "doc_id bigint, text string, part int, n string"


def corpus(seed=3):
    """Made-up texts: copies, near copies, shared passages, and odd rows whose
    extra columns carry names that the operators use themselves."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 5, 12, 40, 120, 400]))] for _ in range(60)]
    passage = [rng.choice(vocabulary) for _ in range(33)]
    for i in range(0, 60, 3):
        at = rng.randrange(len(base[i]) + 1)
        base[i] = base[i][:at] + passage + base[i][at:]
    near = []
    for words in base[:40]:
        words = list(words)
        for _ in range(max(1, len(words) // 60)):
            words[rng.randrange(len(words))] = "changed"
        near.append(words)
    texts = [" ".join(w) for w in base + near + base[:10]] + ["", " \n\t ", "é\u00a0x \x0b y", "same " * 60]
    rows = [(i * 7 % 1009, t, i, "x") for i, t in enumerate(texts)]
    return rows + [(5000, None, None, None)]


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.mark.parametrize("length, chars_per_part", [(3, 5_000), (20, 5_000), (20, repeats.CHARS_PER_PART)])
def test_repeats_match_brute_force(spark, monkeypatch, length, chars_per_part):
    monkeypatch.setattr(repeats, "CHARS_PER_PART", chars_per_part)
    rows, seen, want = corpus(), set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = words_of(text)
        gone = [False] * len(words)
        for s in range(len(words) - length + 1):
            window = tuple(words[s:s + length])
            if window in seen:
                gone[s:s + length] = [True] * length
            seen.add(window)
        want[doc] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], words_of(r["text"])) for r in without_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()}
    assert got == want


def test_repeats_with_repeated_and_missing_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (None, None)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] is None, r["n_removed"]) for r in got) == [(False, 30), (True, 0), (True, 0)]
    assert without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("size, percent, most", [(3, 90, 1000), (5, 80, 1000), (2, 50, 1000), (2, 50, 6), (3, 80, 4)])
def test_near_copies_match_brute_force(spark, monkeypatch, size, percent, most):
    monkeypatch.setattr(similarity, "MOST", most)  # small regions are split over tasks
    rows = corpus()
    if most < 1000:  # a large group of made-up near copies, and copies of these
        rng, words = random.Random(9), [f"v{i}" for i in range(60)]
        rows += [(6000 + i, " ".join(rng.choice(words) if rng.random() < 0.03 else w for w in words), i, "x") for i in range(60)]
    sets = {}
    for doc, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_copies(spark.createDataFrame(rows, SCHEMA), size, f"{percent / 100}").collect()}
    assert got == {d: (len(s), root[d]) for d, s in sets.items()}


def test_near_copies_of_nothing(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


# Credentials made up for the test.
KEY, HEX = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2


def test_scan_reads_only_what_the_ledger_lacks(spark, scratch):
    ledger = scratch + "/ledger"
    rows = [("a", f"x Password: hunter22 é {KEY}"), ("b", f"x Password: hunter22 é {KEY}"), ("c", None), (None, f"token='{HEX}'"), ("d", "secret=abc")]
    got = scan(spark.createDataFrame(rows, "path string, text string"), ledger).collect()
    found = {r["path"]: [(RULES[f["kind"]].kind, f["start"], f["stop"]) for f in r["findings"]] for r in got}
    assert len(got) == 5 and found["a"] == found["b"] == [("assign", 2, 20), ("access", 23, 43)]
    assert found["c"] == found["d"] == [] and found[None] == [("assign", 0, 39), ("hex", 7, 39)]
    entries = spark.read.parquet(ledger).count()
    more = spark.createDataFrame([*rows, ("e", "new")], "path string, text string")
    assert scan(more, ledger).count() == 6 and spark.read.parquet(ledger).count() == entries + 1
    assert scan(more, ledger, rule_version="2").count() == 6 and spark.read.parquet(ledger).count() == 2 * entries + 2


def test_redaction_keeps_the_rest(spark, scratch):
    rows = [(1, f"é token='{HEX}' end", "k"), (2, None, "k"), (3, "clean", None)]
    got = redacted(spark.createDataFrame(rows, "doc_id int, text string, blob string"), scratch + "/ledger").collect()
    assert {r["doc_id"]: (r["text"], r["blob"]) for r in got} == {1: ("é [removed]' end", "k"), 2: (None, "k"), 3: ("clean", None)}


def test_classifier_tells_held_out_texts_apart():
    from webloom.llm.quality import fit

    rng = np.random.default_rng(1)

    def text(good):
        words = ["".join(rng.choice(list("aeinorst"), 5)) for _ in range(int(rng.integers(3, 200)))]
        return " ".join(words if good else [w + "%%#" for w in words]).encode()

    network = fit([(text(i % 2), i % 2) for i in range(300)])
    assert all((network.score(text(i % 2)) >= 0.5) == bool(i % 2) for i in range(200))
    assert 0 <= network.score(b"") <= 1


def test_near_copies_store_only_texts_that_others_may_resemble(spark):
    folder = Path(shared_dir(spark), "webloom", "near-copies")
    before = set(folder.glob("*"))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(50))) for i in range(40)]
    rows.append((40, rows[0][1] + " more"))
    found = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), 5, "0.8")
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % 40 for i in range(41)}
    stored, = set(folder.glob("*")) - before
    assert sorted(r["key"] for r in spark.read.parquet(str(stored / "texts")).collect()) == [0, 40]
