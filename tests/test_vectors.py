import os

import numpy as np
import pytest

from tests.oracle import duck


def _vectors(sf001):
    rows = duck(sf001).execute("SELECT DISTINCT model, word, vector FROM word_vectors").fetchall()
    return {(m, w): np.array(v, dtype=np.float64) for m, w, v in rows}


def _grams(word):
    s = "<" + word + ">"
    return [s[i:i + n] for n in range(3, 7) for i in range(len(s) - n + 1)]


def test_number_within_matches_sorted_positions(spark):
    from webloom.operators.numbering import number_within
    # Keys and words made up for the test; one key holds most rows.
    rows = [("big", f"w{i:05d}") for i in range(3000)] + [("small", f"v{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "model string, word string").repartition(5)
    got = {(r["model"], r["word"]): r["line_no"] for r in number_within(df, "model", "word", "n")
           .withColumnRenamed("n", "line_no").collect()}
    for model in ("big", "small"):
        words = sorted(w for m, w in rows if m == model)
        assert [got[(model, w)] for w in words] == list(range(1, len(words) + 1))
