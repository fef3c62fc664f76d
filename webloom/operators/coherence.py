"""Coherence of topic terms (the C_v measure of Röder, Both and Hinneburg 2015).

Terms belong together when they appear in the same stretches of text. Those are
windows of consecutive tokens; a document shorter than a window is one, and a
document without tokens has none. The counts of windows that hold two terms are
a small table, whatever the size of the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 110
# Windows counted together, which bounds a task's memory for very long documents.
BLOCK = 4096
EPSILON = 1e-12


def window_counts(docs: DataFrame, terms: list[str], window: int = WINDOW, block: int = BLOCK) -> tuple[int, np.ndarray]:
    """Number of windows of the documents' ``tokens``, and a matrix of how many
    hold each pair of ``terms`` (on its diagonal, each term)."""
    known = pa.array(terms, pa.string())

    def count(batches):
        total, both = 0, np.zeros((len(terms), len(terms)), np.int64)
        for batch in batches:
            column = batch["tokens"].drop_null()
            term = pc.fill_null(pc.index_in(column.flatten(), known), -1).to_numpy()
            ends = np.cumsum(pc.list_value_length(column).to_numpy())
            for own in np.split(term, ends[:-1]) if len(ends) else []:
                windows = max(len(own) - window + 1, min(len(own), 1))
                total += windows
                for first in range(0, windows, block):
                    size = min(block, windows - first)
                    near = own[first:first + size + window - 1]
                    at = np.flatnonzero(near >= 0)
                    used, row = np.unique(near[at], return_inverse=True)
                    # a term at one place is in the windows that start up to window - 1 tokens before it
                    change = np.zeros((len(used), size + 1), np.int32)
                    np.add.at(change, (row, np.maximum(at - window + 1, 0)), 1)
                    np.add.at(change, (row, np.minimum(at + 1, size)), -1)
                    holds = (change.cumsum(1)[:, :-1] > 0).astype(np.float32)
                    both[np.ix_(used, used)] += (holds @ holds.T).astype(np.int64)
        x, y = np.nonzero(both)
        yield pa.RecordBatch.from_pydict({"x": np.append(x, -1), "y": np.append(y, -1), "windows": np.append(both[x, y], total)})

    counts = docs.select("tokens").mapInArrow(count, "x bigint, y bigint, windows bigint").groupBy("x", "y").agg(F.sum("windows"))
    total, both = 0, np.zeros((len(terms), len(terms)), np.int64)
    for x, y, n in counts.collect():  # at most one row for each pair of terms
        if x < 0:
            total = n
        else:
            both[x, y] = n
    return total, both


def c_v(share: np.ndarray) -> float:
    """Coherence of some terms from the share of windows that hold each pair:
    the mean cosine between a term's normalised pointwise mutual information
    with all terms and the sum of these over the terms."""
    one = share.diagonal()
    npmi = np.log((share + EPSILON) / np.outer(one, one)) / -np.log(share + EPSILON)
    whole = npmi.sum(0)
    return float(np.mean(npmi @ whole / (np.linalg.norm(npmi, axis=1) * math.sqrt(whole @ whole))))


def coherences(docs: DataFrame, topics: list[list[str]], window: int = WINDOW) -> list[float | None]:
    """C_v of each list of terms over the windows of the documents' ``tokens``.
    None for a list that is empty or has a term that no document holds."""
    terms = sorted({t for topic in topics for t in topic})
    total, both = window_counts(docs, terms, window)
    place = {t: i for i, t in enumerate(terms)}
    out = []
    for topic in topics:
        own = [place[t] for t in topic]
        known = len(own) > 0 and both[own, own].all()
        out.append(c_v(both[np.ix_(own, own)] / total) if known else None)
    return out
