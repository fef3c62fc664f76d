"""Quality classifier: a byte-level convolutional network in numpy.

Filters slide over the raw bytes of a text. Each filter's response is a sum of
learned weights, one for each (place, byte) pair, so a table look-up replaces
the multiplication by one-hot bytes. Responses are max-pooled within
overlapping chunks that together cover the whole text; the largest and the mean
of the chunk maxima of every filter feed one logistic unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.llm.rows import texts
from webloom.sources.tables import read_table

WIDTH, FILTERS, CHUNK = 4, 8, 256
# Bytes convolved at a time, so that a very long text needs no more memory.
BLOCK = CHUNK * 4096


@dataclass
class Network:
    """``tables[place, byte, filter]``, and the weights of the logistic unit."""

    tables: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def chunk_maxima(self, data: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest response in every chunk, and where it lies.
        Chunks overlap by a filter's width less one. ``data`` is padded to it."""
        n = len(data) - WIDTH + 1
        response = self.tables[0].take(data[:n], axis=0)
        for place in range(1, WIDTH):
            response += self.tables[place].take(data[place:place + n], axis=0)
        starts = np.arange(0, n, CHUNK)
        if not where:
            return np.maximum.reduceat(response, starts, axis=0), None
        at = np.stack([s + response[s:s + CHUNK].argmax(0) for s in starts])
        return np.take_along_axis(response, at, 0), at

    def features(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text + bytes(max(0, WIDTH - len(text))), np.uint8)
        maxima = np.concatenate([self.chunk_maxima(data[s:s + BLOCK + WIDTH - 1])[0] for s in range(0, len(data) - WIDTH + 1, BLOCK)])
        maxima = np.maximum(maxima + self.bias, 0)
        return np.concatenate([maxima.max(0), maxima.mean(0)])

    def score(self, text: bytes) -> float:
        """Probability that the text is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights + self.offset, -30, 30))))


def fit(sample: list[tuple[bytes, int]], good_share: float = 0.5, epochs: int = 12, seed: int = 7) -> Network:
    """Learn filters and weights from (text, label) pairs by Adam.

    Classes are weighed to ``good_share``, whatever their numbers in the sample. A max-pooled filter passes its
    gradient to the window that won, so each step touches a few table cells.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  np.append(rng.normal(0, 0.1, FILTERS), rng.normal(0, 0.5, FILTERS)).astype(np.float32), 0.0)
    offset = np.zeros(1, np.float32)
    params = [net.tables, net.bias, net.weights, offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    good = sum(y for _, y in sample)
    share = {1: good_share * len(sample) / max(1, good), 0: (1 - good_share) * len(sample) / max(1, len(sample) - good)}
    data = [(np.frombuffer(t + bytes(max(0, WIDTH - len(t))), np.uint8), y) for t, y in sample]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            grads = [np.zeros_like(p) for p in params]
            for i in batch:
                text, label = data[i]
                raw, at = net.chunk_maxima(text, where=True)
                on = np.maximum(raw + net.bias, 0)
                top = on.argmax(0)
                x = np.concatenate([on[top, np.arange(FILTERS)], on.mean(0)])
                p = 1 / (1 + np.exp(-np.clip(x @ net.weights + offset[0], -30, 30)))
                d = share[label] * (p - label) / len(batch)
                grads[2] += d * x
                grads[3] += d
                back = np.broadcast_to(d * net.weights[FILTERS:] / len(on), on.shape).copy()
                back[top, np.arange(FILTERS)] += d * net.weights[:FILTERS]
                back *= on > 0
                grads[1] += back.sum(0)
                column = np.broadcast_to(np.arange(FILTERS), at.shape)
                for place in range(WIDTH):
                    np.add.at(grads[0][place], (text[at + place], column), back)
            step += 1
            rate = 0.02 * (1 - epoch / epochs) + 0.001
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    net.offset = float(offset[0])
    return net


def train(docs: DataFrame, labels: DataFrame, usable: Column | bool = True, most: int = 3000, most_bytes: int = 12_000_000,
          longest: int = 120_000, label_col: str = "quality") -> Network:
    """Fit a network on a bounded sample of the labelled documents.

    The sample has at most ``most`` / 2 documents of each class and
    ``most_bytes`` bytes of whole texts, chosen by a hash of the id. ``usable`` restricts which
    rows of ``labels`` (``doc_id`` and ``label_col``, 0 or 1) may be learned
    from. Classes weigh as much as their shares among all usable labels. Rows
    without a label are left out, and so are texts of more than ``longest``
    bytes, which are scored all the same. If the sample lacks one of the
    classes, there is nothing to tell apart, and every text scores 0.5.
    """
    usable = F.lit(usable) if isinstance(usable, bool) else usable
    known = (labels.where(usable).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
             .where("label in (0, 1)"))
    chosen = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for y in (0, 1)]
    rows = (texts(docs).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
            .withColumn("order", F.xxhash64("doc_id")).withColumn("size", F.octet_length("text")).where(F.col("size") <= longest))
    sample, size = [], 0
    for row in rows.orderBy("order", "doc_id").limit(most).toLocalIterator():
        size += row["size"]
        if size > most_bytes:
            break
        sample.append((row["text"].encode(), row["label"]))
    if len({y for _, y in sample}) < 2:
        return Network(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), 0.0)
    return fit(sample, known.agg(F.avg("label")).first()[0])


def scorer(network: Network):
    """A function of a text column: the score of each whole text; a null text counts as empty."""
    def scored(batch: pd.Series) -> pd.Series:
        return pd.Series([network.score((t or "").encode()) for t in batch], dtype="float64")
    return F.pandas_udf(scored, "double")


def score(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row, from
    its whole text alone. Null and empty texts get the score of a text of zero
    bytes; rows that repeat an id are scored one by one."""
    return texts(docs, id_col, text_col).select("doc_id", scorer(network)("text").alias("score"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no label is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def corpus_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document of the corpus; a score of 0.3 or more counts as good."""
    docs = read_table(spark, tables, "documents")
    network = train(docs, read_table(spark, tables, "labels"), ~held_out(F.col("doc_id")))
    return score(docs, network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                       (F.col("score") >= 0.3).cast("int").alias("predicted"))
