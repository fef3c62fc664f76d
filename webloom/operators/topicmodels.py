"""Topic models with different numbers of topics, fitted together.

The method is that of Spark ML's ``LDA``: online variational Bayes (Hoffman, Blei
and Bach 2010) with the document concentration estimated from the data, and with
the same defaults. ``LDA`` fits one model at a time and infers topics document by
document. Here a step draws its documents once for all models, and a task infers
the topics of many documents at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults of Spark's LDA: how fast later steps lose weight, the spread of random
# starts, and the mean change at which a document's topics are settled.
OFFSET, DECAY = 1024, 0.51
SHAPE = 100.0
SETTLED = 1e-3
TINY = 1e-100
# Words, padding included, of the documents inferred together: their weights stay in the processor's cache.
CELLS = 16384


def digamma(x: np.ndarray) -> np.ndarray:
    # From x + 4 on the series is exact to 1e-9; the last term is the sum of 1 / (x + i) for i below 4.
    y, u = x + 4, x * (x + 3)
    z = 1 / (y * y)
    series = z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z / 132))))
    return np.log(y) - 0.5 / y - series - (4 * x + 6) * (u + 1) / (u * (u + 2))


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    z = 1 / (y * y)
    series = z / y * (1 / 6 - z * (1 / 30 - z * (1 / 42 - z / 30)))
    return 1 / y + z / 2 + series + sum(1 / (x + i) ** 2 for i in range(6))


def _padded(batch: pa.RecordBatch):
    """Documents of similar length together: word ids and counts as matrices,
    one row for each document, filled up with counts of 0."""
    sizes = np.diff(batch["indices"].offsets.to_numpy())
    order = np.argsort(-sizes, kind="stable")
    sizes, batch = sizes[order], batch.take(pa.array(order))
    ids, counts = batch["indices"].flatten().to_numpy(), batch["values"].flatten().to_numpy()
    ends = np.append(0, np.cumsum(sizes))
    first = 0
    while first < len(sizes):
        last = min(first + max(1, CELLS // sizes[first]), len(sizes))
        used = np.arange(sizes[first]) < sizes[first:last, None]
        words, times = np.zeros(used.shape, np.int64), np.zeros(used.shape)
        words[used], times[used] = ids[ends[first]:ends[last]], counts[ends[first]:ends[last]]
        yield words, times
        first = last


def infer(known: np.ndarray, times: np.ndarray, prior: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Each document's topic weights (documents x topics), from the weights
    ``known`` of its words (documents x words x topics) and their counts."""
    out, left, now = start.copy(), np.arange(len(start)), start
    while len(left):
        theta = np.exp(digamma(now))
        ratio = times / (np.matmul(known, theta[:, :, None])[:, :, 0] + TINY)
        new = prior + theta * np.matmul(ratio[:, None], known)[:, 0]
        moving = np.abs(new - now).mean(1) > SETTLED
        out[left] = now = new
        if moving.mean() < 0.8:  # go on without the settled ones
            left, known, times, now = left[moving], known[moving], times[moving], new[moving]
    return out


def _step(docs: DataFrame, weights: list[np.ndarray], priors: list[np.ndarray], seed: int) -> list[np.ndarray]:
    """For each model, a row for each topic: sums over the documents of the
    weights of each word, then of the expected log share, then the documents.
    Nothing if no document was drawn."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, priors))

    def sums(batches):
        weights, priors = shared.value
        total = [np.zeros((len(w) + 2, w.shape[1])) for w in weights]
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for words, times in _padded(batch):
                order = np.argsort(words, axis=None, kind="stable")
                own, first = np.unique(words.ravel()[order], return_index=True)
                for w, prior, out in zip(weights, priors, total):
                    known = w[words]
                    gamma = infer(known, times, prior, rng.gamma(SHAPE, 1 / SHAPE, (len(words), len(prior))))
                    logs = digamma(gamma)
                    theta = np.exp(logs)
                    ratio = times / (np.matmul(known, theta[:, :, None])[:, :, 0] + TINY)
                    cells = (ratio[:, :, None] * theta[:, None]).reshape(-1, len(prior))
                    out[own] += np.add.reduceat(cells[order], first, axis=0)
                    out[-2] += (logs - digamma(gamma.sum(1, keepdims=True))).sum(0)
                    out[-1] += len(words)
        rows = [column for out in total for column in out.T]
        yield pa.RecordBatch.from_pydict({"topic": pa.array(range(len(rows)), pa.int32()), "sums": pa.array(rows, pa.list_(pa.float64()))})

    summed = (docs.mapInArrow(sums, "topic int, sums array<double>").groupBy("topic")
              .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toArrow().sort_by("topic"))
    shared.destroy()
    rows = summed["sums"].combine_chunks().flatten().to_numpy().reshape(-1, len(weights[0]) + 2)
    return np.split(rows, np.cumsum([len(p) for p in priors])[:-1]) if len(rows) else []


def fit_together(featured: DataFrame, words: int, counts: list[int], steps: int, rate: float, seed: int) -> list[np.ndarray]:
    """One model for each number of topics in ``counts``: how much each of the
    ``words`` weighs in each topic (topics x words).

    ``featured`` has the word counts of the documents as sparse vectors
    ``features``. Each of the ``steps`` draws the share ``rate`` of the documents.
    """
    tasks = featured.sparkSession.sparkContext.defaultParallelism
    docs = featured.select(F.unwrap_udt("features").alias("f")).select("f.indices", "f.values").repartition(tasks).checkpoint()
    size = docs.count()
    docs = docs.where(F.size("indices") > 0)
    rng = np.random.default_rng(seed)
    topics = [rng.gamma(SHAPE, 1 / SHAPE, (k, words)) for k in counts]
    priors = [np.full(k, 1 / k) for k in counts]
    for step in range(1, steps + 1):
        weights = [np.exp(digamma(t) - digamma(t.sum(1, keepdims=True))).T.copy() for t in topics]
        found = _step(docs.sample(True, rate, seed + step), weights, priors, seed + step)
        pace = (OFFSET + step) ** -DECAY
        for i, (sums, k) in enumerate(zip(found, counts)):
            if drawn := sums[0, -1]:
                whole = sums[:, :-2] * weights[i].T * (size / math.ceil(rate * size)) + 1 / k
                topics[i] = (1 - pace) * topics[i] + pace * whole
                priors[i] = _next_prior(priors[i], sums[:, -2] / drawn, pace)
    return topics


def _next_prior(prior: np.ndarray, logs: np.ndarray, pace: float) -> np.ndarray:
    """The document concentration after a Newton step towards the documents'
    mean expected log shares ``logs``."""
    slope = logs - digamma(prior) + digamma(prior.sum())
    curve = -trigamma(prior)
    common = (slope / curve).sum() / (1 / trigamma(prior.sum()) + (1 / curve).sum())
    new = prior - pace * (slope - common) / curve
    return new if (new > 0).all() else prior
