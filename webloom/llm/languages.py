"""Language identification by a linear-chain conditional random field.

Every word of a text gets a probability for each language, so texts that switch
between languages are described word by word. A word's evidence is its character
n-grams, its affixes and its entry in a lexicon; learned transitions tell how
likely the language changes from one word to the next. The forward-backward
algorithm joins both. Words are read in chains; the chains of many texts are
computed side by side in numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.llm.hashing import mix
from webloom.llm.rows import texts
from webloom.operators.sizing import bounded
from webloom.sources.tables import read_table

# Slots of the hashed weights, words of a chain, and characters read at a time.
SLOTS, CHAIN, BLOCK = 1 << 16, 64, 1 << 20
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """Words of some texts: ``owner``, the text of each; ``grams``, slots of the
    n-grams that end at each letter, in columns; ``starts``, each word's first
    letter; ``suffixes``, slots of its endings; ``name``, its hash."""

    owner: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray
    name: np.ndarray


def _slots(*codes: np.ndarray) -> np.ndarray:
    h = np.full(len(codes[0]), len(codes), np.uint64)
    for c in codes:
        h = (h * np.uint64(0x9E3779B97F4A7C15)) ^ c
    return (mix(h) & np.uint64(SLOTS - 1)).astype(np.int64)


def read_words(parts: list[str], owner: np.ndarray) -> Words:
    """Words of ``parts``, which end between words: maximal runs of letters, lower-cased."""
    line = "\n".join(parts)
    low = line.lower()
    if len(low) != len(line):  # some letters get longer
        low = "\n".join(parts := [p.lower() for p in parts])
    code = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), "<u4")
    on = letters()[code]
    ends = np.cumsum([len(p) + 1 for p in parts])
    at = np.flatnonzero(on)
    first = np.append(True, np.diff(at) > 1) if len(at) else on[:0]
    starts = np.flatnonzero(first)
    depth = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    c = code[at].astype(np.uint64)
    # characters before a word's start count as 0, so that n-grams tell prefixes
    back = [np.where(depth >= k, np.roll(c, k), np.uint64(0)) for k in (1, 2, 3)]
    grams = np.stack([_slots(back[0], c), _slots(back[1], back[0], c), _slots(back[2], back[1], back[0], c)], axis=1)
    last, end = np.append(starts[1:], len(at)) - 1, np.uint64(1)
    close = np.full(len(last), end)
    suffixes = np.stack([_slots(back[0][last], c[last], close), _slots(back[1][last], back[0][last], c[last], close)], axis=1)
    name = np.add.reduceat(mix(c + (depth.astype(np.uint64) << np.uint64(21))), starts) if len(at) else c
    return Words(owner[np.searchsorted(ends, at[starts], "right")], grams, starts, suffixes, name)


@dataclass
class Tagger:
    """Weights of the random field; ``lexicon`` holds the hashes of known words
    in order, ``usage`` their share in each language."""

    labels: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    usage: np.ndarray
    trust: np.ndarray
    change: np.ndarray

    def known(self, words: Words) -> np.ndarray:
        """Each word's share in every language; 0 for words not in the lexicon."""
        if not len(self.lexicon):
            return np.zeros((len(words.name), len(self.labels)), np.float32)
        at = np.minimum(np.searchsorted(self.lexicon, words.name), len(self.lexicon) - 1)
        return self.usage[at] * (self.lexicon[at] == words.name)[:, None]

    def evidence(self, words: Words) -> np.ndarray:
        """Score of every language for each word on its own."""
        letters = self.weights[words.grams[:, 0]]
        for column in words.grams.T[1:]:
            letters += self.weights[column]
        return (np.add.reduceat(letters, words.starts, axis=0) + self.weights[words.suffixes].sum(1) + self.known(words) @ self.trust)

    def tag(self, words: Words) -> np.ndarray:
        """Probability of every language for each word."""
        if not len(words.owner):
            return np.empty((len(words.owner), len(self.labels)))
        chain, place = chains(words.owner)
        own, ahead, behind = self.passes(self.evidence(words), chain, place)
        found = (ahead * behind)[place, chain]
        return found / found.sum(1, keepdims=True)

    def passes(self, evidence: np.ndarray, chain: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over all chains at once, by place, chain and label:
        the evidence, and what the words before and after say."""
        size, k = np.bincount(chain), len(self.labels)
        own = np.ones((CHAIN, len(size), k))
        own[place, chain] = np.exp(evidence - evidence.max(1, keepdims=True))
        step = np.exp(self.change)
        ahead, behind = np.empty_like(own), np.ones_like(own)
        ahead[0] = own[0] / own[0].sum(1, keepdims=True)
        for t in range(1, CHAIN):
            ahead[t] = (ahead[t - 1] @ step) * own[t]
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            on = size > t + 1
            behind[t, on] = (own[t + 1, on] * behind[t + 1, on]) @ step.T
            behind[t, on] /= behind[t, on].sum(1, keepdims=True)
        return own, ahead, behind

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language that most of each whole text is in, and its share of the
        words; ``und`` and 0 where there is no letter."""
        if not self.labels:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares = np.zeros((len(texts), len(self.labels)))
        for parts, owner in blocks(texts):
            words = read_words(parts, owner)
            for i, column in enumerate(self.tag(words).T):
                shares[:, i] += np.bincount(words.owner, column, minlength=len(texts))
        total = shares.sum(1)
        score = shares.max(1) / np.where(total > 0, total, 1)
        return [self.labels[b] if t > 0 else UNKNOWN for b, t in zip(shares.argmax(1), total)], np.clip(score, 0, 1)


def chains(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chain of each word and its place there. A chain never spans two texts."""
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    index = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
    return np.cumsum(index % CHAIN == 0) - 1, index % CHAIN


_BETWEEN = re.compile(r"[\W\d_]")


def blocks(texts: list[str | None]):
    """Texts in blocks of about ``BLOCK`` characters; longer ones are cut between words."""
    held, owner, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            end = len(text)
            if end - start > BLOCK:
                cut = _BETWEEN.search(text, start + BLOCK)
                end = cut.end() if cut else end
            held.append(text[start:end])
            owner.append(i)
            size, start = size + end - start, end
            if size >= BLOCK:
                yield held, np.array(owner)
                held, owner, size = [], [], 0
    if held:
        yield held, np.array(owner)


def fit(sample: list[tuple[str, str]], epochs: int = 6, batch: int = 128, seed: int = 3) -> Tagger:
    """Learn from (language, text) pairs of up to ``CHAIN`` words each.

    Half of the chains are continued in another language, so that the field
    learns changes too. Gradients are observed less expected counts (Adagrad).
    """
    labels = sorted({label for label, _ in sample})
    k, rng = len(labels), np.random.default_rng(seed)
    tagger = Tagger(labels, np.zeros((SLOTS, k), np.float32), np.empty(0, np.uint64), np.zeros((0, k), np.float32),
                    np.zeros((k, k), np.float32), np.zeros((k, k), np.float32))
    if k < 2:
        return tagger
    number = {label: i for i, label in enumerate(labels)}
    words = read_words([t for _, t in sample], np.arange(len(sample)))
    truth = np.array([number[label] for label, _ in sample])[words.owner]
    names, at, counts = np.unique(words.name, return_inverse=True, return_counts=True)
    usage = np.stack([np.bincount(at, truth == i, minlength=len(names)) for i in range(k)], axis=1) / counts[:, None]
    tagger.lexicon, tagger.usage = names[counts >= 3], usage[counts >= 3].astype(np.float32)
    of = [words.name[:0].astype(np.int64)] * len(sample)
    for i, places in zip(*_split(words.owner)):
        of[i] = places[:CHAIN]
    squares = [np.full_like(p, 1e-6) for p in (tagger.weights, tagger.trust, tagger.change)]
    widths = np.diff(np.append(words.starts, len(words.grams)))
    for _ in range(epochs):
        mate = rng.permutation(len(sample))
        for some in np.array_split(rng.permutation(len(sample)), max(1, len(sample) // batch)):
            picked = [np.concatenate([of[i][:len(of[i]) // 2], of[mate[i]][len(of[mate[i]]) // 2:]]) if n % 2 else of[i] for n, i in enumerate(some)]
            rows = np.concatenate(picked)
            if not len(rows):
                continue
            width = widths[rows]
            letters = np.repeat(words.starts[rows] - np.cumsum(width) + width, width) + np.arange(width.sum())
            view = Words(np.repeat(np.arange(len(picked)), list(map(len, picked))), words.grams[letters], np.cumsum(width) - width,
                         words.suffixes[rows], words.name[rows])
            chain, place = chains(view.owner)
            own, ahead, behind = tagger.passes(tagger.evidence(view), chain, place)
            found = (ahead * behind)[place, chain]
            label = truth[rows]
            error = np.eye(k)[label] - found / found.sum(1, keepdims=True)
            # how often each label is expected after each other, and how often it is
            inner = np.flatnonzero(place[1:] > 0)
            before, after = (place[inner], chain[inner]), (place[inner + 1], chain[inner + 1])
            both = ahead[before][:, :, None] * np.exp(tagger.change) * (own * behind)[after][:, None, :]
            pairs = (both / both.sum((1, 2), keepdims=True)).sum(0)
            seen = np.bincount(label[inner] * k + label[inner + 1], minlength=k * k).reshape(k, k)
            slots = np.concatenate([*view.grams.T, *view.suffixes.T])
            spread = np.repeat(error, width, axis=0)
            down = np.concatenate([spread] * view.grams.shape[1] + [error] * view.suffixes.shape[1])
            slope = [np.stack([np.bincount(slots, column, minlength=SLOTS) for column in down.T], axis=1), tagger.known(view).T @ error, seen - pairs]
            for p, g, s in zip((tagger.weights, tagger.trust, tagger.change), slope, squares):
                g = g / len(rows)
                s += g * g
                p += 0.1 * g / np.sqrt(s)
    return tagger


def _split(owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Texts that have words, and the places of their words."""
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
    return owner[starts], np.split(np.arange(len(owner)), starts[1:])


def train(docs: DataFrame, usable: Column | bool = True, most: int = 400, chains_each: int = 2, lang_col: str = "lang",
          id_col: str = "doc_id", text_col: str = "text") -> Tagger:
    """Fit a tagger on a bounded sample of the documents with a language.

    Of each language ``most`` documents are taken, by a hash of their ids, and
    of each of these ``chains_each`` chains of words, spread over the whole
    text. ``usable`` restricts which rows may be learned from. Without any, the
    tagger knows no language.
    """
    usable = F.lit(usable) if isinstance(usable, bool) else usable
    lang = F.col(f"`{lang_col}`").cast("string")
    known = texts(docs.where(usable & lang.isNotNull()), id_col, text_col, lang.alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # of a common language, only about four times as many ids as wanted are ranked
    sizes = bounded(known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")))
    ids = known.select("doc_id", "lang").join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id", F.lit(1)), "size") < 4 * most)
    chosen = ids.select("doc_id", "lang").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= most).drop("n")

    def cut(batches):
        for batch in batches:
            found = {"lang": [], "text": []}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = re.findall(r"[^\W\d_]+", text.as_py())
                for start in sorted({len(words) * i // chains_each for i in range(chains_each)}):
                    if part := words[start:start + CHAIN]:
                        found["lang"].append(lang)
                        found["text"].append(" ".join(part))
            yield pa.RecordBatch.from_pydict(found, pa.schema([("lang", pa.string()), ("text", pa.string())]))

    sample = known.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").mapInArrow(cut, "lang string, text string")
    # repeated ids bring more texts than were chosen
    limit = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = sample.withColumn("n", F.row_number().over(limit)).where(F.col("n") <= most * chains_each).orderBy("lang", "n").collect()
    return fit([(r["lang"], r["text"]) for r in rows])


def identify(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its
    whole text alone: the language of most words, and its share of them. Null
    texts and texts without a letter are ``und`` with score 0; rows that repeat
    an id are judged one by one."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def judged(batches):
        for batch in batches:
            labels, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])
    return texts(docs, id_col, text_col).mapInArrow(judged, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the ids that no language is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def corpus_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document of the corpus, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents")
    found = identify(docs, train(docs, ~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
