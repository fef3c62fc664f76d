"""Spelling variants of a corpus vocabulary, found with bidirectional FM-indexes.

Two words are near if one inserted, deleted or replaced character tells them
apart. The error leaves one half of the shorter word untouched. So a search
matches either half exactly and goes on across the other, allowing one error:
from the left half to the right in an index of the words, from the right half to
the left in an index of the reversed words.

Words are dealt by their halves, so that near words meet in a part, where both
indexes cover what was dealt to it. A half that too many words share is cut into
blocks of words to ask for and words to ask, each pair of blocks a part.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.rows import texts
from webloom.operators.sizing import bounded
from webloom.session import shared_dir

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words dealt to a part on average, words with one half that make it a part of
# its own, and words searched at a time.
WORDS_PER_PART, MOST_ALIKE, BLOCK = 100_000, 100_000, 20_000

NEAR = "word string, n_near bigint, best_n bigint, best string"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of ``letters`` in the whole
    texts, A-Z lower-cased. Null and empty texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]+"), F.lit(0))
    found = texts(docs, id_col, text_col).select("doc_id", F.explode(runs).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return found.select("doc_id", F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)).alias("word"))


class FmIndex:
    """FM-index of different words, each closed by a delimiter of its own.

    Rows stand for the beginnings of words, ordered by their characters from the
    last to the first and then by word. Words that begin alike are thus an
    interval of rows, and a character more is one step to another interval.
    Words are given in order, so the next characters within an interval are too.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        """``codes``: the words' characters from 1 on, end to end."""
        width = lengths + 1
        first = np.cumsum(width) - width
        size = int(width.sum())
        depth = np.arange(size) - np.repeat(first, width)
        symbol = np.zeros(size, np.int64)
        symbol[depth > 0] = codes
        rank, reach = symbol, 1
        while reach <= lengths.max(initial=0):  # compare twice as many characters each time
            before = np.where(depth >= reach, np.roll(rank, reach) + 1, 0)
            _, rank = np.unique(rank * (size + 2) + before, return_inverse=True)
            reach *= 2
        row = np.argsort(rank, kind="stable")
        after = np.append(symbol[1:], 0)  # 0: the word ends
        self.next = after[row]
        self.size, self.words = size, len(lengths)
        self.keys = np.sort(self.next * size + np.arange(size))
        ends = row[self.keys[:self.words]]
        self.word_at_end = np.repeat(np.arange(self.words), width)[ends]
        turns = np.append(True, self.next[1:] != self.next[:-1])
        self.turns, self.before = np.flatnonzero(turns), np.cumsum(turns)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals with one more character; empty where no word goes on so.
        Code 0 gives places in ``word_at_end``."""
        return np.searchsorted(self.keys, code * self.size + low), np.searchsorted(self.keys, code * self.size + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every character that follows each interval: the interval's place, the
        code, and the interval it leads to."""
        inner = self.before[high - 1] - self.before[low]  # changes of character inside
        source = np.repeat(np.arange(len(low)), inner + 1)
        step = np.arange(len(source)) - np.repeat(np.cumsum(inner + 1) - inner - 1, inner + 1)
        start = np.where(step == 0, low[source], self.turns[np.minimum(self.before[low][source] + step - 1, len(self.turns) - 1)])
        code = self.next[start]
        return source, code, *self.extend(start, high[source], code)


def one_error(index: FmIndex, codes: np.ndarray, first: np.ndarray, length: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word of the index) that agree on the query's first ``half``
    characters and differ by one error after them.

    ``half`` must be half the length of the shorter word of a pair, rounded
    down, so other pairs are left to the query's other half length.
    """
    query = np.arange(len(first))
    low, high = np.zeros(len(first), np.int64), np.full(len(first), index.words)
    codes = np.append(codes, -1)
    for at in range(int(half.max(initial=0))):
        on = half > at
        low[on], high[on] = index.extend(low[on], high[on], codes[first[on] + at])
    at, found = half.copy(), []
    longer, shorter = half == length // 2, half == (length - 1) // 2

    def finish(query, at, low, high):
        """The rest of the query must follow exactly."""
        while len(query):
            done = at == length[query]
            start, stop = index.extend(low[done], high[done], np.zeros(int(done.sum()), np.int64))
            hit = stop > start
            found.append((query[done][hit], index.word_at_end[start[hit]]))
            query, at, low, high = query[~done], at[~done], low[~done], high[~done]
            low, high = index.extend(low, high, codes[first[query] + at])
            on = high > low
            query, at, low, high = query[on], at[on] + 1, low[on], high[on]

    while True:
        on = high > low
        query, at, low, high = query[on], at[on], low[on], high[on]
        if not len(query):
            break
        inside = at < length[query]
        own = np.where(inside, codes[first[query] + np.where(inside, at, 0)], -1)
        # of equal characters in a row, the last one is the one deleted
        last = at + 1 == length[query]
        deleted = inside & shorter[query] & (last | (codes[first[query] + np.where(inside & ~last, at + 1, 0)] != own))
        finish(query[deleted], at[deleted] + 1, low[deleted], high[deleted])
        source, code, start, stop = index.following(low, high)
        other = (code != 0) & (code != own[source]) & longer[query[source]]
        finish(query[source[other]], at[source[other]], start[other], stop[other])
        other &= inside[source]
        finish(query[source[other]], at[source[other]] + 1, start[other], stop[other])
        same = code == own[source]
        query, at, low, high = query[source[same]], at[source[same]] + 1, start[same], stop[same]
    return np.concatenate([q for q, _ in found] or [query]), np.concatenate([w for _, w in found] or [query])


def _coded(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words end to end, where each starts, and its length."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), np.cumsum(length) - length, length


def _nearest(rows: pa.Table) -> pa.Table:
    """Of the words asked in a part: how many near words it holds, and the most
    frequent of them."""
    out = {"word": [], "n_near": [], "best_n": [], "best": []}
    for backwards in (False, True):
        own = rows.filter(pc.equal(rows["backwards"], backwards))
        indexed = own.filter(own["indexed"]).select(["word", "n"]).group_by(["word", "n"]).aggregate([])
        asked = own.filter(own["asked"])
        if not len(indexed) or not len(asked):
            continue
        turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
        known = sorted(zip(map(turn, indexed["word"].to_pylist()), indexed["n"].to_pylist()))
        words, n = [w for w, _ in known], np.array([c for _, c in known], np.int64)
        codes, first, length = _coded(words)
        alphabet = np.unique(codes)
        index = FmIndex(np.searchsorted(alphabet, codes) + 1, length)
        by_name = np.empty(len(words), np.int64)
        by_name[np.array(sorted(range(len(words)), key=lambda i: turn(words[i])), np.int64)] = np.arange(len(words))
        for at in range(0, len(asked), BLOCK):
            block = asked.slice(at, BLOCK)
            queries, half = list(map(turn, block["word"].to_pylist())), block["half"].to_numpy()
            q_codes, q_first, q_length = _coded(queries)
            place = np.minimum(np.searchsorted(alphabet, q_codes), len(alphabet) - 1)
            own_codes = np.where(alphabet[place] == q_codes, place + 1, len(alphabet) + 1)
            query, near = one_error(index, own_codes, q_first, q_length, half)
            if backwards:  # words that share the left half too were found forwards
                same = np.ones(len(query), bool)
                for back in range(1, int(half[query].max(initial=0)) + 1):
                    on = same & (half[query] >= back)
                    same[on] = q_codes[(q_first + q_length)[query[on]] - back] == codes[(first + length)[near[on]] - back]
                query, near = query[~same], near[~same]
            order = np.lexsort((by_name[near], -n[near], query))
            query, near = query[order], near[order]
            heads = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else query
            out["word"] += [turn(queries[i]) for i in query[heads].tolist()]
            out["n_near"] += np.diff(np.append(heads, len(query))).tolist()
            out["best_n"] += n[near[heads]].tolist()
            out["best"] += [turn(words[i]) for i in near[heads].tolist()]
    return pa.table(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``best_n`` and ``best`` of every word of
    ``vocabulary`` (different words and their counts ``n``) that has near words.

    Every pair is found in one part, by the half that its words share: the left
    one if they do, else the right one.
    """
    size = vocabulary.count()
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")))
    dealt = (vocabulary.select("word", "n", F.explode(halves).alias("half"))
             .select("word", "n", "half", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
             .withColumn("key", F.xxhash64("backwards", "half", F.when(F.col("backwards"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)")))))
    alike = dealt.groupBy("key").count().where(F.col("count") > MOST_ALIKE)
    blocks = bounded(alike.select("key", F.ceil(F.col("count") / MOST_ALIKE).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    # a word is indexed in one row of the square of blocks and asked in one column
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.array(
        F.struct(own.alias("row"), i.alias("column"), F.lit(True).alias("indexed"), (i == own).alias("asked")),
        F.struct(i.alias("row"), own.alias("column"), F.lit(False).alias("indexed"), (i != own).alias("asked"))))
    parts = max(1, math.ceil(3 * size / WORDS_PER_PART))
    placed = (dealt.join(blocks, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .select("*", F.explode(F.flatten(cells)).alias("cell")).select("*", "cell.*").where("indexed or asked")
              .withColumn("part", F.when(F.col("blocks") > 1, F.xxhash64("key", "row", "column")).otherwise(F.pmod("key", F.lit(parts)))))
    found = (placed.select("part", "word", "n", F.col("half").cast("bigint").alias("half"), "backwards", "indexed", "asked")
             .groupBy("part").applyInArrow(_nearest, NEAR))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", (-F.col("b.n")).alias("best_n"), F.col("b.word").alias("best")))


def spelling_variants(words: DataFrame, shortest: int = 5, at_least: int = 3, times: int = 2) -> DataFrame:
    """Groups the spellings of a corpus, given its words one by one (``word``).

    The vocabulary is the words of ``shortest`` or more characters that occur
    ``at_least`` times. Returns per word: ``form``, its most frequent near word
    (of equally frequent ones the first in code-point order) if that occurs
    ``times`` as often or more, else null; ``root``, where forms lead to in the
    end, the word itself if it has none; ``n``, how often it occurs; ``n_near``,
    how many near words it has; and ``form_n``, how often its form occurs.

    Null and short words are left out; without words the result is empty. Other
    columns of ``words`` are ignored.
    """
    if shortest < 3 or times <= 1:
        raise ValueError("words need 3 or more characters, and forms must be more frequent than their variants")
    shared_dir(words.sparkSession)
    vocabulary = (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= at_least).checkpoint())
    good = F.col("best_n") >= times * F.col("n")
    found = (vocabulary.join(near_words(vocabulary), "word", "left")
             .select("word", F.when(good, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(good, F.col("best_n")).alias("form_n")).checkpoint())
    # Each round doubles how far a root lies up the chain of forms. Counts grow
    # by a factor on the way, so a chain is no longer than their logarithm.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
