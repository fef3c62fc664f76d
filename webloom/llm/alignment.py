"""Alignment of two tokenizers over the same texts.

A byte-level BPE vocabulary (A) and a sentencepiece model (B) both cut a text
into byte intervals without gaps. The tokens of both are sorted by where they
start, and a running maximum of their ends is kept: where a token starts at the
maximum, both tokenizers end a token, and a new group begins. Within groups,
every A token is linked with the B tokens that it overlaps.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.llm.bpe import byte_characters
from webloom.llm.rows import in_worker, share, texts
from webloom.operators.sizing import bounded
from webloom.session import run_dir, shared_dir
from webloom.sources.tables import read_table

# Characters encoded and aligned at a time.
AT_ONCE = 1 << 20
# Parts of texts remembered with their tokens.
MOST = 700_000
# Added to the ids of the second tokenizer where both share an array.
SECOND = 1 << 24
LINKS = "array<struct<a: int, b: int, times: int>>"
ALIGNED = f"doc_id bigint, a_ids array<int>, b_ids array<int>, a_stops array<int>, b_stops array<int>, links {LINKS}"
SUMMARY = f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links {LINKS}"


class Tokenizers:
    """Both tokenizers, made from (JSON text, model bytes).

    No token of either crosses a single blank from the word before it to the
    word after it. So a text's tokens are those of its parts between such
    blanks, and parts seen before are looked up.
    """

    def __init__(self, definition: tuple[str, bytes]):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        vocabulary, model = definition
        self.a, self.b = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        back, ids = {c: b for b, c in byte_characters().items()}, self.a.get_vocab()
        self.a_bytes, self.b_bytes = [b""] * (max(ids.values()) + 1), []
        for token, i in ids.items():
            self.a_bytes[i] = bytes(map(back.__getitem__, token))
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError("the model has pieces that go on after a blank")
        self.a_size, self.b_size = (np.array(list(map(len, tokens)), np.int64) for tokens in (self.a_bytes, self.b_bytes))
        self.parts = re.compile(r"(?<=\S) (?=\S)").split
        self.known: dict[str, bytes | None] = {}  # ids of A and B together

    def learn(self, parts: list[str]) -> None:
        """Encode new parts in one go. One that a tokenizer changes is None."""
        text = " ".join(parts)
        whole, found = (" " + text).encode(), []
        ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        for ids, tokens, size in ((self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.a_bytes, self.a_size),
                                  (self.b.encode(text), self.b_bytes, self.b_size)):
            if b"".join(map(tokens.__getitem__, ids)) != whole:
                if len(parts) == 1:
                    self.known[text] = None
                else:
                    self.learn(parts[:len(parts) // 2])
                    self.learn(parts[len(parts) // 2:])
                return
            ids = np.array(ids, "<i4")
            found.append((ids, np.searchsorted(ends, np.cumsum(size[ids]))))
        (a, part_of_a), (b, part_of_b) = found
        order = np.argsort(np.concatenate([part_of_a, part_of_b]), kind="stable")
        raw = np.concatenate([a, b + np.int32(SECOND)])[order].tobytes()
        stops = (4 * np.cumsum(np.bincount(part_of_a, minlength=len(parts)) + np.bincount(part_of_b, minlength=len(parts)))).tolist()
        self.known.update(zip(parts, [raw[i:j] for i, j in zip([0, *stops], stops)]))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text behind a blank. Texts that are empty, or that a
        tokenizer doesn't keep byte for byte, have none."""
        parts = [self.parts(t) if t else [] for t in texts]
        if len(self.known) > MOST:
            self.known.clear()
        if new := list(set().union(*parts).difference(self.known)):
            self.learn(new)
        a, b = [], []
        for own in parts:
            found = list(map(self.known.__getitem__, own))
            ids = np.frombuffer(b"".join(found) if None not in found else b"", "<i4")
            second = ids >= SECOND
            a.append(ids[~second])
            b.append(ids[second] - np.int32(SECOND))
        return a, b


def groups(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B lie before the end of each group, given the
    tokens' sizes in bytes."""
    end = np.concatenate([np.cumsum(a_size), np.cumsum(b_size)])
    start = end - np.concatenate([a_size, b_size])
    is_b = np.arange(len(end)) >= len(a_size)
    order = np.lexsort((is_b, start))
    reach = np.maximum.accumulate(end[order])
    stops = np.append(np.flatnonzero(start[order][1:] >= reach[:-1]) + 1, len(order)) if len(order) else order
    b_before = np.append(0, np.cumsum(is_b[order]))[stops]
    return stops - b_before, b_before


def overlaps(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an A and a B token that share a byte, by their places."""
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    first = np.searchsorted(b_end, a_end - a_size, side="right")
    count = np.searchsorted(b_end - b_size, a_end, side="left") - first
    a = np.repeat(np.arange(len(a_size)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)


def _lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), values)


def _aligned(docs: list, a: list[np.ndarray], b: list[np.ndarray], tokenizers: Tokenizers) -> pa.RecordBatch:
    """Tokens, groups and links of some texts. Laid end to end, the texts are
    aligned in one go, as a group never reaches into the next text."""
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
    a, b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
    a_size, b_size = tokenizers.a_size[a], tokenizers.b_size[b]
    a_stops, b_stops = groups(a_size, b_size)
    doc_of_a, doc_of_b = np.repeat(np.arange(len(docs)), n_a), np.repeat(np.arange(len(docs)), n_b)
    doc = doc_of_a[a_stops - 1]
    a_stops, b_stops = a_stops - (np.cumsum(n_a) - n_a)[doc], b_stops - (np.cumsum(n_b) - n_b)[doc]
    at_a, at_b = overlaps(a_size, b_size)
    links, times = np.unique((doc_of_a[at_a] << 44) | (a[at_a] << 22) | b[at_b], return_counts=True)
    n_groups, n_links = np.bincount(doc, minlength=len(docs)), np.bincount(links >> 44, minlength=len(docs))
    mask = (1 << 22) - 1
    values = pa.StructArray.from_arrays([pa.array((links >> 22 & mask).astype(np.int32)), pa.array((links & mask).astype(np.int32)),
                                         pa.array(times.astype(np.int32))], names=["a", "b", "times"])
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()), *(_lists(n, pa.array(v.astype(np.int32))) for n, v in ((n_a, a), (n_b, b), (n_groups, a_stops), (n_groups, b_stops))),
         _lists(n_links, values)], names=["doc_id", "a_ids", "b_ids", "a_stops", "b_stops", "links"])


def _aligner(shared):
    def aligned(batches):
        tokenizers = in_worker(shared, Tokenizers)
        for batch in batches:
            docs, held, size = [], [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                docs.append(doc)
                held.append(text.as_py())
                size += len(held[-1])
                if size >= AT_ONCE:
                    yield _aligned(docs, *tokenizers.encode(held), tokenizers)
                    docs, held, size = [], [], 0
            if docs:
                yield _aligned(docs, *tokenizers.encode(held), tokenizers)
    return aligned


def align(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text under both tokenizers, and how they meet.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer (A), ``model``
    the bytes of a sentencepiece model with byte fallback (B). Texts are encoded
    without special tokens, behind one blank. Returns ``doc_id``, ``a_ids`` and
    ``b_ids``; ``a_stops`` and ``b_stops``, the number of tokens before the end
    of each group; and ``links``, each linked pair of ids with its ``times``.

    Null and empty texts, and texts that a tokenizer changes, have empty arrays.
    Rows that repeat an id are aligned one by one.
    """
    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(_aligner(share(rows.sparkSession, (vocabulary, model))), ALIGNED)


@cache
def _marked(size: int) -> np.ndarray:
    """Every id below ``size`` as text, followed by each of three marks; one row
    each, filled up with zeros."""
    text = np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)])
    return text.view(np.uint8).reshape(len(text), -1)


def written(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> list[np.ndarray]:
    """Groups as text, in blocks of bytes: ``a1,a2|b1;a3|b2,b3``."""
    size = int(max(a.max(initial=0), b.max(initial=0))).bit_length()
    in_a, in_b = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + np.repeat(b_stops - in_b, in_a)] = a
    ids[np.arange(len(b)) + np.repeat(a_stops, in_b)] = b
    ids[a_stops + b_stops - in_b - 1] += 1 << size
    ids[a_stops + b_stops - 1] += 2 << size
    rows = [_marked(1 << size)[ids[i:i + AT_ONCE]].ravel() for i in range(0, len(ids), AT_ONCE)]
    blocks = [text[text > 0] for text in rows]
    return [*blocks[:-1], blocks[-1][:-1]] if blocks else []


def _summary(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sizes and a digest of the groups in place of the tokens."""
    columns = [batch[c] for c in ("a_ids", "b_ids", "a_stops", "b_stops")]
    digests = []
    for row in zip(*columns):
        digest, blocks = hashlib.sha256(), written(*(v.values.to_numpy() for v in row))
        for block in blocks:
            digest.update(block)
        digests.append(digest.hexdigest() if blocks else "")
    n_a, n_b, n_groups = (pc.list_value_length(c).cast(pa.int64()) for c in columns[:3])
    links = batch["links"]
    total = np.append(0, np.cumsum(links.values.field("times").to_numpy(), dtype=np.int64))[links.offsets.to_numpy()]
    return pa.RecordBatch.from_arrays([batch["doc_id"], n_a, n_b, n_groups, pa.array(np.diff(total)), pa.array(digests, pa.string()), links],
                                      names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``a``, ``b``,
    ``count``, and ``best``, whether no other A id is linked with ``b`` more often."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def corpus_alignment(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers agree on each document of the corpus.

    Per document: tokens under either, groups, a digest of the groups, links
    between tokens, how many of these are the most frequent one of their B id in
    the corpus (``n_best``), and the sum of the links' corpus counts.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        aligned = _aligner(share(spark, (f.read(), g.read())))
    shared_dir(spark)
    stored = run_dir(spark, "alignment")
    # tokens are summed up in the task that made them; links stay, for the corpus counts
    (texts(read_table(spark, tables, "documents")).mapInArrow(lambda batches: map(_summary, aligned(batches)), SUMMARY)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(stored))
    docs = spark.read.parquet(stored)
    counts = bounded(link_counts(docs).checkpoint())
    summed = (docs.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    none = F.lit(0).cast("bigint")
    return docs.join(summed, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                                                   F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
