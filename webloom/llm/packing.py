"""Token pieces packed into sequences of fixed length.

Documents are tokenized, cut only where they exceed a sequence, and packed by
best-fit decreasing, partition by partition. Lower bounds from dual-feasible
functions tell how many sequences any packing needs. Where a partition has more
than its bound, its loosely filled sequences are opened, their pieces exchanged
with those of other such partitions, and packed again. Token ids are stored once
and stay behind while keys and lengths are packed; they join their places last.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.llm.rows import in_worker, share, texts
from webloom.session import run_dir, shared_dir
from webloom.sources.tables import read_table

PIECES_PER_PARTITION = 100_000
ROUNDS = 4
# Bytes of token ids that a task gathers before it passes them on.
BATCH_BYTES = 16_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>"
KEYS = "row bigint, doc_id bigint, piece int, length bigint"


class WordTokenizer:
    """Token ids of whole texts as bytes, with repeated words looked up.

    For a tokenizer that drops white space and never merges across it, a text's
    ids are those of its words in order. Words of plain Latin characters split
    further into runs of letters, single digits and runs of symbols, which the
    tokenizer's own model encodes; all other words take its full path. So do
    whole texts where the tokenizer normalizes or splits in any other way.
    """

    NORMALIZED = {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
    SPLIT = {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}

    BYTES_TO_CHARS = dict(zip(
        [*range(33, 127), *range(161, 173), *range(174, 256), *range(33), *range(127, 161), 173],
        map(chr, [*range(33, 127), *range(161, 173), *range(174, 256), *range(256, 324)])))
    MOST = 600_000

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        steps = json.loads(definition)
        self.by_words = steps["normalizer"] == self.NORMALIZED and steps["pre_tokenizer"] == self.SPLIT
        # letters and digits among the lower-cased plain characters
        letters, digits = r"a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe"
        self.runs = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{letters}{digits}]+").findall
        self.plain = re.compile(r"[!-~\xa1-\xff]+").fullmatch
        self.id_bytes = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, text: str) -> bytes:
        chars = text if text.isascii() else "".join(map(self.BYTES_TO_CHARS.__getitem__, text.encode()))
        self.pieces[text] = out = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(chars)])
        return out

    def word(self, text: str) -> bytes:
        low = text.lower()
        if low.isalpha() and text.isascii():
            return self.pieces.get(low) or self.piece(low)
        if self.plain(text) and "<|" not in text:
            return b"".join([self.pieces.get(p) or self.piece(p) for p in self.runs(low)])
        return self.full(text)

    def encode(self, text: str) -> bytes:
        if not self.by_words or any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, not to the tokenizer
            return self.full(text)
        words = text.split()
        if len(self.words) > self.MOST:
            self.words.clear()
        if len(self.pieces) > self.MOST:
            self.pieces.clear()
        for new in set(words).difference(self.words):
            self.words[new] = self.word(new)
        return b"".join(map(self.words.__getitem__, words))


def _tokenized(shared, length: int, end: int):
    end = np.array([end], "<u4").tobytes()

    def pieces(docs, encoded):
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
        counts = -(-sizes // length)
        piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start = piece * length
        lengths = np.minimum(np.repeat(sizes, counts) - start, length)
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        doc = pa.array(docs, pa.int64()).take(pa.array(np.repeat(np.arange(len(docs)), counts)))
        return pa.RecordBatch.from_arrays([doc, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(lengths), ids],
                                          names=["doc_id", "piece", "start", "length", "ids"])

    def tokenized(batches):
        tokenizer = in_worker(shared, WordTokenizer)
        for batch in batches:
            docs, encoded, size = [], [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                docs.append(doc)
                encoded.append(tokenizer.encode(text.as_py()) + end)
                size += len(encoded[-1])
                if size >= BATCH_BYTES:
                    yield pieces(docs, encoded)
                    docs, encoded, size = [], [], 0
            if docs:
                yield pieces(docs, encoded)
    return tokenized


def token_pieces(docs: DataFrame, definition: str, length: int = 4096, end: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids and ``end``, cut into pieces of ``length``.

    Each piece has its ``ids``, their number ``length``, and ``start``, where
    they begin among the document's ids.

    ``definition`` is the tokenizer's JSON text. The last piece of a document
    may be shorter; a null or empty text has the single token ``end``.
    """
    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(_tokenized(share(rows.sparkSession, definition), length, end), PIECES)


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs; ``counts[n]`` pieces have length n.

    The bound is the best of a family of dual-feasible functions: for each
    limit, pieces that leave less room than it count as a whole sequence,
    pieces below it not at all, and the others by their length.
    """
    size = len(counts) - 1
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    limits = np.arange(0, size // 2 + 1)
    large = number[size] - number[size - limits]
    middle = total[size - limits] - np.where(limits > 0, total[limits - 1], 0)
    return int((large + -(-middle // size)).max())


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece by best-fit decreasing, and each sequence's fill."""
    bins, offsets, fill = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: some sequence has exactly r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += need
        if room > need:
            by_room[room - need].append(b)
            rooms |= 1 << (room - need)
    return bins, offsets, np.array(fill, np.int64)


def _packed(size: int):
    """Pack one partition; tells which sequences a better packing may open."""
    def packed(pieces: pa.Table) -> pa.Table:
        order = pc.sort_indices(pieces, [("doc_id", "ascending"), ("piece", "ascending")])
        pieces = pieces.take(order)
        lengths = pieces["length"].to_numpy()
        bins, offsets, fill = best_fit(lengths, size)
        gap = len(fill) - lower_bound(np.bincount(lengths, minlength=size + 1))
        # the sequences with the most room; enough of them for the gap to close
        open_it = np.zeros(len(fill), bool)
        open_it[np.argsort(fill, kind="stable")[:16 * (gap + 1)]] = True
        open_it &= fill < size
        part = pieces["part"][0].as_py() if len(pieces) else 0
        for name, column in (("sequence_id", (part << 32) + bins), ("offset", offsets), ("loose", open_it[bins]), ("gap", np.full(len(bins), gap))):
            pieces = pieces.append_column(name, pa.array(column))
        return pieces
    return packed


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Place ``pieces`` (see ``token_pieces``) into as few sequences as possible.

    Adds ``sequence_id`` (any number) and ``offset``; a sequence is filled
    without gaps from 0, so the ``ids`` of its pieces, joined by ``offset``, are
    its tokens. Partitions are packed on their own; as long as the sum
    exceeds the lower bound of all pieces together, the loosest sequences of
    all partitions are opened and packed together anew, which is kept only
    where it saves a sequence. Repeated rows are packed one by one.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    stored, columns = run_dir(spark, "pieces"), pieces.columns
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    keys = pieces.select("row", "doc_id", "piece", "length")
    counts = np.zeros(length + 1, np.int64)
    for n, c in keys.groupBy("length").count().collect():  # at most one row for each length
        counts[n] = c
    parts, bound = max(1, math.ceil(counts.sum() / PIECES_PER_PARTITION)), lower_bound(counts)
    schema = f"{KEYS}, part int, sequence_id bigint, offset bigint, loose boolean, gap bigint"

    def packed(rows, first, parts):
        part = F.lit(first) + F.pmod(F.xxhash64("doc_id", "piece", F.lit(first)), F.lit(parts)).cast("int")
        return rows.withColumn("part", part).groupBy("part").applyInArrow(_packed(length), schema).checkpoint()

    def used(rows):
        return rows.select("sequence_id").distinct().count()

    done = packed(keys, 0, parts)
    first, total = parts, used(done)
    for _ in range(ROUNDS):
        if total <= bound or parts == 1:
            break
        loose = done.where("loose")
        parts = max(1, math.ceil(loose.count() / PIECES_PER_PARTITION))
        again = packed(loose.select(keys.columns), first, parts)
        saved = used(loose) - used(again)
        first += parts
        if saved <= 0:
            break
        done, total = done.where("not loose").unionByName(again), total - saved
    places = done.select("row", "sequence_id", "offset").hint("shuffle_hash")
    return pieces.join(places, "row").select(*columns, "sequence_id", "offset")


def digest(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of token ids as little-endian 32-bit numbers."""
    values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def packed_corpus(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the corpus lies in sequences of at most 4096 tokens,
    with a digest of its token ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        packed = pack(token_pieces(read_table(spark, tables, "documents"), f.read()))
    ids_crc32 = F.arrow_udf(digest, "bigint")("ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", ids_crc32, "sequence_id", "offset")
