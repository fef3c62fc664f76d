"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file lists tokens as bytes. The library wants them as characters, so
every byte stands for one printable character; merges follow from the ranks. A
text is encoded whole, with the offset of each token. Decoding reverses the byte
table; a token may hold part of a character, so bytes are joined before they are
read as UTF-8.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from webloom.llm.rows import in_worker, share, texts
from webloom.sources.tables import read_table

# How a text is split before byte pairs merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the
    next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: base64 token, blank, rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def definition(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """JSON text of a tokenizer that merges by ``ranks``."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    table = byte_characters()
    named = {token: "".join(map(table.__getitem__, token)) for token in ranks}
    merges = [(named[token[:k]], named[token[k:]]) for token in sorted(ranks, key=ranks.get)
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    out = Tokenizer(models.BPE(vocab={named[t]: i for t, i in ranks.items()}, merges=merges, ignore_merges=True))
    out.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return out.to_str()


class ByteBpe:
    """Encodes and decodes whole texts; words seen before are looked up.

    No token crosses the start of a run of white space, but for one blank that
    belongs to the next word. So a text's ids are those of such words in order.
    """

    # Words remembered, and characters split into words at a time: a word costs
    # far more memory than its text.
    MOST, AT_ONCE = 600_000, 1 << 20

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
        self.known: dict[str, bytes] = {}
        back = {c: b for b, c in byte_characters().items()}
        vocab = self.tokenizer.get_vocab()
        self.bytes_of = {i: bytes(map(back.__getitem__, token)) for token, i in vocab.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // self.AT_ONCE)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(cuts, cuts[1:]) for ids in self._encode(texts[a:b])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.split(t) for t in texts]
        if len(self.known) > self.MOST:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = found.ids
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<u4") for w in words]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Code point at which each token starts; the one it continues, if it
        starts inside a character."""
        ends = np.cumsum([len(self.bytes_of[i]) for i in ids.tolist()], dtype=np.int64)
        lead = (np.frombuffer(self.decode(ids), np.uint8) & 0xC0) != 0x80
        return (np.cumsum(lead) - 1)[np.append(0, ends[:-1])] if len(ids) else ends


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of whole texts: ``doc_id``, ``ids`` and ``offsets``, the code
    point at which each token starts. A null text counts as empty and has none;
    rows that repeat an id are encoded one by one."""
    shared = share(docs.sparkSession, definition)

    def encoded(batches):
        bpe = in_worker(shared, ByteBpe)
        for batch in batches:
            ids = bpe.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "ids": pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())),
                "offsets": pa.array([bpe.offsets(i).astype(np.int32) for i in ids], pa.list_(pa.int32()))})
    return texts(docs, id_col, text_col).mapInArrow(encoded, "doc_id bigint, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``text`` (binary) of rows with ``doc_id`` and ``ids``. The
    bytes are UTF-8 if the ids come from whole texts; null ids give none."""
    shared = share(encoded.sparkSession, definition)

    def decoded(batches):
        bpe = in_worker(shared, ByteBpe)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "text": pa.array([bpe.decode(np.array(i.as_py() or [], np.int64)) for i in batch["ids"]], pa.binary())})
    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, text binary")


def digests(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass, keeping digests alone:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (over little-endian unsigned 32-bit
    ids) and ``decoded_sha256``. Shows at the price of one scan whether a corpus
    survives the round trip, and whether two encodings agree."""
    shared = share(docs.sparkSession, definition)

    def digested(batches):
        bpe = in_worker(shared, ByteBpe)
        for batch in batches:
            out = bpe.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": np.array([len(i) for i in out], np.int64),
                "ids_sha256": [hashlib.sha256(i.tobytes()).hexdigest() for i in out],
                "decoded_sha256": [hashlib.sha256(bpe.decode(i)).hexdigest() for i in out]})
    return texts(docs, id_col, text_col).mapInArrow(
        digested, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_corpus(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of the corpus under the multilingual byte-level vocabulary."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return digests(read_table(spark, tables, "documents"), definition(ranks))
