"""Passages that repeat across a corpus, found with fixed-block anchors.

Half as long as the passages sought, reference blocks lie end to end in every
document and are indexed by hash; every rolling window of block length probes
the index. A repeat of full length holds one whole reference block in each of
its copies, so whatever no probe hits cannot repeat. Hits are extended to
full-length windows, which are compared across the corpus; adjoining repeated
windows merge into maximal exact repeats.

Hashes travel in arrays (``hashing``), each at most once per task chunk, so a
passage that a third of all documents share weighs no more in a task than one
probe per chunk. Texts are shuffled once, by id, for both joins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webloom.llm.hashing import first_seen, mix, part_of, windows, word_hashes
from webloom.llm.rows import ids_repeat, numbered, parts_for, texts
from webloom.sources.tables import read_table

# Words of a text hashed together before duplicates among them are looked for.
CHUNK_WORDS = 400_000
# Positions are kept as 16-bit offsets into pages of this many words.
PAGE = 60_000
CHARS_PER_PART = 8_000_000

KEYS = "part int, known boolean, doc array<bigint>, page array<int>, n array<int>, at array<smallint>, h array<bigint>"
SHORT_KEYS = KEYS.replace("h array<bigint>", "h array<int>")
RUNS = "to int, doc array<bigint>, start array<int>, size array<int>"
PLACES = "doc_id bigint, starts array<int>, stops array<int>"


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _pack(part: np.ndarray, doc: np.ndarray, at: np.ndarray, h: np.ndarray, known: bool) -> pa.RecordBatch:
    """One row per part: runs of equal document and page, with their keys."""
    order = np.argsort(part, kind="stable")
    part, doc, page, at, h = part[order], doc[order], at[order] // PAGE, at[order] % PAGE, h[order]
    new_part = np.append(True, part[1:] != part[:-1])
    new_run = new_part | np.append(True, (doc[1:] != doc[:-1]) | (page[1:] != page[:-1]))
    parts, runs = np.flatnonzero(new_part), np.flatnonzero(new_run)
    keys_in, runs_in = np.diff(np.append(parts, len(part))), np.diff(np.append(np.searchsorted(runs, parts), len(runs)))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[parts].astype(np.int32)), pa.array(np.full(len(parts), known)), _lists(runs_in, doc[runs]),
         _lists(runs_in, page[runs].astype(np.int32)), _lists(runs_in, np.diff(np.append(runs, len(part))).astype(np.int32)),
         _lists(keys_in, at.astype(np.uint16).view(np.int16)), _lists(keys_in, h)],
        names=["part", "known", "doc", "page", "n", "at", "h"])


def _unpack(keys: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, position and hash of every key."""
    flat = {c: keys[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("doc", "page", "n", "at", "h")}
    at = np.repeat(flat["page"].astype(np.int64) * PAGE, flat["n"]) + flat["at"].view(np.uint16)
    return np.repeat(flat["doc"], flat["n"]), at, flat["h"]


def _starts(*changed: np.ndarray) -> np.ndarray:
    """First index of every run, given where a value differs from the one before it."""
    return np.flatnonzero(np.append(True, np.logical_or.reduce(changed)))


def _places(doc: np.ndarray, at: np.ndarray, parts: int) -> pa.Table:
    """Runs of adjoining positions. Documents are dealt over ``parts`` rows, so
    that the rows sent don't grow with the parts that a document's keys reached."""
    if not len(doc):
        return pa.table({"to": pa.array([], pa.int32()), "doc": pa.array([], pa.list_(pa.int64())),
                         "start": pa.array([], pa.list_(pa.int32())), "size": pa.array([], pa.list_(pa.int32()))})
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    runs = _starts(doc[1:] != doc[:-1], at[1:] != at[:-1] + 1)
    size, doc, at = np.diff(np.append(runs, len(doc))), doc[runs], at[runs]
    to = part_of(mix(doc.view(np.uint64)), parts)
    order = np.argsort(to, kind="stable")
    to = to[order]
    rows = _starts(to[1:] != to[:-1])
    counts = np.diff(np.append(rows, len(to)))
    return pa.table({"to": pa.array(to[rows].astype(np.int32)), "doc": _lists(counts, doc[order]),
                     "start": _lists(counts, at[order].astype(np.int32)), "size": _lists(counts, size[order].astype(np.int32))})


def _by_document(places: pa.Table) -> pa.Table:
    """One row per document: its runs of positions in order, adjoining ones merged."""
    doc, start, size = (places[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("doc", "start", "size"))
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], (start + size)[order]
    # runs can overlap; documents laid end to end let one running maximum find where the runs so far stop
    line = np.cumsum(np.append(False, doc[1:] != doc[:-1])) << 32
    reach = np.maximum.accumulate(stop + line)
    runs = _starts((start + line)[1:] > reach[:-1])
    doc, start, stop = doc[runs], start[runs], (reach - line)[np.append(runs[1:], len(doc)) - 1]
    rows = _starts(doc[1:] != doc[:-1])
    counts = np.diff(np.append(rows, len(doc)))
    return pa.table({"doc_id": pa.array(doc[rows]), "starts": _lists(counts, start), "stops": _lists(counts, stop.astype(np.int32))})


def _smallest_inside(words: np.ndarray, inner: int, outer: int) -> np.ndarray:
    """For every window of ``outer`` words, the smallest hash of the runs of
    ``inner`` words in it. Equal windows agree on it, and neighbours mostly do,
    so keys dealt by it reach few parts for each document."""
    runs, n = windows(words, inner), max(0, len(words) - outer + 1)
    if not n:
        return words[:0]
    out = runs[:n].copy()
    for k in range(1, outer - inner + 1):
        np.minimum(out, runs[k:k + n], out=out)
    return mix(out)


def _in_chunks(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, position, hash and dealing hash of the keys that
    ``keys_of(row)`` names, in chunks ordered by document."""
    held, size = [], 0

    def chunk():
        held.sort(key=lambda x: x[0])
        return (np.repeat(np.array([x[0] for x in held], np.int64), [len(x[1]) for x in held]),
                *(np.concatenate([x[i] for x in held]) for i in (1, 2, 3)))

    for batch in batches:
        columns = [batch["doc_id"], batch["text"].cast(pa.binary()), *(batch[c] for c in ("starts", "stops") if c in batch.schema.names)]
        for i in range(batch.num_rows):
            doc, *row = (c[i] for c in columns)
            at, h, deal = keys_of(*row)
            if len(at):
                held.append((doc.as_py(), at, h, deal))
                size += len(at)
            if size >= CHUNK_WORDS:
                yield chunk()
                held, size = [], 0
    if held:
        yield chunk()


def _probes(block: int, parts: int):
    """Every rolling window of block length; a bit tells the reference blocks."""
    def keys_of(text):
        words = word_hashes(text.as_py())
        h = windows(words, block)
        return np.arange(len(h)), h, _smallest_inside(words, (block + 2) // 4, block)

    def probes(batches):
        for doc, at, h, deal in _in_chunks(batches, keys_of):
            first, many = first_seen(h)
            anchor = np.zeros(len(h), bool)
            anchor[first[at % block == 0]] = True
            part = part_of(deal, parts)
            short = ((h.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | anchor).view(np.int32)
            one = first == np.arange(len(h))
            yield _pack(part[one], doc[one], at[one], short[one], False)
            if many.any():
                yield _pack(part_of(mix(doc[many].view(np.uint64)), parts), doc[many], at[many], short[many], True)
    return probes


def _hits(keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and position of probes that hit a reference block other than themselves."""
    doc, at, _ = _unpack(keys.filter(pc.field("known")))
    probe_doc, probe_at, h = _unpack(keys.filter(~pc.field("known")))
    value, anchor = h.view(np.uint32) >> np.uint32(1), (h & 1).astype(bool)
    order = np.argsort(value)
    value = value[order]
    starts = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(value) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(value)))
    repeated = (sizes > 1) & np.logical_or.reduceat(anchor[order], starts) if len(starts) else np.empty(0, bool)
    hit = order[np.repeat(repeated, sizes)]
    return np.concatenate([doc, probe_doc[hit]]), np.concatenate([at, probe_at[hit]])


def _candidates(length: int, block: int, parts: int):
    """Full-length windows that hold a hit, by hash; copies within a chunk are
    settled at once."""
    def keys_of(text, starts, stops):
        words = word_hashes(text.as_py())
        n = len(words) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), words[:0], words[:0]
        starts, stops = starts.values.to_numpy(), stops.values.to_numpy()
        edge = np.bincount(np.maximum(starts - (length - block), 0), minlength=n + length) - np.bincount(stops, minlength=n + length)
        at = np.flatnonzero(np.cumsum(edge)[:n] > 0)
        return at, windows(words, length)[at], _smallest_inside(words, (block + 1) // 2, length)[at]

    def candidates(batches):
        for doc, at, h, deal in _in_chunks(batches, keys_of):
            first, _ = first_seen(h)
            part, h, one = part_of(deal, parts), h.view(np.int64), first == np.arange(len(h))
            yield _pack(part[one], doc[one], at[one], h[one], False)
            if not one.all():
                # nothing is left to compare: one part for each document
                yield _pack(part_of(mix(doc[~one].view(np.uint64)), parts), doc[~one], at[~one], h[~one], True)
    return candidates


def _later(keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and position of windows whose words also start earlier."""
    doc, at, _ = _unpack(keys.filter(pc.field("known")))
    own_doc, own_at, h = _unpack(keys.filter(~pc.field("known")))
    order = np.lexsort((own_at, own_doc, h))
    ranked = h[order]
    later = order[1:][ranked[1:] == ranked[:-1]]
    return np.concatenate([doc, own_doc[later]]), np.concatenate([at, own_at[later]])


def _cut(length: int):
    """Texts without the words of repeated windows."""
    spaced = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

    def cut(batches):
        for batch in batches:
            out = {c: [] for c in ("doc_id", "n_words", "n_removed", "starts", "ends", "text")}
            for doc, text, first, stop in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["starts"], batch["stops"]):
                text = text.as_py()
                n, starts, ends, removed = len(text.split()), [], [], 0
                if first.is_valid:
                    first, end = first.values.to_numpy(), stop.values.to_numpy() + (length - 1)
                    gap = np.flatnonzero(first[1:] > end[:-1])
                    starts, ends = first[np.append(0, gap + 1)], end[np.append(gap, len(end) - 1)]
                    removed, words, end, kept = int((ends - starts).sum()), spaced.findall(text), 0, []
                    for a, b in zip(starts.tolist(), ends.tolist()):
                        kept += words[end:a]
                        end = b
                    text = b"".join(kept + words[end:])
                for c, v in zip(out, (doc, n, removed, starts, ends, text.decode())):
                    out[c].append(v)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string())
            yield pa.RecordBatch.from_arrays([*map(pa.array, out.values(), types), batch["rest"]], names=[*out, "rest"])
    return cut


def without_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Texts without passages of ``length`` or more words that start earlier too.

    Earlier means in a document with a smaller id, or further up in the same
    one. Returns per document ``doc_id``, ``n_words``, ``n_removed``, the
    maximal repeats as word positions (``starts``, exclusive ``ends``) and the
    remaining ``text`` with its white space, and a struct ``rest`` of the
    columns to ``keep``. A word goes if any repeated window covers it; windows
    are judged on the texts as given.

    A null text counts as empty; texts shorter than ``length`` words stay as
    they are. Rows equal in id and text count once; different texts that share
    an id, or have none, are documents of their own, in an order set by their
    digests. A null id sorts before all others. Words are compared by 64-bit
    hashes.
    """
    if length < 2:
        raise ValueError("length must be at least 2 words")
    block = (length + 1) // 2
    # both joins take the same columns, so that Spark shuffles the texts once
    rest = F.struct(F.lit(None).cast("int").alias("none"), *[F.col(f"`{c}`") for c in keep]).alias("rest")
    rows = texts(docs, id_col, text_col, rest)
    repeated = ids_repeat(rows)
    if repeated:  # row numbers stand for the ids, which travel with the rest
        rows = numbered(rows).select(F.col("_row").alias("doc_id"), "text", F.struct(F.col("doc_id").alias("id"), "rest").alias("rest"))
    else:
        rows = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-2**63)))
    parts = parts_for(rows, CHARS_PER_PART)

    def gathered(keys, found):
        places = keys.groupBy("part").applyInArrow(lambda table: _places(*found(table), parts), RUNS)
        return places.groupBy("to").applyInArrow(_by_document, PLACES).hint("shuffle_hash")

    hits = gathered(rows.select("doc_id", "text").mapInArrow(_probes(block, parts), SHORT_KEYS), _hits)
    later = gathered(rows.join(hits, "doc_id").mapInArrow(_candidates(length, block, parts), KEYS), _later)
    result = StructType.fromDDL("doc_id bigint, n_words bigint, n_removed bigint, starts array<int>, ends array<int>, text string")
    out = rows.join(later, "doc_id", "left").mapInArrow(_cut(length), result.add("rest", rows.schema["rest"].dataType))
    if repeated:
        return out.withColumns({"doc_id": F.col("rest.id"), "rest": F.col("rest.rest")})
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def corpus_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the corpus: words, words removed as repeated passages of
    20 or more words, and a digest of the kept words joined by one blank."""
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return (without_repeats(read_table(spark, tables, "documents"), length=20)
            .select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")))
