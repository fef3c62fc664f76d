"""Token-list operators: stop words, lexicon look-ups, gazetteer entities,
phrase merging.

Token lists are array columns, one row per document. Look-ups against a
curated list happen in one of two ways:

- membership in a small list (stop words) is a hash-set test inside the row
  (``isin`` on literals becomes an ``InSet``), so token lists never leave
  their row;
- value look-ups (lexicon lemmas and word classes) explode the tokens with
  their positions, join the list as a size-checked broadcast, and regroup per
  document ordered by position. A per-document sentinel row keeps documents
  whose tokens all drop out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.functions.text import word_tokens
from webloom.operators.sizing import bounded

# Word classes kept for topic modelling.
TOPIC_POS = ("ADJ", "ADP", "ADV", "AUX", "CONJ", "CCONJ", "DET", "INTJ", "NOUN", "PRON", "SCONJ", "VERB")
# Entity labels kept when looking for named entities.
WANTED_LABELS = ("EVENT", "FAC", "GPE", "LANGUAGE", "LAW", "LOC", "NORP", "ORG", "PERSON", "PRODUCT", "WORK_OF_ART")


def clean_terms(stop_terms: DataFrame, column: str = "term") -> DataFrame:
    """Distinct trimmed, lower-cased, non-empty terms (column ``term``)."""
    term = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    return stop_terms.select(term.alias("term")).where(F.col("term") != "").distinct()


def clean_phrases(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct non-empty lines trimmed of outer blanks and tabs (``phrase``)."""
    phrase = F.regexp_replace(F.col(column), r"^[ \t]+|[ \t]+$", "")
    return lines.select(phrase.alias("phrase")).where(F.col("phrase") != "").distinct()


def drop_terms(df: DataFrame, tokens: str, terms: DataFrame, out: str | None = None,
               keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Remove tokens equal to any ``term``; order, repeats and all other columns
    are kept. The stop list is hand-made, so it is tested in-row as a set."""
    values = [r["term"] for r in terms.collect()]
    return df.withColumn(out or tokens, F.filter(F.col(tokens), lambda t: ~t.isin(values)) if values else F.col(tokens))


def lookup_tokens(df: DataFrame, keys: list[str], tokens: str, table: DataFrame,
                  value: Callable[[Column, DataFrame], Column], out: str) -> DataFrame:
    """Map every token through a look-up table keyed by ``token``.

    ``value(token, row)`` gives the output for one token (NULL drops it), where
    ``row`` exposes the table's other columns (NULL when the token is absent).
    Returns ``keys`` plus ``out``: the mapped tokens in their original order.
    """
    table = bounded(table)
    sentinel = F.array(F.struct(F.lit(-1).alias("_pos"), F.lit(None).cast("string").alias("token")))
    listed = F.transform(F.col(tokens), lambda t, i: F.struct(i.alias("_pos"), t.alias("token")))
    # Outer, as Spark would otherwise compute the tokens a second time to test that there are any.
    exploded = (df.select(*keys, F.explode_outer(F.concat(sentinel, F.coalesce(listed, F.array()))).alias("_at"))
                .select(*keys, "_at._pos", "_at.token"))
    joined = exploded.join(table, "token", "left")
    mapped = value(F.col("token"), joined)
    entry = F.when(F.col("_pos") >= 0, F.when(mapped.isNotNull(), F.struct(F.col("_pos"), mapped.alias("v"))))
    grouped = joined.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_items"))
    return grouped.select(*keys, F.transform("_items", lambda s: s["v"]).alias(out))


def lemmatize(df: DataFrame, tokens: str, lexicon: DataFrame, out: str = "lemmas",
              keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each token replaced by its lexicon lemma (itself when absent or NULL)."""
    return lookup_tokens(df, list(keys), tokens, lexicon.select("token", "lemma"),
                         lambda t, r: F.coalesce(r["lemma"], t), out)


def pos_filter(df: DataFrame, tokens: str, lexicon: DataFrame, allowed=TOPIC_POS, out: str = "tokens",
               keys: tuple[str, ...] = ("doc_id",), use_lemma: bool = False) -> DataFrame:
    """Keep tokens whose lexicon word class is allowed (absent tokens dropped);
    with ``use_lemma`` replace kept tokens by their lemma."""
    def value(t, r):
        kept = F.coalesce(r["lemma"], t) if use_lemma else t
        return F.when(r["pos"].isin(*allowed), kept)
    return lookup_tokens(df, list(keys), tokens, lexicon.select("token", "lemma", "pos"), value, out)


# --- gazetteer entities ------------------------------------------------------

def gazetteer_entities(gazetteer: DataFrame, labels=WANTED_LABELS) -> DataFrame:
    """Distinct (entity, label, ntok): phrases tokenised like the text (lower
    case, letter/'_' runs) and joined by one blank; wanted labels only."""
    toks = word_tokens(F.col("phrase"))
    return (gazetteer.where(F.col("label").isin(*labels))
            .select(F.array_join(toks, " ").alias("entity"), F.size(toks).alias("ntok"), "label")
            .where(F.col("ntok") > 0).distinct())


def ngrams(tokens: Column, sizes: list[int]) -> Column:
    """Array of struct(start, n, gram) for every start position and size."""
    def gram_at(n: int):
        return lambda i: F.struct(i.alias("start"), F.lit(n).alias("n"),
                                  F.array_join(F.slice(tokens, i + 1, n), " ").alias("gram"))

    per_size = [F.transform(F.sequence(F.lit(0), F.size(tokens) - n), gram_at(n)) for n in sizes]
    safe = [F.when(F.size(tokens) >= n, arr).otherwise(F.array()) for n, arr in zip(sizes, per_size)]
    return F.flatten(F.array(*safe)) if len(safe) > 1 else safe[0]


def phrase_matches(docs: DataFrame, tokens: str, phrases: DataFrame, sizes: list[int]) -> DataFrame:
    """Every occurrence of a phrase (column ``entity``, blank-joined tokens) as
    consecutive tokens: doc_id, start, n, entity. Overlapping ones all count."""
    grams = docs.select("doc_id", F.explode(ngrams(F.col(tokens), sizes)).alias("g"))
    grams = grams.select("doc_id", "g.start", "g.n", F.col("g.gram").alias("entity"))
    return grams.join(bounded(phrases.select("entity").distinct()), "entity")


def entity_sizes(phrases: DataFrame, column: str = "ntok") -> list[int]:
    """Distinct phrase lengths in tokens (a handful of small integers)."""
    return sorted(r[0] for r in phrases.select(column).distinct().collect())


# --- phrase merging ----------------------------------------------------------

def merge_phrases(docs: DataFrame, tokens: str, phrases: DataFrame, out: str = "tokens") -> DataFrame:
    """Tokens with listed multi-token phrases merged into single tokens.

    ``phrases`` has ``phrase`` (raw list entries); an entry's own token
    sequence (letter/'_' runs, case kept) must equal consecutive tokens.
    Scanning left to right, the longest entry wins at each position and
    matches never overlap. Candidate spans come from an n-gram join with the
    (broadcast) list; the greedy choice and the rebuild run inside the row.
    """
    entry_tokens = F.regexp_extract_all(F.col("phrase"), F.lit(r"([\p{L}_]+)"), F.lit(1))
    entries = (phrases.select(F.array_join(entry_tokens, " ").alias("entity"), F.size(entry_tokens).alias("ntok"))
               .where(F.col("ntok") >= 2).distinct())
    sizes = entity_sizes(entries)
    base = docs.select("doc_id", F.col(tokens).alias("_toks"))
    if not sizes:
        return base.select("doc_id", F.col("_toks").alias(out))
    matches = phrase_matches(base, "_toks", entries, sizes)
    spans = (matches.groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("start"), (-F.col("n")).alias("neg_n"))))
                  .alias("_cands")))
    joined = base.join(spans, "doc_id", "left")

    init = F.struct(F.lit(0).alias("next"),
                    F.array().cast("array<struct<start:int,n:int>>").alias("picks"))

    def pick(acc, c):
        take = c["start"] >= acc["next"]
        span = F.struct(c["start"].alias("start"), (-c["neg_n"]).alias("n"))
        return F.when(take, F.struct((c["start"] - c["neg_n"]).alias("next"),
                                     F.concat(acc["picks"], F.array(span)).alias("picks"))).otherwise(acc)

    picks = F.aggregate(F.coalesce(F.col("_cands"), F.array().cast("array<struct<start:int,neg_n:int>>")),
                        init, pick, lambda acc: acc["picks"])
    ends = F.transform(picks, lambda p: p["start"] + p["n"])
    prev_ends = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0))))
    toks = F.col("_toks")
    pieces = F.zip_with(picks, prev_ends, lambda p, e: F.concat(
        F.slice(toks, e + 1, p["start"] - e), F.array(F.array_join(F.slice(toks, p["start"] + 1, p["n"]), " "))))
    last_end = F.coalesce(F.element_at(ends, -1), F.lit(0))
    tail = F.slice(toks, last_end + 1, F.greatest(F.size(toks) - last_end, F.lit(0)))
    merged = F.when(F.size(picks) == 0, toks).otherwise(F.concat(F.flatten(pieces), tail))
    return joined.select("doc_id", merged.alias(out))


# --- capitalised spans -------------------------------------------------------

# Two or more capitalised words (one upper-case letter, then lower-case
# letters) separated by single blanks, not glued to other letters. Possessive, so
# that a run of any length is matched in a loop and not by recursion.
CAPITALISED_SPAN = r"(?<!\p{L})\p{Lu}\p{Ll}++(?!\p{L})(?: \p{Lu}\p{Ll}++(?!\p{L}))++"


def capitalised_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    spans = F.regexp_extract_all(F.col(text), F.lit(CAPITALISED_SPAN), F.lit(0))
    return (docs.select("doc_id", F.explode(spans).alias("span"))
            .groupBy("doc_id", "span").agg(F.count(F.lit(1)).alias("occurrences")))
