"""Corpus preparation jobs over the speech corpus (``speeches``) and the
curated lists (``gazetteer``, ``entity_list``, ``stop_terms``, ``lexicon``).

The preparation runs in the order a corpus team works: normalise, measure
impurity, clean, measure again; find entities the tokenizer would break up,
hand-edit that list, then tokenise with the edited phrases kept whole, drop
stop words, lemmatise, and write the token file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.functions import text as tf
from webloom.operators import text as ops
from webloom.operators.sizing import bounded, spread
from webloom.session import join_path, run_dir, shared_dir
from webloom.sinks.lists import write_sorted_lines, write_token_file
from webloom.sources.tables import read_table


def _speeches(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "speeches"))


# --- DuckDB fragments for the check SQL ----------------------------------

def _norm_sql(c: str) -> str:
    c = f"regexp_replace({c}, '(^|[\\r\\n\\x0B])[\\x{{2022}}\\x{{2023}}\\x{{2043}}\\x{{25CF}}\\x{{25E6}}\\x{{25AA}}" \
        f"\\x{{204C}}\\x{{204D}}]', '\\1-', 'g')"
    c = f"regexp_replace({c}, '(\\pL{{2,}})-\\s+(\\pL{{2,}})', '\\1\\2', 'g')"
    c = f"translate({c}, '‘’‚‛′“”„‟″', '''''''''''\"\"\"\"\"')"
    c = f"regexp_replace({c}, '[\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{2060}}\\x{{FEFF}}]', '', 'g')"
    c = f"regexp_replace({c}, '(?:\\r\\n|[\\n\\x0B])+', chr(10), 'g')"
    c = f"regexp_replace({c}, '[^\\S\\n]+', ' ', 'g')"
    c = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"strip_accents(nfc_normalize({c}))"


def _impurity_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR length({c}) < 10 THEN 0.0 ELSE "
            f"length(regexp_replace({c}, '[^\\^~&#<>{{}}\\[\\]\\\\]', '', 'g')) / length({c}) END")


def _clean_sql(c: str) -> str:
    cleaned = (f"regexp_replace(regexp_replace(replace({c}, chr(10), ' '), '(\\[|\\()ibid\\..*?(\\]|\\))', '', 'g'), "
               f"'\\[.*?\\pN+.*?\\]', '', 'g')")
    return f"CASE WHEN {c} IS NULL OR length({c}) < 10 THEN {c} ELSE {cleaned} END"


_TOKENS_SQL = "regexp_extract_all(lower({c}), '([\\pL_]+)', 1)"


def _plain_tokens_sql(c: str) -> str:
    return (f"list_filter(regexp_extract_all(lower(strip_accents({c})), '([\\pL_]+)', 1), "
            f"lambda t: length(t) BETWEEN 2 AND 15)")


_STOP_SQL = "(SELECT DISTINCT lower(trim(term, ' ' || chr(9) || chr(10) || chr(13))) AS term FROM stop_terms " \
            "WHERE lower(trim(term, ' ' || chr(9) || chr(10) || chr(13))) <> '')"


# --- normalisation, impurity, cleaning ---------------------------------------

def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Bullets, hyphenated line breaks, curly quotes, white space, NFC, accents."""
    return _speeches(spark, tables).select("doc_id", tf.normalize_text(F.col("text")).alias("text"))


normalize_text_SQL = f"SELECT doc_id, {_norm_sql('text')} AS text FROM speeches"


def impurity_scores(spark: SparkSession, tables: str, min_len: int = 10) -> DataFrame:
    return _speeches(spark, tables).select("doc_id", tf.impurity(F.col("text"), min_len).alias("impurity"))


impurity_scores_SQL = f"SELECT doc_id, {_impurity_sql('text')} AS impurity FROM speeches"


def clean_text(spark: SparkSession, tables: str, min_len: int = 10) -> DataFrame:
    return _speeches(spark, tables).select("doc_id", tf.clean_text(F.col("text"), min_len).alias("text"))


clean_text_SQL = f"SELECT doc_id, {_clean_sql('text')} AS text FROM speeches"


def most_impure_documents(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Top-k impurity after normalising and after cleaning, ties by doc_id.

    The normalised text is computed once per row; both stages are stacked and
    ranked with a per-stage top-k window that Spark limits before its shuffle.
    """
    normalized = _speeches(spark, tables).select("doc_id", tf.normalize_text(F.col("text")).alias("t"))
    scored = normalized.select("doc_id", tf.impurity(F.col("t")).alias("n"),
                               tf.impurity(tf.clean_text(F.col("t"))).alias("c"))
    stacked = scored.select("doc_id", F.explode(F.array(
        F.struct(F.lit("normalized").alias("stage"), F.col("n").alias("impurity")),
        F.struct(F.lit("cleaned").alias("stage"), F.col("c").alias("impurity")))).alias("s"))
    stacked = stacked.select("s.stage", "doc_id", "s.impurity")
    rank = F.row_number().over(Window.partitionBy("stage").orderBy(F.desc("impurity"), F.asc("doc_id")))
    return stacked.withColumn("rank", rank).where(F.col("rank") <= k).select("stage", "rank", "doc_id", "impurity")


most_impure_documents_SQL = f"""
WITH n AS (SELECT doc_id, {_norm_sql('text')} AS t FROM speeches),
s AS (SELECT 'normalized' AS stage, doc_id, {_impurity_sql('t')} AS impurity FROM n
      UNION ALL SELECT 'cleaned', doc_id, {_impurity_sql(_clean_sql('t'))} FROM n)
SELECT stage, CAST(rk AS INTEGER) AS rank, doc_id, impurity FROM (
  SELECT *, row_number() OVER (PARTITION BY stage ORDER BY impurity DESC, doc_id) AS rk FROM s) WHERE rk <= 3"""


# --- tokens and entities -----------------------------------------------------

def corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct lower-case tokens of the corpus."""
    return _speeches(spark, tables).select(F.explode(tf.word_tokens(F.col("text"))).alias("token")).distinct()


corpus_tokens_SQL = f"SELECT DISTINCT unnest({_TOKENS_SQL.format(c='text')}) AS token FROM speeches"


def _entity_matches(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    entities = ops.gazetteer_entities(read_table(spark, tables, "gazetteer"))
    docs = _speeches(spark, tables).select("doc_id", tf.word_tokens(F.col("text")).alias("tokens"))
    return ops.phrase_matches(docs, "tokens", entities, ops.entity_sizes(entities)), entities


def gazetteer_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct entities of wanted kinds found in the corpus, with documents."""
    matches, _ = _entity_matches(spark, tables)
    return matches.groupBy("entity").agg(F.countDistinct("doc_id").alias("documents"))


_ENTITY_SQL = """(SELECT DISTINCT array_to_string(regexp_extract_all(lower(phrase), '([\\pL_]+)', 1), ' ') AS entity,
  len(regexp_extract_all(lower(phrase), '([\\pL_]+)', 1)) AS ntok, label FROM gazetteer
  WHERE label IN ('EVENT','FAC','GPE','LANGUAGE','LAW','LOC','NORP','ORG','PERSON','PRODUCT','WORK_OF_ART')
    AND len(regexp_extract_all(lower(phrase), '([\\pL_]+)', 1)) > 0)"""

_MATCHES_SQL = f"""(SELECT g.doc_id, g.gram AS entity FROM (
    SELECT doc_id, array_to_string(toks[i : i + n - 1], ' ') AS gram
    FROM (SELECT doc_id, toks, unnest(range(1, len(toks) + 1)) AS i
          FROM (SELECT doc_id, {_TOKENS_SQL.format(c='text')} AS toks FROM speeches)) p,
         (SELECT DISTINCT ntok AS n FROM {_ENTITY_SQL}) ns
    WHERE i + n - 1 <= len(toks)) g
  JOIN (SELECT DISTINCT entity FROM {_ENTITY_SQL}) e ON g.gram = e.entity)"""

gazetteer_entities_SQL = f"SELECT entity, count(DISTINCT doc_id) AS documents FROM {_MATCHES_SQL} GROUP BY entity"


def document_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Per speech, each entity with its label(s) and number of occurrences."""
    matches, entities = _entity_matches(spark, tables)
    counts = matches.groupBy("doc_id", "entity").agg(F.count(F.lit(1)).alias("occurrences"))
    labels = bounded(entities.select("entity", "label").distinct())
    return counts.join(labels, "entity").select("doc_id", "entity", "label", "occurrences")


document_entities_SQL = f"""
SELECT m.doc_id, m.entity, l.label, count(*) AS occurrences
FROM {_MATCHES_SQL} m JOIN (SELECT DISTINCT entity, label FROM {_ENTITY_SQL}) l USING (entity)
GROUP BY ALL"""


def capitalised_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Candidate names: runs of two or more capitalised words per speech."""
    return ops.capitalised_spans(_speeches(spark, tables))


def missing_entities(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Entities found in the corpus that are not single tokens, with their
    place in ascending order; also written as a sorted text file, one per line.

    The found entities are bounded by the gazetteer; they are materialised
    once (checkpoint) and then broadcast against the corpus tokens."""
    shared_dir(spark)
    matches, _ = _entity_matches(spark, tables)
    found = matches.select("entity").distinct().checkpoint()
    tokens = corpus_tokens(spark, tables).withColumnRenamed("token", "entity")
    hits = tokens.join(bounded(found), "entity", "left_semi")
    missing = found.join(hits, "entity", "left_anti")
    ranked = missing.select("entity", F.row_number().over(Window.orderBy("entity")).alias("position")).checkpoint()
    write_sorted_lines(ranked, "entity", output or join_path(run_dir(spark, "missing-entities"), "entities.txt"))
    return ranked


missing_entities_SQL = f"""
SELECT entity, CAST(row_number() OVER (ORDER BY entity) AS INTEGER) AS position FROM (
  SELECT DISTINCT entity FROM {_MATCHES_SQL}
  EXCEPT SELECT DISTINCT unnest({_TOKENS_SQL.format(c='text')}) FROM speeches)"""


def entity_list_load(spark: SparkSession, tables: str) -> DataFrame:
    """The hand-edited entity list as distinct trimmed phrases."""
    return ops.clean_phrases(read_table(spark, tables, "entity_list"))


entity_list_load_SQL = """
SELECT DISTINCT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS phrase FROM entity_list
WHERE regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') <> ''"""


def phrase_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased speech tokens with listed entity phrases merged."""
    docs = (_speeches(spark, tables).where(F.col("text").isNotNull())
            .select("doc_id", tf.word_tokens(F.col("text")).alias("tokens")))
    return ops.merge_phrases(docs, "tokens", entity_list_load(spark, tables))


def stopword_list(spark: SparkSession, tables: str) -> DataFrame:
    return ops.clean_terms(read_table(spark, tables, "stop_terms"))


stopword_list_SQL = f"SELECT term FROM {_STOP_SQL}"


def _plain(spark: SparkSession, tables: str) -> DataFrame:
    return _speeches(spark, tables).select("doc_id", tf.plain_tokens(F.col("text")).alias("tokens"))


def remove_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    return ops.drop_terms(_plain(spark, tables), "tokens", stopword_list(spark, tables))


remove_stopwords_SQL = f"""
WITH t AS (SELECT doc_id, {_plain_tokens_sql('text')} AS toks FROM speeches),
e AS (SELECT doc_id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM t)
SELECT t.doc_id, coalesce((SELECT list(e.token ORDER BY e.pos) FROM e WHERE e.doc_id = t.doc_id
  AND e.token NOT IN (SELECT term FROM {_STOP_SQL})), []) AS tokens FROM t"""


def lemmatize_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return ops.lemmatize(_plain(spark, tables), "tokens", read_table(spark, tables, "lexicon"))


lemmatize_tokens_SQL = f"""
WITH t AS (SELECT doc_id, {_plain_tokens_sql('text')} AS toks FROM speeches),
e AS (SELECT doc_id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM t)
SELECT t.doc_id, coalesce((SELECT list(coalesce(l.lemma, e.token) ORDER BY e.pos) FROM e
  LEFT JOIN lexicon l ON l.token = e.token WHERE e.doc_id = t.doc_id), []) AS lemmas FROM t"""


def pos_filter(spark: SparkSession, tables: str) -> DataFrame:
    return ops.pos_filter(_plain(spark, tables), "tokens", read_table(spark, tables, "lexicon"))


pos_filter_SQL = f"""
WITH t AS (SELECT doc_id, {_plain_tokens_sql('text')} AS toks FROM speeches),
e AS (SELECT doc_id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM t)
SELECT t.doc_id, coalesce((SELECT list(e.token ORDER BY e.pos) FROM e JOIN lexicon l ON l.token = e.token
  WHERE e.doc_id = t.doc_id AND l.pos IN ('ADJ','ADP','ADV','AUX','CONJ','CCONJ','DET','INTJ','NOUN','PRON','SCONJ',
  'VERB')), []) AS tokens FROM t"""


# --- end to end ---------------------------------------------------------------

def preprocess(speeches: DataFrame, entity_list: DataFrame, stop_terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """doc_id, tokens: normalise, clean, lower-case, tokenise with entity
    phrases merged, drop stop terms, replace tokens by their lemma."""
    docs = speeches.where(F.col("text").isNotNull()).select(
        "doc_id", tf.word_tokens(tf.clean_text(tf.normalize_text(F.col("text")))).alias("tokens"))
    merged = ops.merge_phrases(docs, "tokens", ops.clean_phrases(entity_list))
    kept = ops.drop_terms(merged, "tokens", ops.clean_terms(stop_terms))
    return ops.lemmatize(kept, "tokens", lexicon, out="tokens")


def impurity_report(speeches: DataFrame) -> DataFrame:
    """Per speech: impurity after normalising and after cleaning."""
    normalized = speeches.select("doc_id", tf.normalize_text(F.col("text")).alias("t"))
    return normalized.select("doc_id", tf.impurity(F.col("t")).alias("impurity_normalized"),
                             tf.impurity(tf.clean_text(F.col("t"))).alias("impurity_cleaned"))


def corpus_preprocess(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Prepare the corpus, write the token file (one line per speech, tokens
    joined by commas), the token table and the impurity report; return the
    token table as stored."""
    out = output or run_dir(spark, "corpus-preprocess")
    speeches = _speeches(spark, tables)
    tokens = preprocess(speeches, read_table(spark, tables, "entity_list"), read_table(spark, tables, "stop_terms"),
                        read_table(spark, tables, "lexicon"))
    tokens.write.mode("errorifexists").parquet(join_path(out, "tokens"))
    stored = spark.read.parquet(join_path(out, "tokens"))
    write_token_file(stored, "tokens", join_path(out, "tokens.txt"))
    impurity_report(speeches).write.mode("errorifexists").parquet(join_path(out, "impurity"))
    return stored
