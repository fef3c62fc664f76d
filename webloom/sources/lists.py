"""Readers for corpus files and curated lists kept as plain files."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators.sizing import spread
from webloom.operators.text import clean_phrases, clean_terms


def read_corpus_csv(spark: SparkSession, path: str, text_column: str = "text") -> DataFrame:
    """A corpus CSV (gzip or plain; the suffix picks the codec) with a header
    line and quoted multi-line fields. A gzip file is not splittable and
    scans as one task per file, so the rows are spread over the cluster."""
    df = (spark.read.options(header="true", multiLine="true", quote='"', escape='"', encoding="UTF-8")
          .csv(path))
    if text_column not in df.columns:
        raise ValueError(f"corpus has no column {text_column!r}")
    return spread(df)


def read_entity_list(spark: SparkSession, path: str) -> DataFrame:
    """A hand-edited entity list (one phrase per line) as distinct trimmed
    phrases, empty lines dropped."""
    return clean_phrases(spark.read.text(path).withColumnRenamed("value", "line"))


def stop_words(spark: SparkSession, extras: DataFrame | None = None, language: str = "english") -> DataFrame:
    """Spark's built-in stop-word list for ``language`` plus user extras
    (column ``term``), trimmed, lower-cased and distinct."""
    base = spark.createDataFrame([(w,) for w in StopWordsRemover.loadDefaultStopWords(language)], "term string")
    terms = base if extras is None else base.unionByName(extras.select("term"))
    return clean_terms(terms)


def parameter_grid(spark: SparkSession, sizes=(50, 100, 200), windows=(2, 5, 8), skip_gram=(1,),
                   algorithms=("w2v",)) -> DataFrame:
    """Every combination of vector size, window, training mode and algorithm,
    with the model name each combination is saved under."""
    if not skip_gram:
        raise ValueError("choose at least one training mode")
    rows = [(a, s, w, g) for a in algorithms for s in sizes for w in windows for g in skip_gram]
    grid = spark.createDataFrame(rows, "algorithm string, vector_size int, window int, sg int")
    name = F.format_string("%s_vs_%d_wn_%d_sg_%d", "algorithm", "vector_size", "window", "sg")
    return grid.withColumn("model", name)
