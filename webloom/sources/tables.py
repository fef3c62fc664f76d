"""Declared schemas of the collection's tables and a reader for them.

Tables are read with their declared schema (no inference) so a changed file
fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webloom.session import join_path

SCHEMAS = {
    "archive_files": "file_id bigint, path string, size_bytes bigint, modified_at timestamp",
    "captures": ("capture_id bigint, file_id bigint, record_offset bigint, record_type string, "
                 "crawl_date string, url string, mime_type string, http_status int, content string, "
                 "ingested_at timestamp"),
    "record_headers": "capture_id bigint, payload_digest string, refers_to bigint",
    "page_text": "crawl_date string, domain string, url string, content string, language string",
    "speeches": "doc_id bigint, session int, year int, country_code string, text string",
    "sentence_lines": "line_id bigint, line string",
    "word_vectors": "model string, word string, vector array<float>",
    "lexicon": "token string, lemma string, pos string",
    "gazetteer": "phrase string, label string",
    "entity_list": "line_no bigint, line string",
    "stop_terms": "term string, origin string",
}


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the collection's parquet tables from ``folder``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
