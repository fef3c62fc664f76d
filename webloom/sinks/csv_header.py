"""Put column names on a headerless CSV, rejecting rows with a wrong field count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.sinks.derivative import CSV_WRITE_OPTIONS

_BAD = "_corrupt_record"


def add_header(spark: SparkSession, source: str, columns: list[str], output: str,
               rejected: str | None = None) -> DataFrame:
    """Read a headerless CSV (quoted multi-line fields allowed) with the given
    column names, write the rows with exactly that many fields to ``output``
    as CSV with a header line, and the others (raw text) to ``rejected``.

    Returns the rejected rows (``record`` plus the parsed fields) for reporting.
    """
    schema = ", ".join(f"`{c}` string" for c in columns) + f", {_BAD} string"
    parsed = (spark.read.schema(schema)
              .options(multiLine="true", quote='"', escape='"', mode="PERMISSIVE",
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                       columnNameOfCorruptRecord=_BAD)
              .csv(source))
    good = parsed.where(F.col(_BAD).isNull()).select(*columns)
    good.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(output)
    # The rejected rows keep the parsed fields beside the raw record for review
    # (Spark also refuses scans that would read only the corrupt-record column).
    bad = parsed.where(F.col(_BAD).isNotNull()).select(F.col(_BAD).alias("record"), *columns)
    if rejected:
        bad.write.mode("errorifexists").parquet(rejected)
        return spark.read.parquet(rejected)
    return bad
