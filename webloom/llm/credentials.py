"""Incremental scan for credentials over every version of every text.

Texts are addressed by their SHA-256. A ledger holds, for each text and version
of the rules, what was found. A run scans only texts that the ledger lacks under
the current rules, each different text once, appends them, and joins the
findings back to all paths that hold the text. Built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.fs import exists
from webloom.session import join_path, run_dir
from webloom.sources.tables import read_table

LEDGER = "blob string, rule_version string, findings array<struct<start: bigint, kind: int, stop: bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has ``at_least`` characters."""

    kind: str
    pattern: str
    group: int
    at_least: int


# Changes to the rules need a new version, or texts in the ledger keep old findings.
RULE_VERSION = "1"
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    Rule("hex", r"([0-9a-f]{24,})", 1, 24),
)


def find(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings of every ``blob``, none included: leftmost non-overlapping matches of each rule's
    pattern in ``text``, less those whose group is too short.

    Positions are code points. They follow from the lengths of the matches and
    of the text between them, summed in order.
    """
    def matches(i: int, rule: Rule):
        whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        return F.when(F.col("text").rlike(rule.pattern), F.struct(
            F.lit(i).alias("kind"), F.transform(whole, F.length).alias("sizes"),
            F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("groups"),
            F.transform(F.split("text", rule.pattern, -1), F.length).alias("gaps")))

    found = (blobs.select("blob", F.explode_outer(F.array_compact(F.array(*[matches(i, r) for i, r in enumerate(rules)]))).alias("m"))
             .select("blob", "m.kind", F.posexplode_outer(F.arrays_zip(F.col("m.sizes").alias("size"), F.col("m.groups").alias("group"), F.col("m.gaps").alias("gap"))))
             .select("blob", "kind", "pos", "col.*").where("pos is null or size is not null"))
    stop = F.sum(F.col("gap").cast("bigint") + F.col("size")).over(Window.partitionBy("blob", "kind").orderBy("pos"))
    least = F.element_at(F.array(*[F.lit(r.at_least) for r in rules]), F.col("kind") + 1)
    kept = F.when(F.col("group") >= least, F.struct((F.col("stop") - F.col("size")).alias("start"), "kind", "stop"))
    return found.withColumn("stop", stop).groupBy("blob").agg(F.sort_array(F.collect_list(kept)).alias("findings"))


def update(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan those ``texts`` (``blob``, ``text``) that the ledger lacks, append
    them, and return ``blob`` and ``findings`` of all it holds under the rules."""
    spark = texts.sparkSession

    def held():
        return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == rule_version).select("blob", "findings")

    unseen = texts.dropDuplicates(["blob"])
    if exists(spark, ledger):
        unseen = unseen.join(held().select("blob"), "blob", "left_anti")
    find(unseen, rules).select("blob", F.lit(rule_version).alias("rule_version"), "findings").write.mode("append").parquet(ledger)
    return held()


def whole_text(text_col: str) -> Column:
    return F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))


def scan(versions: DataFrame, ledger: str, path_col: str = "path", text_col: str = "text", **rules) -> DataFrame:
    """Findings in every version of every file, scanning only what is new.

    ``versions`` has a row for each path and version; ``ledger`` is the folder
    of the ledger, made on first use. Returns one row for each row of
    ``versions``: ``path``, ``blob`` and ``findings``, an array of ``start``,
    ``kind`` (the rule's place in ``rules``) and exclusive ``stop``, by start.

    A null text counts as empty. Rows that repeat, and paths that are null, get
    their findings like any other. A run that fails before its append ends
    leaves the ledger as it was. ``rules`` and ``rule_version`` can be given.
    """
    text = whole_text(text_col)
    rows = versions.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    return rows.select("path", "blob").join(update(rows.select("blob", "text"), ledger, **rules), "blob").select("path", "blob", "findings")


def redacted(docs: DataFrame, ledger: str, placeholder: str = "[removed]", text_col: str = "text", **rules) -> DataFrame:
    """``docs`` with every finding in ``text_col`` replaced by ``placeholder``;
    overlapping findings share one. Null texts stay null."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.sha2(whole_text(text_col), 256).alias("blob"))
    found = update(docs.select(F.sha2(whole_text(text_col), 256).alias("blob"), whole_text(text_col).alias("text")), ledger, **rules)
    text = F.col("row")[text_col]

    def cut(done, finding):
        between = F.substring(text, (done["at"] + 1).cast("int"), (finding["start"] - done["at"]).cast("int"))
        return F.when(finding["start"] >= done["at"], F.struct(F.concat(done["out"], between, F.lit(placeholder)).alias("out"), finding["stop"].alias("at"))) \
            .otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], finding["stop"]).alias("at")))

    clean = F.aggregate("findings", F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")), cut,
                        lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return (rows.join(found.where(F.size("findings") > 0), "blob", "left")
            .select(F.when(F.col("findings").isNull(), F.col("row")).otherwise(F.col("row").withField(text_col, clean)).alias("row")).select("row.*"))


def corpus_secrets(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Per document of the corpus: credentials by kind, and where they lie. With
    the ``ledger`` of an earlier run, only texts new since then are scanned."""
    found = scan(read_table(spark, tables, "documents"), ledger or join_path(run_dir(spark, "secrets"), "ledger"), path_col="doc_id")
    names = F.array(*[F.lit(r.kind) for r in RULES])
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", F.element_at(names, x.kind + 1), x.start, x.stop)), ",")
    kinds = F.transform("findings", lambda x: x.kind)
    count = [F.size(F.filter(kinds, F.lit(i).__eq__)).cast("bigint").alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    return found.select(F.col("path").alias("doc_id"), *count, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
