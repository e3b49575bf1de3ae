"""Secret scanner that keeps a ledger of the contents it has seen.

Every version of every file is addressed by the SHA-256 of its text, its blob. The
ledger records which blobs were scanned under which rule version and what was
found, so a later run scans only blobs that are new to it, or all of them once
when the rules change. Findings are joined back to every path that holds the blob.

All steps are DataFrame operations. Only the blobs to be scanned move, each once
however many copies there are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: The group whose length decides, and its least length.
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
)
#: Change it whenever RULES change; contents are then scanned anew.
RULE_VERSION = "1"
MASK = "[secret]"
FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _found(text: Column, rank: int, rule: Rule) -> Column:
    """Spans of one rule: the texts between matches and the matches give the places."""
    sizes = F.zip_with(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)),
        lambda whole, value: F.struct(F.length(whole).alias("whole"), F.length(value).alias("value")),
    )
    steps = F.zip_with(F.split(text, rule.pattern, -1), sizes, lambda gap, size: F.struct(F.length(gap).alias("gap"), size["whole"].alias("whole"), size["value"].alias("value")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["whole"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((start + x["whole"]).alias("at"), F.when(x["value"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found"))
    return F.aggregate(F.filter(steps, lambda x: x["whole"].isNotNull()), nothing, step, lambda state: state["found"])


def findings(text: Column) -> Column:
    """All spans in ``text``, by start and then in the order of RULES.

    Places count code points from 0, the end excluded. Matches of one rule do not
    overlap; those of different rules may. NULL holds nothing.
    """
    none = F.array().cast(FINDINGS)
    each = [F.when(text.rlike(rule.pattern), _found(text, rank, rule)).otherwise(none) for rank, rule in enumerate(RULES)]
    return F.sort_array(F.concat(*each))


def blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, path: str = "doc_id", text: str = "text") -> DataFrame:
    """Ledger rows (``blob``, ``rule_version``, ``findings``) for contents that ``ledger`` lacks.

    Of equal contents only the version with the smallest path is scanned.
    """
    named = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"), blob(F.col(text)).alias("blob"))
    unseen = named.groupBy("blob").agg(F.min("path").alias("first"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rule_version") == RULE_VERSION).select("blob"), "blob", "left_anti")
    todo = named.alias("n").join(unseen.alias("u"), (F.col("n.blob") == F.col("u.blob")) & F.col("n.path").eqNullSafe(F.col("u.first")))
    scanned = todo.select("n.blob", F.lit(RULE_VERSION).alias("rule_version"), findings(F.col("n.text")).alias("findings"))
    return scanned.dropDuplicates(["blob"])  # a version listed twice


def update_ledger(versions: DataFrame, folder: str, path: str = "doc_id", text: str = "text") -> DataFrame:
    """Scan what the ledger in ``folder`` lacks, add it there, and return the whole ledger.

    The folder is created by the first run. Blobs scanned under older rules stay, with
    their rule version.
    """
    spark = versions.sparkSession
    schema = f"blob string, rule_version string, findings {FINDINGS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    scan_unseen(versions, spark.read.schema(schema).parquet(folder), path, text).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _hits(ledger: DataFrame) -> DataFrame:
    return ledger.where((F.col("rule_version") == RULE_VERSION) & (F.size("findings") > 0)).select(F.col("blob").alias("found_blob"), "findings")


def findings_by_path(versions: DataFrame, ledger: DataFrame, path: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's path with the findings of its content (``path``, ``findings``), empty where there are none."""
    named = versions.select(F.col(path).alias("path"), blob(F.col(text)).alias("blob"))
    joined = named.join(_hits(ledger), F.col("blob") == F.col("found_blob"), "left")
    return joined.select("path", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by MASK."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        apart = (span["start"] >= state["at"]) | (state["at"] == 0)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, ledger: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with the secrets masked in ``text`` and, where there is one, the length in ``n_chars`` put right."""
    joined = docs.select(F.struct("*").alias("row"), blob(F.col(text)).alias("blob")).join(_hits(ledger), F.col("blob") == F.col("found_blob"), "left")
    found = F.col("findings").isNotNull()
    old = F.col("row").getField(text)
    new = joined.select("row", F.when(found, masked(old, F.col("findings"))).otherwise(old).alias("new"), found.alias("changed"))
    columns = [F.col("row").getField(name).alias(name) for name in docs.columns]
    columns[docs.columns.index(text)] = F.col("new").alias(text)
    if n_chars in docs.columns:
        kind = docs.schema[n_chars].dataType
        columns[docs.columns.index(n_chars)] = F.when(F.col("changed"), F.length("new").cast(kind)).otherwise(F.col("row").getField(n_chars)).alias(n_chars)
    return new.select(*columns)
