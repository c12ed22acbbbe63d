"""Secret scanning with an incremental ledger of scanned contents.

Texts are content-addressed by SHA-256, so a content that appears under many
documents, paths or historical versions is scanned once.  The ledger keeps a
row for every (content, rule, rule version) scanned, with the spans found;
a run scans only pairs that the ledger lacks and joins the findings back to
every document.  All matching is done by Spark's own string functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import save, text_digest, text_or_empty
from tillflow.session import new_run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern, and the length its ``group`` must reach for a match to count.

    Raise ``version`` whenever the pattern changes: contents are then scanned
    again for this rule alone.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


# Assigned credentials, cloud access keys and long hexadecimal strings.  The
# last two state their length in the pattern: a run of one character class is
# always matched whole, so shorter runs cannot hide a longer match.
RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
]

LEDGER = ("digest binary, kind string, version int, "
          "spans array<struct<start: bigint, end: bigint>>")


def _matches(rule: Rule) -> Column:
    """The rule's matches in text order: characters skipped before each, length, whether it counts.

    Splitting at a pattern leaves the gaps between exactly those matches that
    extracting it returns.
    """
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all("text", pattern, F.lit(0))
    held = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else hits
    gaps = F.split("text", rule.pattern, -1)
    found = F.transform(
        F.arrays_zip(hits.alias("hit"), held.alias("held"),
                     F.slice(gaps, F.lit(1), F.size(hits)).alias("gap")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["hit"]).alias("size"),
                           (F.length(m["held"]) >= rule.least).alias("counts")))
    return F.when(F.col("text").rlike(rule.pattern), found)


def scan(contents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Ledger rows for ``contents`` (digest, text, todo: kinds to scan)."""
    tasks = F.filter(F.array(*[F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
        F.when(F.array_contains("todo", r.kind), _matches(r)).alias("matches"))
        for r in rules]), lambda t: F.array_contains("todo", t["kind"]))
    each = (contents.select("digest", F.explode(tasks).alias("task"))
            .select("digest", "task.kind", "task.version", F.posexplode_outer("task.matches")))
    upto = Window.partitionBy("digest", "kind").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, 0)
    ends = each.withColumn("end", F.sum(F.col("col.gap") + F.col("col.size")).over(upto))
    span = F.struct((F.col("end") - F.col("col.size")).alias("start"), F.col("end"))
    return ends.groupBy("digest", "kind", "version").agg(
        F.array_sort(F.collect_list(F.when(F.col("col.counts"), span))).alias("spans"))


def _ranked(rank: int, kind: str) -> Column:
    """A kind's spans as structs that sort by start and then by rule order."""
    return F.transform(F.col(kind), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, ledger_path: str | None = None,
                 rules: list[Rule] | None = None) -> DataFrame:
    """Findings per document: doc_id, one count per kind (``n_<kind>``), and ``spans``.

    ``spans`` lists every match as kind:start:end, by start and then rule
    order, comma-joined; positions count code points, ends are exclusive.
    A null text counts as empty and has none.  Rows that repeat a doc_id are
    reported each.  Pass the same ``ledger_path`` to later runs to scan only
    new contents and changed rules.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rules = RULES if rules is None else rules
    path = ledger_path or new_run_dir(spark, "secret-ledger")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                        for r in rules])
    versions = save(docs.select("doc_id", text_digest().alias("digest")), "content-ids")
    # One document stands for each content; a null id needs a value to join on.
    known_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id")
    pairs = (versions.select(known_id, "digest").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", "digest", F.explode(current).alias("rule"))
             .select("doc_id", "digest", "rule.kind", "rule.version"))
    ledger = spark.read.schema(LEDGER).parquet(path)
    unseen = (pairs.join(ledger, ["digest", "kind", "version"], "left_anti")
              .groupBy("doc_id", "digest").agg(F.collect_set("kind").alias("todo")))
    texts = docs.select(known_id, text_digest().alias("digest"), text_or_empty().alias("text"))
    contents = (texts.join(unseen, ["doc_id", "digest"])
                .dropDuplicates(["doc_id", "digest"]))
    scan(contents, rules).write.mode("append").parquet(path)

    def spans_of(kind: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("spans"))), F.array())

    known = spark.read.schema(LEDGER).parquet(path).join(
        F.broadcast(spark.range(1).select(F.explode(current).alias("r")).select("r.*")),
        ["kind", "version"], "left_semi")
    ordered = F.array_sort(F.concat(*[_ranked(i, r.kind) for i, r in enumerate(rules)]))
    # Saved, so that the join back may split a content shared by many documents over tasks.
    findings = save(known.groupBy("digest").agg(*[spans_of(r.kind).alias(r.kind) for r in rules])
                    .select("digest", *[F.size(r.kind).cast("bigint").alias(f"n_{r.kind}")
                                        for r in rules], _joined(ordered).alias("spans")),
                    "secret-findings")
    return versions.join(findings, "digest").drop("digest")
