"""Secret scans over a ledger of text versions.

Every text is addressed by the SHA-256 of its content (a blob).  A ledger
keeps which blobs were scanned with which version of which rule, and what was
found; a scan reads only the pairs it lacks and joins the findings back to
every row that holds the blob.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_folder

LEDGER = "blob binary, rule string, version int, spans array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` (its last group, or all of it) must be at least ``least`` characters long.

    ``hint`` is a cheap test that every text with a finding passes; it runs
    where the text lies, so that only few texts are moved.  Raise ``version``
    when the rule changes, and all blobs are scanned with it anew."""
    name: str
    pattern: str
    least: int
    hint: str
    version: int = 1


RULES = (
    Rule("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6,
         "(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=]"),
    Rule("access", r"AKIA[A-Z0-9]+", 20, "AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]+", 24, "[0-9a-f]{24}"),
)


def find(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end, in characters, of the rule's matches, leftmost first and not overlapping."""
    return [m.span() for m in re.finditer(rule.pattern, text) if len(m[m.re.groups]) >= rule.least]


def _addressed(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    suspect = F.array_compact(F.array(*(F.when(text.rlike(r.hint), F.lit(r.name)) for r in rules)))
    return (docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("blob"), suspect.alias("suspect"), text.alias("text"))
            .withColumn("text", F.when(F.size("suspect") > 0, F.col("text"))))


def scan(spark: SparkSession, docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with all texts and return the findings of every row.

    ``ledger`` is a folder, made by the first scan and added to by later ones.
    Returns ``doc_id``, ``blob`` and ``spans``: structs of ``start``, ``end``
    and ``kind``, by start and then in the order of the rules.  A null text
    counts as empty; repeated rows are kept."""
    seen_path = new_folder(spark, "addressed")
    _addressed(docs, rules).write.parquet(seen_path)
    seen = spark.read.parquet(seen_path)
    present = spark.createDataFrame([], LEDGER)
    present.write.mode("append").parquet(ledger)
    wanted = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules))
    done = spark.read.schema(LEDGER).parquet(ledger).select("blob", "rule", "version")
    # first() keeps one copy a task, so a text with many copies is not gathered anywhere.
    blobs = seen.groupBy("blob").agg(F.first("suspect").alias("suspect"), F.first("text").alias("text"))
    new = (blobs.withColumn("_want", F.explode(wanted)).select("blob", "suspect", "text", "_want.*")
           .join(done, ["blob", "rule", "version"], "left_anti")
           .withColumn("text", F.when(F.array_contains("suspect", F.col("rule")), F.col("text"))))
    by_name = {r.name: r for r in rules}

    def run(batches):
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in find(text, by_name[rule])] if text else []
                     for text, rule in zip(batch["text"], batch["rule"])]
            yield pd.DataFrame({"blob": batch["blob"], "rule": batch["rule"], "version": batch["version"], "spans": spans})

    new.select("blob", "rule", "version", "text").mapInPandas(run, LEDGER).write.mode("append").parquet(ledger)
    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))))
    current = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version int")
    found = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0)
             .join(F.broadcast(current), ["rule", "version"])
             .dropDuplicates(["blob", "rule"])
             .select("blob", "rule", F.explode("spans").alias("span"))
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 "span.start", order[F.col("rule")].alias("rank"), "span.end", F.col("rule").alias("kind")))).alias("spans"))
             .select("blob", F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans")))
    none = F.array().cast("array<struct<start:long,end:long,kind:string>>")
    return seen.select("doc_id", "blob").join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by a mark."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    step = lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        s["end"].alias("at"),
        F.when(s["start"] < done["at"], done["out"]).otherwise(
            F.concat(done["out"], text.substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(mark))).alias("out")))
    rest = lambda done: F.concat(done["out"], text.substr((done["at"] + 1).cast("int"), F.length(text)))
    return F.aggregate(spans, start, step, rest)
