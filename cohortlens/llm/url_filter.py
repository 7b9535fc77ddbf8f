"""Judging URLs by short host rules and a logistic regression on character n-grams."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """After the first ``://`` up to the path, query or fragment, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """From the host's end up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _grams(text: Column, sizes=(3, 4, 5)) -> Column:
    """Character n-grams; texts shorter than n have none of that size."""
    starts = lambda n: F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.concat(*(F.transform(starts(n), lambda i, n=n: F.substring(text, i, F.lit(n))) for n in sizes))


def _features(urls: DataFrame) -> DataFrame:
    """Host and path n-grams are kept apart by a leading mark; ``^`` and ``$`` show where each begins and ends."""
    marked = lambda part, mark: F.transform(_grams(F.concat(F.lit("^"), part, F.lit("$"))), lambda g: F.concat(F.lit(mark), g))
    return urls.withColumn("_grams", F.concat(marked(host(F.col("url")), "h"), marked(path(F.col("url")), "p")))


def fit(labelled: DataFrame, features: int = 1 << 16, penalty: float = 0.01) -> PipelineModel:
    """Learn from a small table of ``url`` and ``blocked`` (0 or 1); rows without either are left out."""
    rows = _features(labelled.where("url is not null and blocked is not null")).select("_grams", F.col("blocked").cast("double").alias("_label"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_blocked",
                           probabilityCol="_probability", rawPredictionCol="_raw", regParam=penalty, maxIter=50),
    ]).fit(rows)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host, which stands for its subdomains too, and the start of a
    path (``example.org/ads/``)."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)).otherwise(fits)
    return fits


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decided (or null), ``verdict`` and the model's ``score``.

    ``rules`` maps each rule to ``allow`` or ``block``; it is a short list.
    Every row gets a verdict; one without a usable URL is judged by the model
    on an empty host and path."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_features(pages.select("page_id", "url")))
    parts = scored.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                          vector_to_array("_probability")[1].alias("score"))
    ruled = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
