"""Training data from a crawl, stage by stage.

Each stage takes ``(spark, docs, base)`` and returns the documents it keeps;
``base`` holds the other tables.  The last stage returns the packing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, language_id, near_dup, packing, secrets
from cohortlens.llm.tokens import read_tokenizer
from cohortlens.session import new_folder
from cohortlens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document whole in ``row``, so that its columns meet no others, with a ``key`` of id and text.

    Ids may repeat or be missing."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without any language, and fill in the language where it is missing."""
    keyed = _keyed(docs.where("text is not null"))
    found = language_id.predict(keyed.select(F.col("key").alias("doc_id"), "row.text"), language_id.fit(docs)).dropDuplicates(["doc_id"])
    named = keyed.join(found.withColumnRenamed("doc_id", "key"), "key").where(F.col("lang_pred") != language_id.UNKNOWN)
    return named.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_dup.keep_one(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    keyed = _keyed(docs)
    leaks = decontaminate.find(keyed.select(F.col("key").alias("doc_id"), "row.text"), read_table(spark, base, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep all documents, with every secret replaced by a mark."""
    found = secrets.scan(spark, docs, new_folder(spark, "secret-ledger")).where(F.size("spans") > 0)
    by_text = found.select("blob", "spans").dropDuplicates(["blob"])
    marked = _keyed(docs).withColumn("blob", F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256))).join(by_text, "blob", "left")
    text = F.when(F.col("spans").isNotNull(), secrets.redact(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return marked.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token batch of every piece of every document."""
    return packing.pack(spark, docs, read_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again by the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"pipeline-{name}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
