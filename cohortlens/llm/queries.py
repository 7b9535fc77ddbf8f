"""Jobs ``(spark, base) -> DataFrame`` that apply the text operators to whole tables.

``base`` is the folder that holds ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_folder
from ..sources.tables import read_table
from . import decontaminate, exact_index, language_id, near_dup, neighbours, packing, repeats, secrets, sharding, token_store
from .tokens import read_tokenizer

END_OF_TEXT = 2
SHARDS = [f"shard-{i:04d}" for i in range(512)]


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    The fifth whose ``doc_id`` hashes to 0 is held out, to measure accuracy."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def store_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to compressed shards and report each document as read back."""
    path = token_store.write(read_table(spark, base, "documents"), new_folder(spark, "token-ids"), read_tokenizer(), END_OF_TEXT)
    return token_store.documents(spark, path)


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = secrets.scan(spark, read_table(spark, base, "documents"), new_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def place_on_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(read_table(spark, base, "documents").select("doc_id"), SHARDS)


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """The token batch of every piece of every document."""
    return packing.pack(spark, read_table(spark, base, "documents"), read_tokenizer())


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dup.classes(spark, read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark question, as it stands or with other numbers, names and units."""
    return decontaminate.find(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses when passages of 50 bytes that an earlier one holds are removed."""
    cut = repeats.remove(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def equal_texts(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of those that are equal but for the kind and number of spaces."""
    docs = read_table(spark, base, "documents")
    return exact_index.look_up(docs, exact_index.build(spark, docs, new_folder(spark, "text-index")))
