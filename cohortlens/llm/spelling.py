"""Spelling variants: words one letter apart, found in sorted rotations.

Each word gets an end mark and is turned round to every position.  In the
turned word the letters after a position come first and those before it last,
so two words that differ only at that position share all but the last letter:
they stand side by side in the sorted rotations, and a missing letter stands
there as the rotation that ends one letter earlier.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"
LONG = 64                   # letters of a rotation that is kept as it is; longer ones are hashed
PRIME, BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835 % ((1 << 127) - 1)
WHOLE, FIRST, OTHER = 0, 1, 2   # rotation of a whole word; without the first letter, or a later one, of a row of equal letters


def words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters; only A to Z are made small."""
    run = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")
    small = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER))
    return docs.select("doc_id", run).select("doc_id", small.alias("word"))


def _short_rotations(numbered: DataFrame) -> DataFrame:
    """Rotations of up to ``LONG`` letters, without their last letter or whole."""
    size, at = F.char_length("word"), F.col("at")
    rest = lambda skip: F.concat(F.col("word").substr(at + 1 + skip, size), F.lit(END), F.col("word").substr(F.lit(1), at))
    places = numbered.where(size <= LONG).select("id", "n", "word", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    repeats = (at > 0) & (F.col("word").substr(at, F.lit(1)) == F.col("word").substr(at + 1, F.lit(1)))
    both = F.array(F.struct(F.lit(WHOLE).alias("kind"), F.when(size < LONG, rest(0)).alias("key")),
                   F.struct(F.when(repeats, OTHER).otherwise(FIRST).alias("kind"), F.when(at < size, rest(1)).alias("key")))
    return places.select("id", "n", F.explode(both).alias("r")).select("r.key", "id", "n", "r.kind").where("key is not null")


def _long_rotations(batches):
    """The same for longer ones, each hashed in a few steps from the hashes of the word's beginnings."""
    for batch in batches:
        for i, n, word in zip(*(batch.column(name).to_pylist() for name in ("id", "n", "word"))):
            heads, powers = [0], [1, BASE]
            for letter in word:
                heads.append((heads[-1] * BASE + ord(letter)) % PRIME)
                powers.append(powers[-1] * BASE % PRIME)
            size, rows = len(word), []
            for skip in (0, 1):
                if size - skip < LONG:
                    continue
                for at in range(size + 1 - skip):
                    tail = heads[size] - heads[at + skip] * powers[size - at - skip]
                    key = ((tail * BASE + ord(END)) * powers[at] + heads[at]) % PRIME
                    rows.append((f"{key:032x}", (OTHER if at and word[at - 1] == word[at] else FIRST) if skip else WHOLE))
            for a in range(0, len(rows), 10_000):
                keys, kinds = zip(*rows[a:a + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([i] * len(keys)), pa.array([n] * len(keys)), pa.array(kinds, pa.int32())],
                                                 ["key", "id", "n", "kind"])


def neighbours(numbered: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (negative count and id of the most frequent neighbour) of words with neighbours.

    ``numbered`` has distinct words as ``id`` (ascending with ``word``), ``word`` and ``n``.
    Rotations that agree belong to words with different letters in one place,
    so a group has no more members than the alphabet has letters."""
    long = numbered.where(F.char_length("word") >= LONG).select("id", "n", "word").mapInArrow(_long_rotations, "key string, id long, n long, kind int")
    member = F.struct((-F.col("n")).alias("less"), "id", "kind")
    groups = (_short_rotations(numbered).unionAll(long).groupBy("key").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1))
    of = lambda test: F.filter("all", lambda m: test(m["kind"]))
    groups = groups.select("all", of(lambda k: k == WHOLE).alias("whole"), of(lambda k: k == FIRST).alias("first"), of(lambda k: k != WHOLE).alias("cut"))
    # A word without a letter is near the whole word in only one of the places that leave the same letters.
    seen = groups.select(F.explode("all").alias("me"), "whole", "first", "cut")
    kind = F.col("me.kind")
    top = lambda name, i=0: F.get(F.col(name), F.lit(i))
    beside = F.when(top("cut")["id"] == F.col("me.id"), top("cut", 1)).otherwise(top("cut"))
    near = F.when(kind == WHOLE, F.size("first")).otherwise(F.size("cut") - 1 + F.when(kind == FIRST, F.size("whole")).otherwise(0))
    best = F.when(kind == WHOLE, top("first")).when(kind == OTHER, beside).otherwise(F.least(beside, top("whole")))
    return (seen.select(F.col("me.id").alias("id"), near.alias("near"), F.struct(best["less"].alias("less"), best["id"].alias("id")).alias("best"))
            .where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def variants(spark: SparkSession, found: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The usual spelling of every distinct ``word`` of at least ``shortest`` letters that occurs at least ``least`` times.

    ``found`` has one row for each occurrence; null words are left out.  Two
    words are near if one letter more, less or other makes them equal.
    ``form`` is the near word of largest count (the first in code-point order
    on a tie) if it occurs at least ``times`` (more than 1) times as often, else null.  Also
    returned: ``root`` (the end of the chain of forms, or the word itself),
    ``n``, ``n_near`` (number of near words) and ``form_n``."""
    counted = (found.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    path = new_folder(spark, "words")
    counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    path = new_folder(spark, "near-words")
    near = neighbours(numbered).join(numbered.select("id", "n"), "id")
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.id"))
    near.select("id", "n_near", form.alias("form_id"), F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")).write.parquet(path)
    near = spark.read.parquet(path)
    return _named(numbered, near, _roots(near, times))


def _roots(near: DataFrame, times: int) -> DataFrame:
    """``id`` and ``root_id`` of every word with a form; each step doubles the length of the chain followed."""
    links = near.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    # Counts grow ``times``-fold along a chain, which bounds its length.
    longest = math.log(near.agg(F.max("form_n")).first()[0] or 1, times) + 1
    for _ in range(math.ceil(math.log2(longest))):
        on = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        links = links.join(on, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"))
    return links


def _named(numbered: DataFrame, near: DataFrame, roots: DataFrame) -> DataFrame:
    name = lambda id_, word: numbered.select(F.col("id").alias(id_), F.col("word").alias(word))
    linked = (near.where("form_id is not null").join(roots, "id").join(name("form_id", "form"), "form_id").join(name("root_id", "root"), "root_id")
              .select("id", "form", "root"))
    return (numbered.join(near.select("id", "n_near", "form_n"), "id", "left").join(linked, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
