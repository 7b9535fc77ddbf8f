"""Language of whole texts: known words first, shorter and shorter n-grams for the rest.

Each word known from labelled texts scores its log frequency in every
language.  An unseen word is cut from the left into the longest known
character n-grams, which score in its place.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5          # characters of the longest n-gram
PIECE = 40           # longer words, as in languages written without spaces, are learned in pieces of this length
UNKNOWN = "und"      # no letters, so no language
_CACHE = 500_000     # words a task keeps the scores of


@dataclass
class Model:
    """Log frequencies by language of frequent words and n-grams."""
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _word_counts(batches):
    for batch in batches:
        counts = {}
        for lang, text in zip(batch["lang"], batch["text"]):
            words = WORD.findall(text.lower())
            counts.setdefault(lang, Counter()).update(w[i:i + PIECE] for w in words for i in range(0, len(w), PIECE))
        rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
        yield pd.DataFrame(rows, columns=["lang", "word", "n"])


def _frequencies(counts: DataFrame, key: str, most: int, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log frequencies of the keys most frequent in each language, one array over the languages each."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= max(most // max(len(languages), 1), 1)).select(key).distinct()
    by_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    known = counts.join(top, key, "left_semi").groupBy(key).agg(*by_lang).toPandas() if languages else pd.DataFrame({key: []})
    table = known[[f"n{i}" for i in range(len(languages))]].to_numpy(dtype=float) + 0.5
    return dict(zip(known[key], np.log(table / table.sum(axis=0))))


def _sample(labelled: DataFrame, texts: int) -> DataFrame:
    """Up to about ``texts`` different texts of each language, chosen by their hash; all of them in rarer languages."""
    usable = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    shares = usable.groupBy("lang").agg((F.lit(texts) / F.approx_count_distinct("h", 0.02)).alias("share"))
    # One row for each language.
    chosen = usable.join(F.broadcast(shares), "lang").where(F.pmod("h", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    return chosen.select("lang", "text").distinct()


def fit(labelled: DataFrame, texts: int = 10_000, words: int = 100_000, grams: int = 100_000) -> Model:
    """Learn from ``text`` and ``lang`` of about ``texts`` different texts of each language.

    Rows without text or label are left out.  The model holds at most ``words``
    words and ``grams`` n-grams, shared out evenly among the languages, so it
    stays small at any input size and rare languages keep theirs."""
    counts = (_sample(labelled, texts).mapInPandas(_word_counts, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n"))).persist()
    languages = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]
    pieces = lambda n: F.transform(F.sequence(F.lit(1), F.length("word") - (n - 1)), lambda i: F.substring("word", i, F.lit(n)))
    by_gram = None
    for n in range(1, LONGEST + 1):
        part = counts.where(F.length("word") >= n).select("lang", F.explode(pieces(n)).alias("gram"), "n")
        by_gram = part if by_gram is None else by_gram.unionAll(part)
    by_gram = by_gram.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model = Model(languages, _frequencies(counts, "word", words, languages), _frequencies(by_gram, "gram", grams, languages))
    counts.unpersist()
    return model


class _Scores(dict):
    """Row of the score table for each word; row 0 is for words without letters."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.table = np.zeros((_CACHE + 1, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = 0
        if any(c.isalpha() for c in word):
            row = len(self) + 1
            self.table[row] = self.model.words[word] if word in self.model.words else self._by_grams(word)
        if row <= _CACHE:
            self[word] = row
        return row

    def _by_grams(self, word: str) -> np.ndarray:
        score, i = np.zeros(len(self.model.languages)), 0
        while i < len(word):
            for n in range(min(LONGEST, len(word) - i), 0, -1):
                found = self.model.grams.get(word[i:i + n])
                if found is not None:
                    score += found
                    break
            i += n
        return score

    def total(self, words: list[str]) -> tuple[np.ndarray, int]:
        """Sum of the scores, and the number of words with letters."""
        total, letters = np.zeros(self.table.shape[1]), 0
        for a in range(0, len(words), _CACHE // 4):
            part = words[a:a + _CACHE // 4]
            if len(self) + len(part) > _CACHE:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.table[rows].sum(axis=0)
            letters += int(np.count_nonzero(rows))
        return total, letters


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, repeated rows included.

    ``lang_pred`` is ``und`` with score 0 for null texts and texts without
    letters, else the likeliest language (the first by name on a tie).
    ``score`` is its probability, with the evidence of n words damped to that
    of the square root of n, as neighbouring words are not independent."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scores = _Scores(shared.value)
        names = shared.value.languages
        for batch in batches:
            rows = []
            for text in batch["text"]:
                total, letters = scores.total(WORD.findall(text.lower())) if text else (None, 0)
                if not letters or not names:
                    rows.append((UNKNOWN, 0.0))
                    continue
                chance = np.exp((total - total.max()) / letters ** 0.5)
                best = int(chance.argmax())
                rows.append((names[best], float(chance[best] / chance.sum())))
            found = pd.DataFrame(rows, columns=["lang_pred", "score"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, lang_pred string, score double")
