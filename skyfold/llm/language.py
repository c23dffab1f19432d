"""Identify the language of a text by its words, backing off to character n-grams.

A known word counts by its log frequency in each language. An unseen word counts
by the longest character n-grams of it that the training words contain.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skyfold.llm.common import row_key
from skyfold.sources.tables import read_table

TRAINING_ROWS = 30_000
MAX_WORDS = 100_000
MAX_GRAMS = 100_000
LEAST_ENTRIES = 500
LONGEST_GRAM = 5
REMEMBERED = 300_000
PART = 100_000
WORD = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """The words of a text, which have letters only: other signs in them, such as ½, part them."""
    found = WORD.findall(text)
    if all(map(str.isalpha, found)):
        return found
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def unseen(self, word: str) -> np.ndarray:
        """Scores of a word that training never saw: those of its longest known n-grams."""
        padded = f"<{word}>"
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i:i + n])) is not None]
            if known:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.languages))


def _log_frequencies(rows: list, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    names: dict[str, int] = {}
    place = {lang: i for i, lang in enumerate(languages)}
    for r in rows:
        names.setdefault(r["item"], len(names))
    counts = np.zeros((len(names), len(languages)))
    for r in rows:
        counts[names[r["item"]], place[r["lang"]]] = r["n"]
    counts += 0.5
    return names, np.log(counts / counts.sum(axis=0, keepdims=True))


def fit_language_model(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the text and lang of ``docs``; rows without either are left out.

    Of more than ``training_rows`` documents about that many are used, chosen by a
    hash of doc_id and text. The most frequent words and n-grams of each language are
    kept; the limits are shared evenly among the languages, so a rare one stays. Of
    equally frequent ones those first in the alphabet are kept.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    total = labelled.count()
    if total > training_rows:
        labelled = labelled.where(F.pmod(row_key(labelled), F.lit(1_000_000)) < int(1_000_000 * training_rows / total))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)
    counts = labelled.select("lang", F.explode(words).alias("item")).groupBy("lang", "item").agg(F.count("*").alias("n")).persist()
    padded = F.concat(F.lit("<"), F.col("item"), F.lit(">"))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(padded))),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substring(padded, i, n))))
    gram_counts = counts.select("lang", "n", F.explode(grams).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())

    def most_frequent(items: DataFrame, limit: int) -> list:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "item"))
        each = max(LEAST_ENTRIES, limit // max(len(languages), 1))
        return items.where("n > 1").withColumn("place", place).where(F.col("place") <= each).collect()

    word_rows, gram_rows = most_frequent(counts, MAX_WORDS), most_frequent(gram_counts, MAX_GRAMS)
    counts.unpersist()
    return LanguageModel(languages, *_log_frequencies(word_rows, languages), *_log_frequencies(gram_rows, languages))


def _predict(shared):
    def run(batches):
        model = LanguageModel(*shared.value)
        scores = np.empty((len(model.words) + REMEMBERED, len(model.languages)))
        scores[:len(model.words)] = model.word_scores
        places = dict(model.words)

        def place(word: str) -> int:
            if (at := places.get(word)) is None:
                at = places[word] = len(places)
                scores[at] = model.unseen(word)
            return at

        for batch in batches:
            langs, sure = [], []
            for text in batch.column("text").to_pylist():
                total = None
                found = letter_runs(text.lower()) if text and model.languages else []
                for start in range(0, len(found), size := min(PART, REMEMBERED)):
                    # Forget unseen words only between parts: within one, their scores are still in use.
                    if len(places) + size > len(scores):
                        places = dict(model.words)
                    part = scores[[place(w) for w in found[start:start + size]]].sum(axis=0)
                    total = part if total is None else total + part
                if total is None:
                    langs.append("und")
                    sure.append(0.0)
                    continue
                best = int(total.argmax())
                langs.append(model.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            names = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(langs, pa.string()), pa.array(sure, pa.float64())],
                                             names=[*names, "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by lang_pred and score, its probability under the model.

    Other columns stay. Null texts and texts without a letter get ``und`` and 0, and so
    do all texts if the model knows no language. Of equally likely languages the first in
    the alphabet is chosen.
    """
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    parts = (model.languages, model.words, model.word_scores, model.grams, model.gram_scores)
    return docs.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(parts)), schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents by a model learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), fit_language_model(docs.where("not held_out")))
