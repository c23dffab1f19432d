"""Find toxic documents with a chain of linear classifiers.

The categories are predicted one after the other. Each logistic regression sees
the terms that tell its category best, and the probabilities of the categories
before it. In training these come from models that had not seen the document, so
a later model learns how far an earlier one can be trusted on new text.

Terms are words, and the first letters of longer words: insults come in many
forms and compounds that share a beginning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyfold.llm.common import row_key, save
from skyfold.sources.tables import read_table

CATEGORIES = ("poor", "toxic")
TRAINING_ROWS = 10_000
TERMS = 300
MIN_DOCUMENTS = 5
FOLDS = 3
THRESHOLD = 0.5
STEMS = (4, 5, 6, 7)
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Link:
    """One model of the chain: its terms, their weights, those of earlier categories and the constant."""

    terms: dict[str, int]
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


def _terms(text: Column) -> Column:
    """The distinct terms of a text: words, and ``^`` with the first letters of longer words."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1))
    stems = [F.transform(F.filter(found, lambda w: F.length(w) > k), lambda w: F.concat(F.lit("^"), F.substring(w, 1, k))) for k in STEMS]
    return F.array_distinct(F.concat(found, *stems))


def _features(texts: Sequence[str | None], terms: dict[str, int]) -> np.ndarray:
    """For each text and term, the log of one plus the number of distinct words that have it."""
    places: dict[str, list[int]] = {}
    out = np.zeros((len(texts), len(terms)))
    for row, text in zip(out, texts):
        for word in set(LETTERS.findall((text or "").lower())):
            if (at := places.get(word)) is None:
                if len(places) > 500_000:
                    places.clear()
                names = [word, *("^" + word[:k] for k in STEMS if len(word) > k)]
                at = places[word] = [terms[name] for name in names if name in terms]
            for i in at:
                row[i] += 1
    return np.log1p(out)


def fit_logistic(x: np.ndarray, y: np.ndarray, turns: int = 500, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression, by gradient steps scaled per feature.

    Without rows the answer is always no.
    """
    if not len(x):
        return np.zeros(x.shape[1]), -30.0
    x = np.column_stack((x, np.ones(len(x), x.dtype)))
    weights, seen = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8)
    for _ in range(turns):
        error = _sigmoid(x @ weights.astype(x.dtype)) - y
        slope = x.T @ error.astype(x.dtype) / len(x) + penalty * np.append(weights[:-1], 0.0)
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights[:-1], float(weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling_terms(rows: DataFrame, label: str) -> dict[str, int]:
    """The terms whose presence depends most on the label, by the likelihood ratio."""
    total, positive = rows.agg(F.count("*"), F.sum(label)).first()
    counts = rows.select(label, F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum(label).alias("yes")).where(F.col("n") >= MIN_DOCUMENTS)
    part = lambda k, n, p: F.when(k > 0, k * F.log(k / (n * p))).otherwise(0.0)
    ratio = F.lit(0.0)
    for k, n in ((F.col("yes"), positive or 0), (F.col("n") - F.col("yes"), (total or 0) - (positive or 0))):
        share = F.col("n") / F.lit(max(total or 0, 1))
        ratio = ratio + part(k, F.lit(n), share) + part(n - k, F.lit(n), 1 - share)
    best = counts.orderBy(F.desc(F.round(ratio, 6)), "term").limit(TERMS).collect()
    return {r["term"]: i for i, r in enumerate(best)}


def fit_chain(labelled: DataFrame, categories: Sequence[str] = CATEGORIES, training_rows: int = TRAINING_ROWS) -> list[Link]:
    """Fit one model per category, in order.

    ``labelled`` has doc_id, text and a 0/1 column ``is_<category>`` for each
    category; rows with a null text or category are left out. Of more than
    ``training_rows`` rows about that many are used, chosen by a hash of doc_id and
    text, so that copies of a text are chosen one by one; only the features of these
    come to the driver. Copies of a text share a fold, so no model has seen a text
    whose probabilities it gives to the next. Without rows the chain finds nothing toxic.
    """
    labels = [f"is_{c}" for c in categories]
    rows = labelled.dropna(subset=["text", *labels]).select("doc_id", "text", *labels)
    total = rows.count()
    if total > training_rows:
        rows = rows.where(F.pmod(row_key(rows), F.lit(1_000_000)) < int(1_000_000 * training_rows / total))
    rows = save(rows.drop("doc_id").withColumn("terms", _terms(F.col("text"))), "toxicity_training")
    terms = [_telling_terms(rows, label) for label in labels]

    def features(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            columns = [pa.array([x.tobytes() for x in _features(texts, t).astype(np.float32)], pa.binary()) for t in terms]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("fold"), *[batch.column(c).cast(pa.float64()) for c in labels]], names=names)

    names = [*[f"x_{c}" for c in categories], "fold", *labels]
    schema = ", ".join([f"x_{c} binary" for c in categories] + ["fold long"] + [f"{c} double" for c in labels])
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold")
    table = rows.orderBy(F.xxhash64("text"), "text").select("text", fold, *labels).mapInArrow(features, schema).toArrow()
    fold, before, chain = table["fold"].to_numpy(), np.empty((len(table), 0), np.float32), []
    for category, own in zip(categories, terms):
        x = np.frombuffer(b"".join(table[f"x_{category}"].to_pylist()), np.float32).reshape(len(table), len(own))
        x, y = np.column_stack((x, before)), table[f"is_{category}"].to_numpy()
        weights, constant = fit_logistic(x, y)
        chain.append(Link(own, weights[:len(own)], weights[len(own):], constant))
        unseen = np.zeros(len(table), np.float32)
        for k in range(FOLDS):
            w, c = fit_logistic(x[fold != k], y[fold != k])
            unseen[fold == k] = _sigmoid(x[fold == k] @ w + c)
        before = np.column_stack((before, unseen))
    return chain


def _score(shared):
    def run(batches):
        chain = [Link(*link) for link in shared.value]
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = np.empty((len(texts), 0))
            for link in chain:
                total = _features(texts, link.terms) @ link.weights + scores @ link.earlier + link.constant
                scores = np.column_stack((scores, _sigmoid(total)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(s, pa.float64()) for s in scores.T]],
                                             schema=pa.schema([*batch.schema, *[pa.field(f"p{i}", pa.float64()) for i in range(len(chain))]]))

    return run


def score_toxicity(docs: DataFrame, chain: Sequence[Link], categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Add the probability of each category to ``docs``.

    Null and empty texts count as texts without words. Columns of ``docs`` that
    are named like a category are replaced.
    """
    docs = docs.drop(*categories)
    schema = StructType([*docs.schema.fields, *[StructField(f"p{i}", DoubleType()) for i in range(len(categories))]])
    shared = docs.sparkSession.sparkContext.broadcast([(k.terms, k.weights, k.earlier, k.constant) for k in chain])
    return docs.mapInArrow(_score(shared), schema).withColumnsRenamed({f"p{i}": c for i, c in enumerate(categories)})


def label_table(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled documents to train on: doc_id, text, is_poor and is_toxic.

    Of more than ``rows`` about that many are chosen, by a hash of doc_id and text. The
    choice joins ids and hashes only; texts are fetched for the chosen rows alone.
    Repeated labels count once.
    """
    texts = docs.where("text is not null").select("doc_id", "text", row_key(docs).alias("_key"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("is_poor"), F.col("toxic").alias("is_toxic")).dropna().distinct()
    light = save(texts.select("doc_id", "_key").join(labels, "doc_id"), "toxicity_labelled")
    if (total := light.count()) > rows:
        light = light.where(F.pmod("_key", F.lit(1_000_000)) < int(1_000_000 * rows / total))
    # About ``rows`` ids, or fewer where copies of a row share one: small enough to send to all tasks.
    return texts.join(F.broadcast(light.distinct()), ["doc_id", "_key"]).drop("_key")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents judged toxic, with the probability of each category."""
    docs = read_table(spark, folder, "documents")
    chain = fit_chain(label_table(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs.select("doc_id", "text"), chain).where(F.col("toxic") >= THRESHOLD).drop("text")
