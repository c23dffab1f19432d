"""From raw documents to training shards.

Toxic documents go first, then all but one of each group of near copies, then
documents that contain benchmark passages. The rest is mixed to target weights
per source and dealt into shards.

Every stage takes (session, documents, table folder) and returns documents with
the same columns; the last one adds shard and slot. Rows may repeat, ids may be
null: rows equal in doc_id and text are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.common import broadcast_if_small, row_key, save
from skyfold.llm.decontaminate import find_leaks
from skyfold.llm.mixing import mix_documents
from skyfold.llm.sharding import interleave_shards
from skyfold.llm.similar_sets import similar_sets
from skyfold.llm.toxicity import THRESHOLD, fit_chain, label_table, score_toxicity
from skyfold.sources.tables import read_table

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic."""
    chain = fit_chain(label_table(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs, chain, ("_poor", "_toxic")).where(F.col("_toxic") < THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by 80 % common five-word shingles."""
    keyed = docs.withColumn("_key", row_key(docs))
    groups = similar_sets(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = save(groups.where("component_id != doc_id").select(F.col("doc_id").alias("_key")).distinct(), "near_copies")
    return keyed.join(broadcast_if_small(copies), "_key", "left_anti").dropDuplicates(["_key"]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain benchmark passages."""
    keyed = docs.withColumn("_key", row_key(docs))
    leaks = find_leaks(keyed.select(F.col("_key").alias("key"), "text"), read_table(spark, folder, "benchmark"))
    return keyed.join(broadcast_if_small(save(leaks.select(F.col("key").alias("_key")), "leaks")), "_key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal all documents into shards with the mixture of the whole.

    The new columns are shard and slot, or new_shard and new_slot where documents have such columns.
    """
    shard, slot = ("new_shard", "new_slot") if {"shard", "slot"} & set(docs.columns) else ("shard", "slot")
    keyed = docs.withColumn("_key", row_key(docs))
    places = interleave_shards(keyed.select(F.col("_key").alias("key"), "source"), SHARDS).select(
        F.col("key").alias("_key"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    return keyed.dropDuplicates(["_key"]).join(places, "_key").select(*docs.columns, F.col("_shard").alias(shard), F.col("_slot").alias(slot))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is saved."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
