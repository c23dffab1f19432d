"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times. The
whole part is certain; the fraction is rounded so that the source's total stays
on target: two documents with open fractions trade words until one of them
reaches 0 or 1. Each document keeps its expected number of copies. Groups of
bounded size are rounded in parallel, each leaving one open document; those are
rounded in turn, level by level, until one is left per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import broadcast_if_small, row_key, save, words
from skyfold.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
GROUP_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """How much each source gives to the mix: (source, source_size, target, documents).

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times the total size by them. No source gives more than ``most``
    times its size; what it leaves is divided among the others by weight.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    totals = sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size"), F.count("*").alias("documents"))
    totals = totals.withColumn("place", (F.row_number().over(by_name) - 1) % len(weights)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place").cast("int") + 1))
    totals = totals.withColumn("most", (F.lit(most) * F.col("source_size")).cast("double")).withColumn(
        "ratio", F.col("most") / F.col("weight"))
    # Sources reach their limit in the order of limit to weight. If all before one
    # are at their limits, the rest share what is left at this level per weight.
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    totals = totals.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    return totals.withColumn("level", level).select(
        "source", "source_size", "documents",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def round_group(mass: np.ndarray, open_part: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractions to 0 or 1, keeping the sum of ``mass * fraction``; all but one become whole.

    Returns the fractions and the place of the one still open (-1 if none is).
    """
    part, draws, held = open_part.astype(float).copy(), rng.random(len(mass)), -1
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, u, v = part[held], part[i], mass[held], mass[i]
        up, down = min((1 - a) * u, b * v), min(a * u, (1 - b) * v)
        move = up if draws[i] * (up + down) < down else -down
        a, b = a + move / u, b - move / v
        part[held] = a = round(a) if abs(a - round(a)) < 1e-9 else a
        part[i] = b = round(b) if abs(b - round(b)) < 1e-9 else b
        held = held if 0 < a < 1 else i if 0 < b < 1 else -1
    return part, held


def _round_level(seed: int, level: int, last: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["order", "size"], kind="stable")
        rng = np.random.default_rng([seed, level, int(pdf["order"].iloc[0]) & 0xFFFFFFFF, len(pdf)])
        part, held = round_group(np.maximum(pdf["size"].to_numpy(), 1), pdf["part"].to_numpy(), rng)
        if last and held >= 0:
            part[held] = float(rng.random() < part[held])
        return pdf.assign(part=part)

    return run


def mix_sources(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
                seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Decide how often each document appears in a mix of all sources.

    ``sizes`` has key (long), source and size (words, never null). Returns its
    rows with source_size, target and copies (0 to ``most``). Reruns agree, and
    rows of any size or null source take part. Documents without words follow
    their source's rate. An empty table gives an empty mix.
    """
    sizes = save(sizes.select("key", "source", "size"), "mix_sizes")
    targets = save(source_targets(sizes, weights, share, most), "mix_targets")
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    t = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(t, sizes["source"].eqNullSafe(t["_source"])).select(
        "key", "source", "size", "source_size", "target", "documents",
        F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("part"),
        F.xxhash64(F.lit(seed), "key").alias("order"))
    schema, done, level = rows.schema, [], 0
    while True:
        groups = F.greatest(F.lit(1), F.ceil(F.col("documents") / float(group_rows) ** (level + 1)))
        last = math.ceil(largest / float(group_rows) ** (level + 1)) <= 1
        rounded = save(rows.groupBy("source", F.pmod(F.xxhash64(F.lit(level), "order"), groups).alias("group"))
                       .applyInPandas(_round_level(seed, level, last), schema), "mix_rounded")
        done.append(rounded if last else rounded.where("part in (0, 1)"))
        if last:
            break
        rows, level = rounded.where("part not in (0, 1)"), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("key", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources` says.

    Rows equal in doc_id and text are one document: one of them stands for all, as often
    as they are taken together.
    """
    keyed = docs.withColumn("_key", row_key(docs))
    mix = mix_sources(keyed.select(F.col("_key").alias("key"), "source", F.size(words(F.col("text"))).alias("size")), **options)
    copies = save(mix.groupBy(F.col("key").alias("_key")).agg(
        F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0"), "mix_copies")
    taken = keyed.join(broadcast_if_small(copies), "_key")
    if not copies.where("_rows > 1").isEmpty():
        taken = taken.where("_rows = 1").unionByName(taken.where("_rows > 1").dropDuplicates(["_key"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents")
    mix = mix_sources(docs.select(F.col("doc_id").alias("key"), "source", F.size(words(F.col("text"))).alias("size")))
    return mix.select(F.col("key").alias("doc_id"), F.col("size").cast("long").alias("size"), "source", "source_size",
                      "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
