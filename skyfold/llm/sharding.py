"""Cut a corpus into shards that all have its mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A row's
fractional rank says how far along its source it stands; in the order of
fractional ranks every stretch has the mixture of the whole, so equal cuts do too.

Ranks come from counts of small hash ranges plus a row number within each
range, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import save
from skyfold.sources.tables import read_table

RANGE_ROWS = 50_000


def _placed(rows: DataFrame, group: list[str], cell: str, order: list[str], place: str) -> DataFrame:
    """Number rows from 0 within ``group`` by ``cell`` and then ``order``; adds ``place`` and ``_total``."""
    counts = rows.groupBy(*group, cell).agg(F.count("*").alias("_n"))
    within = Window.partitionBy(*group)
    earlier = within.orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
                                 "_total": F.sum("_n").over(within)}).drop("_n")
    counts = save(counts.withColumnsRenamed({c: f"_of_{c}" for c in [*group, cell]}), "shard_counts")
    same = rows[cell] == counts[f"_of_{cell}"]
    for c in group:
        same = same & rows[c].eqNullSafe(counts[f"_of_{c}"])
    number = F.row_number().over(Window.partitionBy(*group, cell).orderBy(*order)) - 1
    return rows.withColumn(place, number).join(counts, same).withColumn(
        place, F.col(place) + F.col("_before")).drop("_before", *[f"_of_{c}" for c in [*group, cell]])


def interleave_shards(rows: DataFrame, shards: int, seed: int = 0, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Give each row a shard (0 to ``shards`` - 1) and a slot in it, gapless from 0.

    ``rows`` has key (long) and source; other columns stay, so pass light ones.
    Shard sizes differ by one row at most. Null sources form a source of their
    own. Rows that repeat a key are dealt like any others.
    """
    rows = save(rows, "shard_rows")
    total = rows.count()
    cells = max(1, -(-total // range_rows))
    hashed = rows.withColumn("_hash", F.xxhash64(F.lit(seed), "key"))
    # The hash as a number from 0 to 1, cut into equal ranges.
    along = (F.col("_hash") / F.lit(2.0**64) + 0.5) * cells
    hashed = hashed.withColumn("_cell", F.least(F.floor(along), F.lit(cells - 1)))
    ranked = _placed(hashed, ["source"], "_cell", ["_hash", "key"], "_rank")
    ranked = save(ranked.withColumn("_along", (F.col("_rank") + 0.5) / F.col("_total")).withColumn(
        "_cell", F.floor(F.col("_along") * cells)).drop("_rank", "_total"), "shard_ranks")
    dealt = _placed(ranked, [], "_cell", ["_along", F.col("source").asc_nulls_last(), "_hash", "key"], "_place")
    shard = F.expr(f"(_place * {shards}) div {max(total, 1)}")
    return dealt.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("_place") - F.expr(f"(shard * {total} + {shards - 1}) div {shards}")).select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts that each have the mixture of all documents."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    light = docs.select(F.col("doc_id").alias("key"), "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave_shards(light, 8).select(
        F.col("key").alias("doc_id"), "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
