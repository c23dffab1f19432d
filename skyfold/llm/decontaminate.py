"""Find documents that contain passages of a benchmark, also with words replaced.

Spaced seeds look at some words of a short stretch and ignore the rest, so a
replaced word breaks only the seeds that look at it. Seeds of all benchmark items
and all documents are hashed and joined; around each hit the words are then
compared one by one.

Words are compared in lower case and without ASCII punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.common import save, words
from skyfold.sources.tables import read_table

# 1: the seed looks at this word. 0: any word may stand here.
MASKS = ("11010011", "10111001")
CONTEXT = 16
# Seeds that share one stored stretch of a text.
BLOCK = 256
MIN_EQUAL_PERCENT = 80
MIN_EQUAL_WORDS = 10
BROADCAST_SEEDS = 500_000


def _word_hashes(text: Column) -> Column:
    plain = F.regexp_replace(F.lower(text), r"[!-/:-@\[-`{-~]+", "")
    return F.transform(words(plain), lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, place: str) -> DataFrame:
    """A row for each position and mask, with the hash of the words the mask looks at.

    Texts are cut into blocks first, so that a row carries only the words near its
    seed as ``tokens``, however long the text is. ``place`` counts from their start.
    """
    length = len(MASKS[0])
    places = F.size("tokens") - length + 1
    blocks = df.withColumn("_from", F.explode(F.when(places > 0, F.sequence(F.lit(0), places - 1, F.lit(BLOCK)))))
    blocks = blocks.withColumn("_first", F.least("_from", F.lit(CONTEXT))).withColumn(
        "_last", F.col("_first") + F.least(F.lit(BLOCK), places - F.col("_from")) - 1)
    blocks = blocks.withColumn("tokens", F.slice("tokens", F.col("_from") - F.col("_first") + 1, F.col("_last") + length + CONTEXT))
    at = blocks.withColumn(place, F.explode(F.sequence("_first", "_last"))).drop("_from", "_first", "_last")
    seeds = [F.xxhash64(F.lit(m), *[F.get("tokens", F.col(place) + i) for i, c in enumerate(mask) if c == "1"])
             for m, mask in enumerate(MASKS)]
    return at.withColumn("seed", F.explode(F.array(*seeds)))


def _most_equal(same: Column, start: Column) -> Column:
    """Of the stretches around the seed at ``start`` that are equal enough, the one with most equal words, as (equal, long).

    ``same`` tells for each word whether it is equal. Null if no stretch is equal enough.
    """
    places = F.sequence(F.lit(0), F.size(same))
    counts = F.transform(places, lambda k: F.size(F.filter(F.slice(same, 1, k), lambda x: x)))

    def search(upto: Column) -> Column:
        def stretch(first: Column, end: Column) -> Column:
            equal, long = F.get(upto, end) - F.get(upto, first), end - first
            return F.when(100 * equal >= MIN_EQUAL_PERCENT * long, F.struct(equal.alias("equal"), (-long).alias("less")))

        ends = F.sequence(start + len(MASKS[0]), F.size(upto) - 1)
        return F.array_max(F.transform(F.sequence(F.lit(0), start), lambda first: F.array_max(
            F.transform(ends, lambda end: stretch(first, end)))))

    # An array of one element computes the counts once for all stretches.
    best = F.get(F.transform(F.array(counts), search), F.lit(0))
    return F.when(best.isNotNull(), F.struct(best["equal"].alias("equal"), (-best["less"]).alias("long")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain benchmark passages: key, item_id, equal_words, compared_words, hits.

    ``docs`` has key and text, ``benchmark`` item_id and text. A hit holds if some
    stretch around it, of up to 40 words, has at least 80 % equal words, and ten of
    them or all that the item has. So an excerpt of ten words is found wherever it
    stands in the item and the document. The row names the item with most equal
    words in such a stretch; ties go to the larger item_id. Items and documents shorter than a mask never match, nor do
    null texts. Documents without a leak have no row; rows that repeat a key
    share one.
    """
    length = len(MASKS[0])
    items = benchmark.where("text is not null").select("item_id", _word_hashes(F.col("text")).alias("tokens"))
    items = _seeds(items.withColumn("needed", F.least(F.lit(MIN_EQUAL_WORDS), F.size("tokens"))), "item_at")
    before = F.least("item_at", F.lit(CONTEXT))
    items = save(items.select("item_id", "needed", "seed", before.alias("item_at"), F.slice(
        "tokens", F.col("item_at") - before + 1, before + length + CONTEXT).alias("item")), "leak_seeds")
    if items.count() <= BROADCAST_SEEDS:
        items = F.broadcast(items)
    asked = _seeds(docs.select("key", _word_hashes(F.col("text")).alias("tokens")), "at")
    hits = asked.join(items, "seed")
    # The stretch of the item around the seed, as far as the document reaches.
    low = F.greatest(F.lit(0), F.col("item_at") - CONTEXT, F.col("item_at") - F.col("at"))
    high = F.least(F.size("item"), F.col("item_at") + length + CONTEXT, F.size("tokens") - F.col("at") + F.col("item_at"))
    same = F.zip_with(
        F.slice("item", low + 1, high - low), F.slice("tokens", low + F.col("at") - F.col("item_at") + 1, high - low),
        lambda a, b: a == b)
    hits = hits.select("key", "item_id", "needed", (F.col("item_at") - low).alias("start"), same.alias("same"))
    equal, long = F.size(F.filter("same", lambda x: x)), F.size("same")
    # Most hits have too few equal words or are equal enough as a whole; only the others need the search.
    found = F.when(equal < F.col("needed"), None).when(
        100 * equal >= MIN_EQUAL_PERCENT * long, F.struct(equal.alias("equal"), long.alias("long"))
    ).otherwise(_most_equal(F.col("same"), F.col("start")))
    hits = hits.select("key", "item_id", "needed", found.alias("found"))
    leaks = F.coalesce(F.col("found.equal") >= F.col("needed"), F.lit(False))
    # The test stands in the aggregates: as a filter it would move into the join and slow that for all seeds.
    best = F.max(F.when(leaks, F.struct("found.equal", "item_id", "found.long")))
    return hits.groupBy("key").agg(best.alias("best"), F.count_if(leaks).alias("hits")).where("best is not null").select(
        "key", "best.item_id", F.col("best.equal").alias("equal_words"), F.col("best.long").alias("compared_words"), "hits")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain passages of the benchmark."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("key"), "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).withColumnRenamed("key", "doc_id")
