"""Exact Jaccard join of documents as sets of word n-grams, by set relations.

Comparing every pair that shares an n-gram is hopeless when passages repeat, so
the join skips work in two ways.

*Skipping index entries by position.* The hash-ordered n-grams of a set are cut
at fixed positions of the hash space into more blocks than the number of n-grams
in which two linked sets may differ. Two linked sets therefore agree on several
whole blocks. The index lists sets by the digest of a block; all entries of
lists whose block differs anywhere are skipped without being read. If two linked
sets must agree on k blocks, each set also leaves its k - 1 longest lists: one
list that both stay in is certain to remain. So a passage that many otherwise
different documents share brings them into no common list.

*Deriving answers from a similar set.* The set that occurs in most shared lists
leads each list. Members are compared with their leader only. The answers of two
members follow from their differences to the leader: the sets differ in exactly
those n-grams that occur in one of the two differences. Members linked with the
leader need no further comparison among themselves.

Equal sets are one class from the start, whatever their number.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import broadcast_if_small, gram_hashes, mix64, save, word_hashes
from skyfold.llm.components import connected_components
from skyfold.sources.tables import read_table

FAMILY_BLOCK = 4000
MIN_BLOCKS = 32
BATCH_ENTRIES = 200_000


def text_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; of all words together if there are fewer."""
    hashes = word_hashes(text)
    if len(hashes) == 0:
        return hashes
    return np.unique(gram_hashes(hashes, min(n, len(hashes))))


class BlockPlan:
    """How sets are cut into blocks for links of ``percent`` % Jaccard similarity or more.

    Sizes fall into classes. Sets of one class, and smaller sets that can link
    with one of its sets, use the same number of blocks: about one and a half
    times the largest possible number of differences, so that linked sets agree
    on a good part of them.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        self.blocks: list[int] = []

    def differences(self, size_a: int, size_b: int) -> int:
        """The largest number of n-grams in only one of two linked sets."""
        return (size_a + size_b) * (100 - self.percent) // (100 + self.percent)

    def _grow(self, size: int) -> None:
        while self.starts[-1] <= size:
            start = self.starts[-1]
            after = max(start + 1, start * 3 // 2)
            most = self.differences(after - 1, after - 1)
            self.blocks.append(max(MIN_BLOCKS, most * 3 // 2 + 2) if most else 0)
            self.starts.append(after)

    def classes(self, size: int) -> Iterator[tuple[int, int, int]]:
        """(class, number of blocks, differences of a linked set at most) for each class that lists a set of ``size``."""
        largest = size * 100 // self.percent
        self._grow(largest)
        for k in range(bisect_right(self.starts, size) - 1, bisect_right(self.starts, largest)):
            if self.blocks[k]:
                yield k, self.blocks[k], self.differences(size, min(largest, self.starts[k + 1] - 1))


def block_lists(grams: np.ndarray, plan: BlockPlan) -> Iterator[tuple[int, int, np.ndarray]]:
    """The index lists in which a set stands: (class, how many of the longest it may leave, digests of its blocks).

    Every difference spoils one block at most. A set with fewer filled blocks
    than differences could agree with others on empty blocks only, so it is
    listed under those too; with ``MIN_BLOCKS`` blocks or more that is rare.
    """
    mixed = mix64(grams + np.uint64(0x632BE59BD9B4E019))
    for k, blocks, differences in plan.classes(len(grams)):
        part = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        full = part[first]
        digest = np.add.reduceat(mixed, first)
        spare = len(full) - differences - 1
        if spare < 0:
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), full, assume_unique=True)
            full, digest = np.concatenate((full, empty)), np.concatenate((digest, np.zeros(len(empty), np.uint64)))
        yield k, max(0, spare), mix64(digest + mix64(full * np.uint64(1_000_003) + np.uint64(k + 1)))


def set_digest(grams: np.ndarray) -> int:
    """One signed 64-bit value for a set; equal sets share it."""
    return int(mix64(np.array([grams.sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _index_documents(n: int):
    def run(batches):
        for batch in batches:
            sets = [text_set(text, n) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array([set_digest(grams) if len(grams) else None for grams in sets], pa.int64())],
                names=["doc_id", "size", "class"])

    return run


def _list_sets(n: int, percent: int):
    """Index entries of all sets, each set once per task."""

    def entries(found):
        counts = [len(blocks) for *_, blocks in found]
        columns = [np.repeat(np.array(column, dtype), counts) for column, dtype in
                   zip(list(zip(*found))[:3], (np.int64, np.int32, np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (*columns, np.concatenate([blocks for *_, blocks in found]).view(np.int64))],
            names=["class", "sizes", "spare", "block"])

    def run(batches):
        plan, seen = BlockPlan(percent), set()
        for batch in batches:
            found, count = [], 0
            for text in batch.column("text"):
                grams = text_set(text.as_py(), n)
                digest = set_digest(grams)
                if len(grams) == 0 or digest in seen:
                    continue
                seen.add(digest)
                for k, spare, blocks in block_lists(grams, plan):
                    found.append((digest, k, spare, blocks))
                    count += len(blocks)
                if count > BATCH_ENTRIES:
                    yield entries(found)
                    found, count = [], 0
            if found:
                yield entries(found)

    return run


def _text_classes(n: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            classes = [set_digest(text_set(text, n)) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(classes, pa.int64()), texts], names=["class", "text"])

    return run


def linked(size_a, size_b, differences, percent: int):
    """Whether two sets link, given their sizes and the number of n-grams in only one of them."""
    common = (size_a + size_b - differences) // 2
    return 100 * common >= percent * (size_a + size_b - common)


def _differences(n: int, percent: int):
    """Compare each text with its leader's. Texts travel instead of sets: they take half the space."""

    def run(batches):
        lead, grams = None, np.empty(0, np.uint64)
        for batch in batches:
            near, diffs, sizes = [], [], []
            rows = zip(batch.column("lead").to_pylist(), batch.column("lead_text").to_pylist(), batch.column("text").to_pylist())
            for which, lead_text, text in rows:
                if which != lead:
                    lead, grams = which, text_set(lead_text, n)
                own = text_set(text, n)
                diff = np.setxor1d(grams, own, assume_unique=True)
                near.append(bool(linked(len(grams), len(own), len(diff), percent)))
                diffs.append(diff.tobytes())
                sizes.append(len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lead"), batch.column("class"), pa.array(sizes, pa.int64()), pa.array(near, pa.bool_()),
                 pa.array(diffs, pa.binary())], names=["lead", "class", "size", "near", "diff"])

    return run


def _derive_links(percent: int):
    """Links among one leader's members, from their differences to the leader.

    Returns only links that join two so far separate parts, so the result never
    has more rows than the group has members.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        members = pdf.drop_duplicates("class").reset_index(drop=True)
        size, near = members["size"].to_numpy(), members["near"].to_numpy()
        diffs = [np.frombuffer(d, np.uint64) for d in members["diff"]]
        length = np.array([len(d) for d in diffs])
        grams, index = np.unique(np.concatenate(diffs), return_inverse=True)
        owner = np.repeat(np.arange(len(diffs)), length)
        order = np.argsort(index, kind="stable")
        owners, ends = owner[order], np.cumsum(np.bincount(index, minlength=len(grams)))
        starts, at = np.concatenate(([0], ends[:-1])), np.concatenate(([0], np.cumsum(length)))
        part, found = np.where(near, -1, np.arange(len(diffs))), []
        for y in np.flatnonzero(~near):
            own = index[at[y]:at[y + 1]]
            common = np.zeros(len(diffs), np.int64)
            if len(own):
                common = np.bincount(np.concatenate([owners[starts[g]:ends[g]] for g in own]), minlength=len(diffs))
            match = linked(size[y], size, length[y] + length - 2 * common, percent) & (part != part[y])
            for z in np.flatnonzero(match):
                if part[z] != part[y]:
                    part[part == part[z]] = part[y]
                    found.append((members["class"][y], members["class"][z]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def similar_sets(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets reach ``percent`` % Jaccard similarity, by links.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles (set size) and component_id, the smallest
    doc_id that can be reached by links. Null, empty and blank texts have an
    empty set and link with nothing. Rows with a null doc_id take part in links
    but never name a component that has another id. An empty table gives no rows.
    """
    indexed = save(docs.select("doc_id", "text").mapInArrow(
        _index_documents(n), "doc_id long, size long, class long"), "similar_sets_index")
    lists = docs.select("text").mapInArrow(_list_sets(n, percent), "class long, sizes int, spare int, block long")
    by_block = Window.partitionBy("block")
    longest = Window.partitionBy("class", "sizes").orderBy(F.desc("length"), "block")
    shared = save(
        lists.withColumns({"low": F.min("class").over(by_block), "high": F.max("class").over(by_block),
                           "length": F.count("*").over(by_block)})
        .where("low < high").select("class", "sizes", "spare", "block", "length").distinct()
        .withColumn("place", F.row_number().over(longest)).where("place > spare")
        .select("block", "class"), "similar_sets_lists")
    weight = shared.groupBy("class").agg(F.count("*").alias("weight"))
    leads = shared.join(weight, "class").groupBy("block").agg(F.max(F.struct("weight", "class"))["class"].alias("lead"))
    pairs = save(shared.join(leads, "block").where("class != lead").select("lead", "class").distinct(),
                 "similar_sets_pairs")

    first = indexed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    involved = save(pairs.select(F.explode(F.array("lead", "class")).alias("class")).distinct().join(first, "class")
                    .select("doc_id").distinct(), "similar_sets_involved")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(involved), "doc_id")
    nameless = docs.where("doc_id is null").select("doc_id", "text").mapInArrow(_text_classes(n), "class long, text string").join(
        first.where("doc_id is null").select("class"), "class", "left_semi").dropDuplicates(["class"])
    texts = save(texts.mapInArrow(_text_classes(n), "class long, text string").unionByName(nameless), "similar_sets_texts")
    compared = save(
        pairs.join(texts, "class").join(texts.select(F.col("class").alias("lead"), F.col("text").alias("lead_text")), "lead")
        .mapInArrow(_differences(n, percent), "lead long, class long, size long, near boolean, diff binary"),
        "similar_sets_compared")

    open_leads = compared.groupBy("lead").agg(F.count("*").alias("members"), F.bool_and("near").alias("done")).where(
        "members > 1 and not done").select("lead", F.ceil(F.col("members") / FAMILY_BLOCK).cast("int").alias("parts"))
    members = compared.join(open_leads, "lead").withColumn("part", F.pmod(F.xxhash64("class"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts").cast("bigint") - 1)))
    derived = members.groupBy(
        "lead", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    ).applyInPandas(_derive_links(percent), "a long, b long")
    links = compared.where("near").select(F.col("lead").alias("a"), F.col("class").alias("b")).unionByName(derived)

    roots = connected_components(links)
    labelled = indexed.select("doc_id", "size", "class").join(
        roots.select(F.col("node").alias("class"), "root"), "class", "left"
    ).withColumn("root", F.coalesce("root", "class"))
    named = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(named, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_sets(read_table(spark, folder, "documents"), n=3, percent=90)
