"""Find passages that several documents share, with a sparse suffix array.

Of all suffixes of the texts (each starts at a word and runs on to the end) only
those at minimisers are kept: in every run of ``min_words`` words, the place where
the 32 words with the smallest hash start. This place depends on the run's content
alone, so equal runs keep the same suffix. Few of these 32-word starts stand in
several documents, and only suffixes with one of them can match.

Suffixes with the same start are sorted twice, by the words that follow it and by
the words before it. The next suffix of another document in each order agrees with
it furthest to the right or to the left; both are extended in both directions. No
suffix needs more words than a run can reach, as longer passages hold more suffixes.

A third document may agree less far on each side and still share a whole run where
the neighbours do not. Suffixes for which that is possible have their runs compared
by hash, and so have those whose start is so common that one task should not sort them.

Words count as equal if 32 bits of their hashes are, 32-word starts and runs by 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import broadcast_if_small, mix64, save, word_hashes
from skyfold.sources.tables import read_table

LEAD = 32
TEXTS_AT_ONCE = 256
# Suffixes with the same start that one task sorts.
SORTED_AT_ONCE = 100_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _double(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs of twice ``width`` words from those of ``width`` words."""
    if len(hashes) <= width:
        return hashes[:0]
    return mix64(hashes[:-width] * _FACTOR + hashes[width:])


def kept_suffixes(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the minimisers of all runs of ``min_words`` words, and the hashes of the 32 words there."""
    leads = mix64(hashes)
    for width in (1, 2, 4, 8, 16):
        leads = _double(leads, width)
    choices = min_words - LEAD + 1
    if len(leads) < choices:
        return np.empty(0, np.int64), leads[:0]
    runs = np.lib.stride_tricks.sliding_window_view(leads, choices)
    places = np.unique(runs.argmin(axis=1) + np.arange(len(runs)))
    return places, leads[places]


def _minimiser_rows(min_words: int):
    def run(batches):
        for batch in batches:
            found = [np.unique(kept_suffixes(word_hashes(text), min_words)[1]) for text in batch.column("text").to_pylist()]
            ids = np.repeat(np.arange(len(found)), [len(f) for f in found])
            leads = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(ids)), pa.array(leads)], names=["doc_id", "lead"])

    return run


def _suffix_rows(min_words: int):
    """Suffixes with one of a document's ``leads``: place, start, and the words before (nearest first) and after the start.

    Words are 32-bit hashes, 0 beyond the ends of the text.
    """
    reach = min_words - LEAD

    def run(batches):
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            places, starts, around = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty((0, 2 * reach), np.uint32)]
            for text, leads in zip(batch.column("text").to_pylist(), batch.column("leads")):
                hashes = word_hashes(text)
                at, own = kept_suffixes(hashes, min_words)
                common = np.isin(own.view(np.int64), leads.values.to_numpy())
                at, own = at[common], own[common]
                short = np.pad((hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), reach)
                near = at[:, None] + np.arange(reach)
                places.append(at)
                starts.append(own)
                around.append(np.hstack([short[near[:, ::-1]], short[near + reach + LEAD]]))
            ids = np.repeat(np.arange(len(batch)), [len(p) for p in places[1:]])
            bounds = np.arange(len(ids) + 1, dtype=np.int32) * (8 * reach)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids)), pa.array(np.concatenate(places).astype(np.int32)),
                 pa.array(np.concatenate(starts).view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(around))])],
                names=["doc_id", "at", "lead", "around"])

    return run


def _columns(table: pa.Table | pa.RecordBatch, reach: int) -> tuple[np.ndarray, ...]:
    """doc_id, at, lead, and the words before and after the start as arrays of ``reach`` columns."""
    around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint32).reshape(-1, 2 * reach)
    return *(table.column(c).to_numpy() for c in ("doc_id", "at", "lead")), around[:, :reach], around[:, reach:]


def _run_hashes(lead: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs that start 0, 1, ... words before each suffix, and whether the text holds the whole run."""
    def upto(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros((len(words), words.shape[1] + 1), np.uint64)
        for k in range(words.shape[1]):
            sums[:, k + 1] = mix64(sums[:, k] * _FACTOR + words[:, k])
        return sums, np.hstack([np.ones((len(words), 1), bool), words != 0])

    (left, has_left), (right, has_right) = upto(before), upto(after)
    whole = mix64(mix64(lead.view(np.uint64)[:, None] + left) * _FACTOR + right[:, ::-1])
    return whole, has_left & has_right[:, ::-1]


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of words up to the first that differs, row by row."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


def _neighbours(order: np.ndarray, doc: np.ndarray, lead: np.ndarray):
    """Pairs (suffixes, the next one of another document), upwards and downwards in a sorted order."""
    first = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(lead[order]) != 0))
    block, starts = np.cumsum(first) - 1, np.flatnonzero(first)
    for near in (starts[block] - 1, np.append(starts[1:], len(order))[block]):
        inside = np.flatnonzero((near >= 0) & (near < len(order)))
        mine, other = order[inside], order[near[inside]]
        same = lead[mine] == lead[other]
        yield mine[same], other[same]


def match_suffixes(doc, at, lead, before, after) -> tuple[np.ndarray, ...]:
    """Match all suffixes of some starts: doc_id, first word, last start of a shared run, and a document that shares one.

    Runs around one suffix overlap, so the first and the last shared one bound the passage.
    """
    reach = before.shape[1]
    earliest, latest, partner = np.full(len(doc), -1), np.full(len(doc), reach + 1), doc.copy()
    left, right = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    starts = lead.astype(">i8").view(np.uint32).reshape(-1, 2)
    for words in ((starts, after, before), (starts, before, after)):
        keys = np.ascontiguousarray(np.hstack(words))
        order = np.argsort(keys.view(f"S{keys.shape[1] * 4}").ravel(), kind="stable")
        for mine, other in _neighbours(order, doc, lead):
            far_left, far_right = _agreeing(before[mine], before[other]), _agreeing(after[mine], after[other])
            left[mine], right[mine] = np.maximum(left[mine], far_left), np.maximum(right[mine], far_right)
            long = far_left + far_right >= reach
            mine, other, far_left, far_right = mine[long], other[long], far_left[long], far_right[long]
            earliest[mine], latest[mine] = np.maximum(earliest[mine], far_left), np.minimum(latest[mine], reach - far_right)
            partner[mine] = doc[other]
    unsure = (left + right >= reach) & ((earliest < left) | (latest > reach - right))
    if unsure.any():
        rows = np.flatnonzero(np.isin(lead, lead[unsure]))
        runs, whole = _run_hashes(lead[rows], before[rows], after[rows])
        row, back = np.nonzero(whole)
        run, row = runs[row, back], rows[row]
        order = np.lexsort((doc[row], run))
        run, row, back = run[order], row[order], back[order]
        first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        sizes = np.diff(np.append(first, len(run)))
        low, high = np.repeat(doc[row[first]], sizes), np.repeat(doc[row[first + sizes - 1]], sizes)
        shared = low < high
        row, back, low, high = row[shared], back[shared], low[shared], high[shared]
        np.maximum.at(earliest, row, back)
        np.minimum.at(latest, row, back)
        partner[row] = np.where(low != doc[row], low, high)
    found = earliest >= 0
    return doc[found], (at - earliest)[found], (at - latest)[found], partner[found]


def _match_rows(min_words: int):
    """Match the suffixes of a partition that is sorted by start, all of a start together."""
    def whole_starts(batches):
        held = []
        for batch in (b for b in batches if len(b)):
            leads = batch.column("lead").to_numpy()
            if held and held[-1].column("lead")[-1].as_py() != leads[0]:
                yield pa.Table.from_batches(held)
                held = []
            cut = int(np.searchsorted(leads, leads[-1]))
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        for table in whole_starts(batches):
            doc, first, last, other = match_suffixes(*_columns(table, min_words - LEAD))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(first.astype(np.int64)), pa.array((last + min_words).astype(np.int64)), pa.array(other)],
                names=["doc_id", "first_word", "end_word", "other"])

    return run


def _run_rows(min_words: int):
    def run(batches):
        for batch in batches:
            doc, at, *words = _columns(batch, min_words - LEAD)
            runs, whole = _run_hashes(*words)
            row, back = np.nonzero(whole)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array((at[row] - back).astype(np.int64)), pa.array(runs[row, back].view(np.int64))],
                names=["doc_id", "first_word", "run"])

    return run


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that stand in several documents, with the smallest and largest doc_id."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")


def _matches_by_run(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Shared runs around suffixes with very common starts, found by grouping run hashes."""
    runs = save(suffixes.mapInArrow(_run_rows(min_words), "doc_id long, first_word long, run long"), "repeat_runs")
    return runs.join(broadcast_if_small(save(_in_several(runs, "run"), "repeat_shared_runs")), "run").select(
        "doc_id", "first_word", (F.col("first_word") + min_words).alias("end_word"),
        F.when(F.col("low") != F.col("doc_id"), F.col("low")).otherwise(F.col("high")).alias("other"))


def repeated_passages(docs: DataFrame, min_words: int = 50, sorted_at_once: int = SORTED_AT_ONCE) -> DataFrame:
    """Passages of ``min_words`` words (33 at least) or more that also stand in another document.

    ``docs`` needs doc_id and text; A-Z compares in lower case. Returns one row
    per passage: doc_id, first_word, end_word (exclusive, counted from 0),
    n_words and other_doc_id, a document that shares part of it. Overlapping and
    touching matches of a document are joined. Null, empty and short texts, null
    ids and passages repeated in one document only give no rows, nor does an empty
    table. Rows that repeat a doc_id count as one document. Other columns are ignored.

    Suffixes with the same start are sorted in one task, up to ``sorted_at_once`` of them.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    minimisers = save(texts.mapInArrow(_minimiser_rows(min_words), "doc_id long, lead long"), "repeat_minimisers")
    shared = save(_in_several(minimisers, "lead").select("lead"), "repeat_leads")
    involved = save(minimisers.join(broadcast_if_small(shared), "lead").groupBy("doc_id").agg(
        F.collect_set("lead").alias("leads")), "repeat_involved")
    texts = texts.join(broadcast_if_small(involved.select("doc_id")), "doc_id").join(involved, "doc_id")
    suffixes = save(texts.mapInArrow(_suffix_rows(min_words), "doc_id long, at int, lead long, around binary"), "repeat_suffixes")
    common = save(suffixes.groupBy("lead").count().where(F.col("count") > sorted_at_once).select("lead"), "repeat_common_leads")
    small = broadcast_if_small(common)
    found = suffixes.join(small, "lead", "left_anti").select("doc_id", "at", "lead", "around").repartition("lead").sortWithinPartitions(
        "lead", "doc_id", "at").mapInArrow(_match_rows(min_words), "doc_id long, first_word long, end_word long, other long")
    found = found.unionByName(_matches_by_run(suffixes.join(small, "lead", "left_semi").select("doc_id", "at", "lead", "around"), min_words))
    before = Window.partitionBy("doc_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, 0)
    joined = found.withColumn("new", F.coalesce((F.col("first_word") > F.max("end_word").over(before)).cast("int"), F.lit(1))).withColumn(
        "passage", F.sum("new").over(upto))
    return joined.groupBy("doc_id", "passage").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.min("other").alias("other_doc_id")
    ).select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "other_doc_id")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(read_table(spark, folder, "documents"))
