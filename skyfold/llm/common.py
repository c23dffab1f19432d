"""Pieces shared by the text operators: words, word hashes and saved tables.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Null text has no words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.plans.commits import write_fresh
from skyfold.session import new_run_dir

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = 0x9E3779B97F4A7C15


def words(text: Column) -> Column:
    """The words of a text as an array, built from Spark functions only."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def row_key(df: DataFrame) -> Column:
    """A 64-bit key of a document row: rows equal in doc_id and text share it."""
    return F.xxhash64(df["doc_id"], df["text"])


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    This cuts the lineage, so a lost executor never repeats the work before it.
    """
    return write_fresh(df, new_run_dir(df.sparkSession, job))


def broadcast_if_small(saved: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a saved table of a few numbers per row for broadcast, unless it has more than ``rows`` rows.

    Joined with texts, it spares the shuffle of all texts; beyond the limit Spark joins by shuffle.
    """
    return F.broadcast(saved) if saved.count() <= rows else saved


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word, A-Z lower-cased, in text order."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words, by the position of its first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total += mix64(hashes[i:i + count] + np.uint64(_STEP * (i + 1) % 2**64))
    return mix64(total)
