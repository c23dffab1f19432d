"""Mergeable counter maps: per group, a map from a value to its number of rows.

Counting always happens before collecting: rows are first reduced to one row
per (group, value) with a partial (map-side) count, so the only rows a group
collects are its distinct values. A hot group therefore costs no more than a
cold one once the partial aggregation has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAP_TYPE = "map<string,bigint>"


def _entries(value: Column, n: Column) -> Column:
    return F.struct(value.cast("string").alias("key"), n.cast("bigint").alias("value"))


def pack_map(entries: Column) -> Column:
    """A ``map<string,bigint>`` from an array of (key, value) structs, key-sorted."""
    return F.map_from_entries(F.array_sort(entries)).cast(MAP_TYPE)


def count_map(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Per group of ``keys``, a map from each non-NULL ``value`` to its row count.

    Groups whose values are all NULL get an empty map, never NULL.
    """
    out = out or f"{value}_counts"
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(F.col(value).isNotNull(), _entries(F.col(value), F.col("_n")))
    return counted.groupBy(*keys).agg(pack_map(F.collect_list(entry)).alias(out))


def _tagged(dimension: str):
    """A one-argument lambda for ``transform`` tagging map entries with ``dimension``."""
    return lambda e: F.struct(F.lit(dimension).alias("dimension"), e["key"].alias("key"),
                              e["value"].alias("n"))


def explode_maps(df: DataFrame, keys: Sequence[str], map_cols: Sequence[str]) -> DataFrame:
    """Long form ``(*keys, dimension, key, n)`` of several counter maps.

    A row whose maps are all empty yields one row with NULL ``dimension`` so that
    its group is not lost.
    """
    parts = [F.transform(F.map_entries(F.coalesce(F.col(c), F.create_map().cast(MAP_TYPE))), _tagged(c))
             for c in map_cols]
    placeholder = F.array(F.struct(F.lit(None).cast("string").alias("dimension"),
                                   F.lit(None).cast("string").alias("key"),
                                   F.lit(None).cast("bigint").alias("n")))
    return df.select(*keys, F.inline(F.concat(*parts, placeholder)))


def pack_maps(long: DataFrame, keys: Sequence[str], map_cols: Sequence[str], series: str | None = None) -> DataFrame:
    """Inverse of :func:`explode_maps` after summing: one row per group with one
    map per dimension (empty when the dimension has no entries).

    With ``series``, ``n`` is an array of growing totals, in one row per counter. Each of
    its places gives a row, numbered from 0 in the column ``series``, from the first place
    on where the group has a count (a NULL ``dimension`` stands for the whole series).
    """
    if series:
        return _pack_series(long, keys, map_cols, series)
    summed = (
        long.groupBy(*keys, "dimension", "key").agg(F.sum("n").alias("n"))
    )
    aggs = []
    for c in map_cols:
        entry = F.when((F.col("dimension") == c) & F.col("key").isNotNull() & (F.col("n") > 0),
                       _entries(F.col("key"), F.col("n")))
        aggs.append(pack_map(F.collect_list(entry)).alias(c))
    return summed.groupBy(*keys).agg(*aggs)


def _pack_series(long: DataFrame, keys: Sequence[str], map_cols: Sequence[str], series: str) -> DataFrame:
    entries = [F.array_sort(F.collect_list(F.when((F.col("dimension") == c) & F.col("key").isNotNull(), F.struct("key", "n")))).alias(c)
               for c in map_cols]
    first = F.when(F.col("dimension").isNull(), 0).otherwise(F.size(F.filter("n", lambda n: n <= 0)))
    groups = long.groupBy(*keys).agg(F.min(first).alias("_first"), F.max(F.size("n")).alias("_size"), *entries).where("_first < _size")

    def maps(place: Column) -> Column:
        at = [F.transform(c, lambda e: _entries(e["key"], F.get(e["n"], place))) for c in map_cols]
        return F.struct(place.alias(series), *(
            F.map_from_entries(F.filter(a, lambda e: e["value"] > 0)).cast(MAP_TYPE).alias(c) for a, c in zip(at, map_cols)))

    return groups.select(*keys, F.inline(F.transform(F.sequence("_first", F.col("_size") - 1), maps)))


def merge_count_maps(df: DataFrame, keys: Sequence[str], map_cols: Sequence[str]) -> DataFrame:
    """Per group, the key-wise sum of the counter maps of all its rows."""
    return pack_maps(explode_maps(df, keys, map_cols), keys, map_cols)
