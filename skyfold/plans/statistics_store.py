"""A durable airport-statistics table that ticket batches are folded into.

The table is the sum of published units: the statistics it started from, and one
small unit per ticket batch or stream micro-batch, in counter form (origin,
dimension, key, n). Each unit is published once through a
:class:`~skyfold.plans.commits.CommitLog`. A restart publishes what is missing,
so no batch is lost, applied twice or applied in part, whatever the stops.

Days are published side by side, each with a marker that names the day before it.
A day is applied once its own marker and those of the days before it exist, so a
stop never leaves a day applied without an earlier one.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.operators.counters import explode_maps, pack_maps
from skyfold.operators.passengers import STAT_MAPS, airport_statistics_long, flight_origins, statistics_long
from skyfold.plans.commits import CommitLog

START = "start"
UNIT_SCHEMA = "origin string, dimension string, key string, n bigint"
SPAN_SCHEMA = "first_day date, dimension string, key string, origin string, counts array<bigint>"
SPAN_TYPES = pa.schema({"first_day": pa.date32(), "dimension": pa.string(), "key": pa.string(), "origin": pa.string(),
                        "counts": pa.list_(pa.int64())})
CALENDAR_TYPES = pa.schema({"span": pa.int32(), "day": pa.int32(), "first_day": pa.date32(), "as_of": pa.date32()})
DAYS_AT_ONCE = 16
FLIGHTS_AT_ONCE = 1024


class StatisticsStore:
    """Published counters per origin; the table is their sum."""

    def __init__(self, spark: SparkSession, root: str, start: DataFrame):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.log.write_unit(START, explode_maps(start, ["origin"], STAT_MAPS))

    def add(self, unit: str, counters: DataFrame) -> bool:
        """Publish the counters of ``unit``; False if that was done before."""
        return self.log.write_unit(unit, counters.select("origin", "dimension", "key", "n")) is not None

    def applied(self) -> dict[str, dict]:
        """Markers of the units that count, by unit name."""
        found = {}
        for unit, marker in sorted(self.log.committed().items()):
            if marker.get("after") is None or marker["after"] in found:
                found[unit] = marker
        return found

    def counters(self, applied: dict[str, dict]) -> tuple[DataFrame, DataFrame]:
        """The counters of whole units, and those of days: a count for each day from ``first_day`` on."""
        whole, folders = [], {}
        for marker in applied.values():
            if "day" in marker:
                folders.setdefault(marker["data"], []).append(date.fromisoformat(marker["day"]))
            else:
                whole.append(marker["data"])
        spans = self.spark.createDataFrame(SPAN_TYPES.empty_table())
        for folder, days in folders.items():
            counted = {}
            for day in days:
                counted.setdefault(_first_day(day), [0] * DAYS_AT_ONCE)[(day - _first_day(day)).days] = 1
            counted = F.broadcast(self.spark.createDataFrame(pa.table({"first_day": list(counted), "counted": list(counted.values())})))
            counts = F.array(*(F.get("counts", F.lit(i)) * F.get("counted", F.lit(i)) for i in range(DAYS_AT_ONCE)))
            rows = self.spark.read.schema(SPAN_SCHEMA).parquet(folder).join(counted, "first_day")
            spans = spans.unionByName(rows.withColumn("counts", counts).drop("counted"))
        return self.spark.read.schema(UNIT_SCHEMA).parquet(*whole), spans

    def table(self) -> DataFrame:
        """The statistics after all published units, one row per origin."""
        whole, spans = self.counters(self.applied())
        n = reduce(add, (F.get("counts", F.lit(i)) for i in range(DAYS_AT_ONCE)))
        days = spans.select("origin", "dimension", "key", n.alias("n")).where("n > 0")
        return pack_maps(whole.unionByName(days), ["origin"], STAT_MAPS)


def upsert_newest_batch(spark: SparkSession, store_root: str, stats: DataFrame, tickets: DataFrame,
                        legs: DataFrame, batch_date: date | None = None) -> DataFrame:
    """Fold one ticket batch (the newest by default) into the stored statistics.

    Returns one row per origin in the stored table or the batch, ``as_of`` set to
    the batch date, maps summed key by key (a missing side counts as empty).
    """
    store = StatisticsStore(spark, store_root, stats)
    if batch_date is None:
        batch_date = tickets.agg(F.max("batch_date")).first()[0]
    store.add(str(batch_date), airport_statistics_long(tickets.where(F.col("batch_date") == F.lit(batch_date)), legs))
    return store.table().select("origin", F.lit(batch_date).cast("date").alias("as_of"), *STAT_MAPS)


def fold_batches(spark: SparkSession, store_root: str, stats: DataFrame, tickets: DataFrame,
                 legs: DataFrame, max_batches: int | None = None) -> StatisticsStore:
    """Apply every ticket batch that is not applied yet, one day at a time, in date order.

    The counters of all pending days are computed in one pass into a new folder;
    each day is then published on its own. ``max_batches`` stops early, as a
    stopped job would; calling again goes on after the last published day.
    """
    store = StatisticsStore(spark, store_root, stats)
    applied = store.applied()
    dates = sorted(str(d) for (d,) in tickets.select("batch_date").distinct().collect() if d is not None)
    pending = [d for d in dates if d not in applied][:max_batches]
    if pending:
        folder = store.log.new_data_dir("days")
        rows = tickets.where(F.col("batch_date").cast("string").isin(pending))
        airport_statistics_by_span(rows, legs).write.parquet(folder)
        store.log.publish_all({day: {"data": folder, "day": day, "after": before} for before, day in zip([None, *pending], pending)})
    return store


def statistics_history(store: StatisticsStore) -> DataFrame:
    """The table as it stood after each applied day: as_of, origin and the four maps.

    Some days are put together at once from the totals before them and their own
    counts; a counter without a change among them keeps its total. Before the first
    applied day there is no state to return.
    """
    applied = store.applied()
    days = sorted(date.fromisoformat(marker["day"]) for marker in applied.values() if "day" in marker)
    firsts = sorted({_first_day(day) for day in days})
    places = [{"span": firsts.index(_first_day(day)), "day": (day - _first_day(day)).days, "first_day": _first_day(day), "as_of": day} for day in days]
    calendar = F.broadcast(store.spark.createDataFrame(pa.Table.from_pylist(places, CALENDAR_TYPES)))
    whole, spans = store.counters(applied)
    spans = spans.join(F.broadcast(calendar.select("first_day", "span").distinct()), "first_day")
    counts = [F.col(f"day_{i}") for i in range(DAYS_AT_ONCE)]
    changes = whole.select("origin", "dimension", "key", F.lit(0).alias("span"), "n", F.lit(None).cast("array<bigint>").alias("counts")).unionByName(
        spans.select("origin", "dimension", "key", "span", F.lit(0).cast("bigint").alias("n"), "counts"))
    changes = changes.groupBy("origin", "dimension", "key", "span").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *(
        F.coalesce(F.sum(F.get("counts", F.lit(i))), F.lit(0)).alias(f"day_{i}") for i in range(DAYS_AT_ONCE)))
    by_span = Window.partitionBy("origin", "dimension", "key").orderBy("span")
    lasting = changes.withColumns({
        "after": F.sum(reduce(add, counts, F.col("n"))).over(by_span),
        "next": F.lead("span", 1, len(firsts)).over(by_span)}).where("next > span")
    before = F.col("after") - reduce(add, counts)
    changing = F.array(*(reduce(add, counts[:i + 1], before) for i in range(DAYS_AT_ONCE)))
    each = lasting.select("origin", "dimension", "key", "after", changing.alias("changing"), F.col("span").alias("changed"),
                          F.explode(F.sequence("span", F.col("next") - 1)).alias("span"))
    totals = F.when(F.col("span") == F.col("changed"), F.col("changing")).otherwise(F.array_repeat("after", DAYS_AT_ONCE))
    tables = pack_maps(each.withColumn("n", totals), ["span", "origin"], STAT_MAPS, series="day")
    return tables.join(calendar, ["span", "day"]).select("as_of", "origin", *STAT_MAPS)


def _first_day(day: date) -> date:
    """The first of the days that are counted together with ``day``."""
    return day - timedelta(days=(day - date(1970, 1, 1)).days % DAYS_AT_ONCE)


def _attribute(counters: pa.Table, departures: pa.Table) -> pa.Table:
    """Sum the ``counters`` of some days over the flight numbers of each origin, as products of small matrices."""
    flight, n = counters["flight_num"].to_numpy(), counters["n"].to_numpy()
    kinds = np.zeros(len(counters), np.int64)
    for name in ("dimension", "key"):
        values = counters[name].combine_chunks().dictionary_encode(null_encoding="encode")
        kinds = kinds * max(len(values.dictionary), 1) + values.indices.to_numpy()
    _, example, kind = np.unique(kinds, return_index=True, return_inverse=True)
    rows, row = np.unique(kind * DAYS_AT_ONCE + counters["day"].to_numpy(), return_inverse=True)
    names = departures["origin"].combine_chunks().dictionary_encode(null_encoding="encode")
    column, lists = names.indices.to_numpy(), departures["flights"].combine_chunks()
    # No sum exceeds the number of tickets, and floats of 32 bits are exact up to 2^24.
    exact = np.float32 if n.sum() < 2**24 else np.float64
    sums = np.zeros((len(rows), len(names.dictionary)), exact)
    block, listed = flight // FLIGHTS_AT_ONCE, departures["block"].to_numpy()
    order, by_block = np.argsort(block, kind="stable"), np.argsort(listed, kind="stable")
    blocks, starts = np.unique(block[order], return_index=True)
    ends = np.searchsorted(listed, blocks, "right", by_block)
    for mine, start, end in zip(np.split(order, starts[1:]), np.searchsorted(listed, blocks, "left", by_block), ends):
        flights, place = np.unique(flight[mine] % FLIGHTS_AT_ONCE, return_inverse=True)
        tickets, departs = np.zeros((len(rows), len(flights)), exact), np.zeros((FLIGHTS_AT_ONCE, sums.shape[1]), exact)
        tickets[row[mine], place] = n[mine]
        theirs = lists.take(pa.array(by_block[start:end]))
        departs[theirs.flatten().to_numpy() % FLIGHTS_AT_ONCE, np.repeat(column[by_block[start:end]], theirs.value_lengths().to_numpy())] = 1
        sums += tickets @ departs[flights]
    at, origin = np.nonzero(sums)
    found, place = np.unique(rows[at] // DAYS_AT_ONCE * sums.shape[1] + origin, return_inverse=True)
    counts = np.zeros((len(found), DAYS_AT_ONCE), np.int64)
    counts[place, rows[at] % DAYS_AT_ONCE] = sums[at, origin]
    out = counters.select(["first_day", "dimension", "key"]).take(pa.array(example[found // max(sums.shape[1], 1)]))
    offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * DAYS_AT_ONCE)
    return out.append_column("origin", names.dictionary.take(pa.array(found % max(sums.shape[1], 1)))).append_column(
        "counts", pa.ListArray.from_arrays(offsets, pa.array(counts.ravel())))


def airport_statistics_by_span(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Statistics per origin, with the counts of some days in one row.

    A flight number departs from many airports, so a join would turn each counter into
    hundreds of rows. Some days' counters meet the flight numbers of all origins in one
    task instead, which adds them up in place.
    """
    day = F.pmod(F.unix_date("batch_date"), F.lit(DAYS_AT_ONCE))
    first_day = F.date_sub("batch_date", day).alias("first_day")
    counters = statistics_long(tickets.where("flight_num IS NOT NULL"), ["batch_date", "flight_num"]).select(
        first_day, day.alias("day"), "flight_num", "dimension", "key", "n")
    block = F.floor(F.col("flight_num") / FLIGHTS_AT_ONCE).alias("block")
    departures = flight_origins(legs).where("flight_num IS NOT NULL").groupBy("origin", block).agg(F.collect_list("flight_num").alias("flights"))
    spans = tickets.select(first_day).distinct()
    return counters.groupBy("first_day").cogroup(departures.crossJoin(spans).groupBy("first_day")).applyInArrow(_attribute, SPAN_SCHEMA)


def airport_statistics_long_by_batch(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Long-form airport statistics per (batch_date, origin)."""
    days = airport_statistics_by_span(tickets, legs).select("*", F.posexplode("counts").alias("day", "n")).where("n > 0")
    return days.select(F.date_add("first_day", F.col("day")).alias("batch_date"), "dimension", "key", "origin", "n")
