"""The route network: which airports matter, how fast they can be reached, and what they share.

Airport codes compare ignoring case and are given in capitals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.ghosts import with_departure_arrival
from skyfold.plans.commits import write_fresh
from skyfold.session import new_run_dir

DAMPING = 0.85


def pagerank(legs: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5, steps: int = 6) -> DataFrame:
    """Airports with their departures, arrivals and PageRank over routes weighted by legs.

    The legs are counted per route once; all further work is on routes and airports,
    whose number does not grow with the legs. ``steps`` updates run as one job, until no
    airport's rank can be further than ``tolerance`` of itself from the exact solution.
    Airports without departures pass their rank to all airports alike.
    """
    spark = legs.sparkSession
    routes = legs.groupBy(F.upper("origin").alias("u"), F.upper("dest").alias("v")).agg(F.count("*").alias("legs"))
    routes = write_fresh(routes, new_run_dir(spark, "routes"))
    ends = routes.select(F.inline(F.array(
        F.struct(F.col("u").alias("airport"), F.col("legs").alias("departures"), F.lit(0).cast("long").alias("arrivals")),
        F.struct(F.col("v").alias("airport"), F.lit(0).cast("long").alias("departures"), F.col("legs").alias("arrivals")))))
    airports = write_fresh(ends.groupBy("airport").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")),
                           new_run_dir(spark, "airports"))
    count = airports.count()
    if count == 0:
        return airports.withColumn("pagerank", F.lit(0.0))
    # Besides the routes, a row without share per airport: it keeps airports without arrivals and carries the rank before.
    shares = routes.select("u", "v", (F.col("legs") / F.sum("legs").over(Window.partitionBy("u"))).alias("share"), F.lit(False).alias("own")).unionAll(
        airports.select("airport", "airport", F.lit(0.0), F.lit(True)))
    shares = write_fresh(shares, new_run_dir(spark, "route_shares"))
    ranks = airports.select(F.col("airport").alias("u"), F.lit(1 / count).alias("rank"))
    while True:
        for _ in range(steps):
            # One row per airport: small enough for every task and for one window.
            passed = shares.join(F.broadcast(ranks.select("u", "rank")), "u").groupBy("v").agg(
                F.sum(F.col("share") * F.col("rank")).alias("got"), F.max(F.when(F.col("own"), F.col("rank"))).alias("before"))
            stranded = 1 - F.sum("got").over(Window.partitionBy())
            ranks = passed.select(F.col("v").alias("u"), ((1 - damping) / count + damping * (stranded / count + F.col("got"))).alias("rank"), "before")
        ranks = write_fresh(ranks, new_run_dir(spark, "pagerank"))
        moved, least = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.min("rank")).first()
        if moved * damping / (1 - damping) <= tolerance * least:
            return airports.join(F.broadcast(ranks.select(F.col("u").alias("airport"), F.col("rank").alias("pagerank"))), "airport")


def flight_number_summaries(legs: DataFrame, size: int = 14) -> DataFrame:
    """Per airport and month of departure, a sketch of the distinct flight numbers: (airport, year, month, numbers).

    A sketch holds up to ``2**size`` hashes. Sketches of any months and airports can be
    united and intersected, with a typical error of one part in ``2**(size / 2)`` of the united number.
    """
    return legs.groupBy(F.upper("origin").alias("airport"), F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        F.theta_sketch_agg("flight_num", size).alias("numbers"))


def shared_flight_numbers(summaries: DataFrame, size: int = 14) -> DataFrame:
    """For every two airports, about how many flight numbers depart from both and from at least one.

    ``summaries`` are rows of :func:`flight_number_summaries`; filter them to ask about some months only.
    """
    total = summaries.groupBy("airport").agg(F.theta_union_agg("numbers", size).alias("numbers"))
    a = total.select(F.col("airport").alias("airport_a"), F.col("numbers").alias("a"))
    b = total.select(F.col("airport").alias("airport_b"), F.col("numbers").alias("b"))
    # Every pair is asked for, and airports are few.
    pairs = a.join(F.broadcast(b), F.col("airport_a") < F.col("airport_b")).select(
        "airport_a", "airport_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", F.lit(size))).alias("total_estimate"))
    return pairs.select("airport_a", "airport_b", F.least("shared", "total_estimate").alias("shared_estimate"), "total_estimate")


NEVER = np.iinfo(np.int64).max
ARRIVALS = "flight_date date, origin string, dest string, arrival_ts timestamp_ntz, direct boolean"


class DaySearch:
    """The earliest arrival from every airport at every other, kept while a day's legs pass in order of departure."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.reached = self.direct = np.full((0, 0), NEVER)

    def _place(self, airport: str) -> int:
        at = self.places.setdefault(airport, len(self.places))
        if at == len(self.reached):
            more = max(16, at)
            self.reached, self.direct = (np.pad(m, (0, more), constant_values=NEVER) for m in (self.reached, self.direct))
            np.fill_diagonal(self.reached[at:, at:], -NEVER)
        return at

    def fly(self, origin: str, dest: str, leaves: int, arrives: int) -> None:
        """Take one more leg: all who are at its origin by then can be at its destination when it arrives."""
        a, b = self._place(origin), self._place(dest)
        column = self.reached[:, b]
        column[(self.reached[:, a] <= leaves) & (column > arrives)] = arrives
        self.direct[a, b] = min(self.direct[a, b], arrives)

    def found(self) -> tuple[list[str], list[str], np.ndarray, np.ndarray]:
        names, size = list(self.places), len(self.places)
        reached = self.reached[:size, :size]
        a, b = np.nonzero((reached < NEVER) & ~np.eye(size, dtype=bool))
        return [names[i] for i in a], [names[i] for i in b], reached[a, b], self.direct[a, b] == reached[a, b]


def _search_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    day, search = None, DaySearch()

    def result() -> pa.RecordBatch:
        origin, dest, arrival, direct = search.found()
        return pa.RecordBatch.from_pydict({"flight_date": pa.array([day] * len(origin), pa.date32()), "origin": pa.array(origin, pa.string()),
                                           "dest": pa.array(dest, pa.string()), "arrival_ts": pa.array(arrival, pa.timestamp("us")), "direct": pa.array(direct)})

    for batch in batches:
        columns = [batch.column(c) for c in ("departure_ts", "arrival_ts")]
        times = [c.cast(pa.int64()).to_pylist() for c in columns]
        for date, *leg in zip(*(batch.column(c).to_pylist() for c in ("flight_date", "origin", "dest")), *times):
            if date != day:
                if day:
                    yield result()
                day, search = date, DaySearch()
            search.fly(*leg)
    if day:
        yield result()


def earliest_arrivals(legs: DataFrame) -> DataFrame:
    """For each day, how early each airport can be reached from each other with that day's legs, changing where needed.

    Cancelled legs, legs that did not land where planned and legs without times take no
    part. ``direct`` tells if a single leg arrives that early. A day's legs stream through
    one task in order of departure; only the airports' arrival times stay in memory.
    """
    usable = with_departure_arrival(legs).where(
        "cancelled <> 'Cancel' and coalesce(arr_time, 0) <> -1 and crs_elapsed > 0 and departure_ts is not null and arrival_ts is not null")
    # Of legs that leave together for the same airport, only the first to arrive matters.
    best = usable.groupBy("flight_date", F.upper("origin").alias("origin"), F.upper("dest").alias("dest"), "departure_ts").agg(
        F.min("arrival_ts").alias("arrival_ts"))
    ordered = best.repartition("flight_date").sortWithinPartitions("flight_date", "departure_ts")
    return ordered.mapInArrow(_search_days, ARRIVALS)
