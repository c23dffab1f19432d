"""Airport and route analytics over flight legs.

All operators count every row they are given (cancelled, ghost and
re-reported legs included) and compare airport and carrier codes as written.
Aggregations are decomposable, so Spark runs a partial aggregate before the
shuffle and a hot origin costs one pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.counters import count_map

DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def average_distance(legs: DataFrame, dtype: str = "double") -> DataFrame:
    """``(origin, avg_distance, legs)`` over legs with a known distance."""
    return (
        legs.where(F.col("distance").isNotNull())
        .groupBy("origin")
        .agg(F.avg("distance").cast(dtype).alias("avg_distance"), F.count(F.lit(1)).alias("legs"))
    )


def cancellation_counts(legs: DataFrame) -> DataFrame:
    """Legs per (carrier, cancelled, cancellation_code); a NULL code is its own group."""
    return legs.groupBy("carrier", "cancelled", "cancellation_code").agg(F.count(F.lit(1)).alias("legs"))


def delay_cause_counts(legs: DataFrame) -> DataFrame:
    """Legs per (origin, cause, status) over the five delay-cause flags.

    Legs without a delays record are skipped. Legs are first counted per origin
    and status combination, so the unpivot works on pre-aggregated rows.
    """
    combos = (
        legs.where(F.col("delays").isNotNull())
        .groupBy("origin", *[F.col("delays")[c].alias(c) for c in DELAY_CAUSES])
        .agg(F.count(F.lit(1)).alias("n"))
    )
    unpivoted = combos.select(
        "origin", "n",
        F.inline(F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("status")) for c in DELAY_CAUSES])),
    )
    return unpivoted.groupBy("origin", "cause", "status").agg(F.sum("n").alias("legs"))


def route_delays(legs: DataFrame) -> DataFrame:
    """Per route: legs, mean departure and arrival delay, largest arrival delay."""
    return legs.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("dep_delay").cast("double").alias("avg_dep_delay"),
        F.avg("arr_delay").cast("double").alias("avg_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
    )


def route_distance_conflicts(legs: DataFrame) -> DataFrame:
    """Routes whose known distance takes two or more values."""
    per_value = (
        legs.where(F.col("distance").isNotNull())
        .groupBy("origin", "dest", "distance").agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_value.groupBy("origin", "dest")
        .agg(F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance"),
             F.count(F.lit(1)).alias("distinct_distances"))
        .where(F.col("distinct_distances") >= 2)
    )


def route_counts(legs: DataFrame) -> DataFrame:
    return legs.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("legs"))


def busiest_routes(legs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` routes with most legs; ties by origin then dest. Columns rank, origin, dest, legs.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k
    (TakeOrderedAndProject), so no global sort of all routes happens.
    """
    order = [F.col("legs").desc(), F.col("origin").asc(), F.col("dest").asc()]
    top = route_counts(legs).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "origin", "dest", "legs")


def top_arrival_delays(legs: DataFrame, k: int = 3) -> DataFrame:
    """Per origin, the ``k`` legs with the longest arrival delay (ties by leg_id).

    The rank filter lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each map task sends at most ``k`` rows per origin and a hot
    origin does not funnel all its legs into one task.
    """
    w = Window.partitionBy("origin").orderBy(F.col("arr_delay").desc(), F.col("leg_id").asc())
    return (
        legs.where(F.col("arr_delay").isNotNull())
        .select("origin", "leg_id", "flight_num", "flight_date", "arr_delay",
                F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("origin", F.col("rank").cast("int").alias("rank"), "leg_id", "flight_num",
                "flight_date", "arr_delay")
    )


def destination_counts(legs: DataFrame) -> DataFrame:
    """Per origin, a map from destination to legs flown there."""
    return count_map(legs, ["origin"], "dest", "dest_counts")


def distinct_flight_numbers(legs: DataFrame) -> DataFrame:
    """Per origin: legs and the number of distinct flight numbers.

    Counted exactly with a two-level aggregation: the (origin, flight_num) pairs
    are bounded by the flight-number space, so the exact answer costs no more
    shuffle than a sketch and meets any error bound.
    """
    pairs = legs.groupBy("origin", "flight_num").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("origin").agg(
        F.sum("_n").alias("legs"),
        F.count("flight_num").alias("distinct_flight_nums"),
    )


def distinct_flight_numbers_sketch(legs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per origin: legs and an HLL estimate of distinct flight numbers.

    The HLL sketch is mergeable, so the same job can roll up incrementally; use
    it when the key space is too large for :func:`distinct_flight_numbers`.
    """
    return legs.groupBy("origin").agg(
        F.count(F.lit(1)).alias("legs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("flight_num", lg_k)).alias("distinct_flight_nums"),
    )


def distance_quantiles(legs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin: legs with a distance, and approximate p50 and p90 of distance.

    ``percentile_approx`` keeps a mergeable quantile summary per group, whose
    rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return (
        legs.where(F.col("distance").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("legs"), q.alias("_q"))
        .select("origin", "legs", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"))
    )


def route_heavy_hitters(legs: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all legs, with their leg counts.

    Route counts are exact (routes are bounded by airport pairs); the total is a
    scalar subquery over the same scan, so no join or single-partition step is
    needed.
    """
    total = legs.select(F.count(F.lit(1))).scalar()
    return (
        route_counts(legs)
        .where(F.col("legs") >= F.lit(share) * total)
        .select("origin", "dest", F.col("legs").alias("legs_estimate"))
    )


def ghost_rate(legs: DataFrame) -> DataFrame:
    """Per (carrier, year, month): legs, ghosts (arr_time = -1) and their share."""
    ghost = F.when(F.col("arr_time") == -1, 1).otherwise(0)
    return (
        legs.groupBy("carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("legs"), F.sum(ghost).cast("bigint").alias("ghosts"))
        .withColumn("ghost_share", F.col("ghosts") / F.col("legs"))
    )


def punctuality(legs: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Punctuality per carrier, year and month, with subtotals per year and carrier and a total.

    Subtotals have a null month, year or carrier. Legs without an arrival delay
    count in ``legs`` only.
    """
    rows = legs.select("carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"), "cancelled", "arr_delay")
    return rows.rollup("carrier", "year", "month").agg(
        F.count("*").alias("legs"), F.count_if(F.col("cancelled") == "Cancel").alias("cancelled_legs"),
        F.count_if(F.col("arr_delay") < late_minutes).alias("on_time"), F.count_if(F.col("arr_delay") >= late_minutes).alias("late"),
    ).where("legs > 0").withColumn("on_time_share", F.col("on_time") / F.col("legs"))
