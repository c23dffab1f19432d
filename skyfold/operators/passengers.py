"""Passenger statistics: bands, counter maps per group, merges and checks.

Statistics are four counter maps (gender as written, age band, revenue band,
payer as written). They are computed in long form -- one row per (group,
dimension, value) with a count -- and packed into maps last, so every shuffle
carries pre-aggregated counts rather than tickets.

Tickets carry a flight number but no airport. A ticket is attributed to each
distinct origin its flight number departs from: statistics are first computed
per flight number, then joined with the (flight_num, origin) pairs and summed,
which is the same as attributing each ticket but shuffles counts, not tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.bands import age_band, revenue_band
from skyfold.operators.counters import explode_maps, pack_maps

STAT_MAPS = ("gender_counts", "revenue_counts", "age_counts", "payer_counts")
PAYERS = ("Company", "Personal")


def with_bands(tickets: DataFrame) -> DataFrame:
    """Add ``age_band`` and ``revenue_band`` from the passenger struct."""
    return tickets.withColumn("age_band", age_band(F.col("passenger.age"))).withColumn(
        "revenue_band", revenue_band(F.col("passenger.revenue"))
    )


def passenger_bands(tickets: DataFrame) -> DataFrame:
    """One row per distinct ticket: ticket_id, age_band, revenue_band."""
    age, revenue = F.any_value("passenger.age"), F.any_value("passenger.revenue")
    one = tickets.groupBy("ticket_id").agg(F.struct(age.alias("age"), revenue.alias("revenue")).alias("passenger"))
    return with_bands(one).select("ticket_id", "age_band", "revenue_band")


def statistics_long(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, dimension, key, n)``: ticket counts per group and counter value.

    NULL values are counted too (with NULL ``key``) so that a group whose values
    are all NULL still appears; packing skips them.
    """
    values = F.array(
        F.struct(F.lit("gender_counts").alias("dimension"), F.col("passenger.gender").alias("key")),
        F.struct(F.lit("revenue_counts").alias("dimension"), revenue_band(F.col("passenger.revenue")).alias("key")),
        F.struct(F.lit("age_counts").alias("dimension"), age_band(F.col("passenger.age")).alias("key")),
        F.struct(F.lit("payer_counts").alias("dimension"), F.col("payer").alias("key")),
    )
    return (
        tickets.select(*keys, F.inline(values))
        .groupBy(*keys, "dimension", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ticket_statistics(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: the four counter maps. Every ticket row counts."""
    return pack_maps(statistics_long(tickets, keys), keys, STAT_MAPS)


def flight_origins(legs: DataFrame) -> DataFrame:
    """Distinct (flight_num, origin) pairs: where each flight number departs from."""
    return legs.select("flight_num", "origin").distinct()


def airport_statistics_long(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Long-form statistics per origin, attributing tickets through flight numbers."""
    per_flight = statistics_long(tickets, ["flight_num"])
    return (
        per_flight.join(flight_origins(legs), "flight_num", "inner")
        .groupBy("origin", "dimension", "key")
        .agg(F.sum("n").alias("n"))
    )


def airport_statistics(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Per origin: the four counter maps of the tickets attributed to it."""
    return pack_maps(airport_statistics_long(tickets, legs), ["origin"], STAT_MAPS)


def merge_statistics(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("origin",)) -> DataFrame:
    """Key-wise sum of two statistics tables, one row per group on either side.

    Associative and commutative; merging with an empty table changes nothing.
    """
    keys = list(keys)
    both = explode_maps(left, keys, STAT_MAPS).unionByName(explode_maps(right, keys, STAT_MAPS))
    return pack_maps(both, keys, STAT_MAPS)


def network_totals(stats: DataFrame) -> DataFrame:
    """One row: the number of statistics rows and the key-wise sum of all their maps.

    With no grouping keys the packing step is a global aggregate, which yields
    exactly one row even when every map is empty.
    """
    airports = stats.select(F.count(F.lit(1))).scalar()
    packed = pack_maps(explode_maps(stats, [], STAT_MAPS), [], STAT_MAPS)
    return packed.select(airports.alias("airports"), *STAT_MAPS)


def revenue_by_origin(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Per origin: attributed tickets, those with a known revenue, and its sum."""
    revenue = F.col("passenger.revenue")
    known = revenue.isNotNull() & ~F.isnan(revenue)
    per_flight = tickets.groupBy("flight_num").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(known, 1)).alias("tickets_with_revenue"),
        F.sum(F.when(known, revenue.cast("double"))).alias("revenue"),
    )
    return (
        per_flight.join(flight_origins(legs), "flight_num", "inner")
        .groupBy("origin")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("tickets_with_revenue").alias("tickets_with_revenue"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def unmatched_tickets(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Distinct tickets whose flight number no leg uses, with their copy count."""
    used = legs.select("flight_num").distinct()
    return (
        tickets.join(used, "flight_num", "left_anti")
        .groupBy("ticket_id")
        .agg(F.any_value("flight_num").alias("flight_num"), F.any_value("batch_date").alias("batch_date"),
             F.count(F.lit(1)).alias("copies"))
    )


def ticket_violations(tickets: DataFrame) -> DataFrame:
    """``(ticket_id, rule, value)`` for every broken rule of the ticket model.

    Rules: gender is one character; age is known and not negative; revenue is
    not NaN or negative (unknown is allowed); payer is Company or Personal; a
    ticket id occurs in one row only.
    """
    gender, age, revenue, payer = F.col("passenger.gender"), F.col("passenger.age"), F.col("passenger.revenue"), F.col("payer")
    checks = [
        ("gender", gender.isNull() | (F.char_length(gender) != 1), gender),
        ("age", age.isNull() | (age < 0), age.cast("string")),
        ("revenue", F.isnan(revenue) | (revenue < 0), revenue.cast("string")),
        ("payer", payer.isNull() | ~payer.isin(*PAYERS), payer),
    ]
    failed = F.array(*[
        F.when(bad, F.struct(F.lit(rule).alias("rule"), value.alias("value"))) for rule, bad, value in checks
    ])
    # Rules are checked where the ticket is read, so only broken ones and counts per ticket are moved.
    broken = tickets.select("ticket_id", F.inline(F.array_compact(failed))).distinct()
    repeated = tickets.groupBy("ticket_id").agg(F.count("*").alias("copies")).where("copies > 1")
    return broken.unionAll(repeated.select("ticket_id", F.lit("repeated"), F.col("copies").cast("string")))
