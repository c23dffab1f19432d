"""Fuel prices and fuel cost of the flying from each airport or carrier.

A month's cost is the distance flown that month times that month's fuel price.
Distances are summed per (group, year, month) before the prices are joined,
so the join sees one row per group-month instead of one per leg, and the sum of
integers is exact whatever the partitioning.

The current price table holds at most one row per calendar month, a bound set
by the calendar rather than by the data volume, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_index(year, month):
    return year * 12 + (month - 1)


def latest_prices(prices: DataFrame) -> DataFrame:
    """One price per (year, month): the latest publication wins.

    Columns year, month, price, published_at, versions (distinct publications).
    """
    return prices.groupBy("year", "month").agg(
        F.max_by("price", "published_at").alias("price"),
        F.max("published_at").alias("published_at"),
        F.count_distinct("published_at").alias("versions"),
    )


def price_gaps(prices: DataFrame) -> DataFrame:
    """Calendar months strictly between the first and last priced month that have no price."""
    present = prices.select(_month_index(F.col("year"), F.col("month")).alias("idx")).distinct()
    bounds = present.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    # With one or two neighbouring months there is nothing between, and sequence would count down.
    between = F.when(F.col("hi") - F.col("lo") > 1, F.sequence(F.col("lo") + 1, F.col("hi") - 1))
    candidates = bounds.select(F.explode(between).alias("idx"))
    gaps = candidates.join(present, "idx", "left_anti")
    return gaps.select(
        F.floor(F.col("idx") / 12).cast("int").alias("year"),
        (F.col("idx") % 12 + 1).cast("int").alias("month"),
    )


def price_restatements(prices: DataFrame) -> DataFrame:
    """Months published more than once with different prices.

    Columns year, month, first_price, latest_price, versions. Verbatim repeats of
    a publication count once.
    """
    unique = prices.select("year", "month", "price", "published_at").distinct()
    return (
        unique.groupBy("year", "month")
        .agg(
            F.count_distinct("price").alias("_prices"),
            F.min_by("price", "published_at").alias("first_price"),
            F.max_by("price", "published_at").alias("latest_price"),
            F.count_distinct("published_at").alias("versions"),
        )
        .where(F.col("_prices") >= 2)
        .drop("_prices")
    )


def monthly_distance(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total known distance per (keys, year, month of flight_date)."""
    return (
        legs.where(F.col("distance").isNotNull())
        .groupBy(*keys, F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(F.sum("distance").cast("bigint").alias("total_distance"))
    )


def fuel_cost(legs: DataFrame, prices: DataFrame, keys: Sequence[str] = ("origin",),
              price_month_base: int = 1) -> DataFrame:
    """Per (keys, year, month): total distance, price and cost; unpriced months drop out.

    ``prices`` holds raw publications; restatements are resolved first.
    ``price_month_base=0`` reads price months as 0-11.
    """
    current = latest_prices(prices).select(
        "year", (F.col("month") + (1 - price_month_base)).alias("month"), "price"
    )
    return (
        monthly_distance(legs, list(keys))
        .join(F.broadcast(current), ["year", "month"], "inner")
        .select(*keys, "year", "month", "total_distance", "price",
                (F.col("total_distance") * F.col("price")).alias("cost"))
    )


def cheapest_month(monthly: DataFrame) -> DataFrame:
    """Per origin, the month with the smallest cost (earliest month wins ties)."""
    best = F.min(F.struct("cost", "year", "month")).alias("best")
    return monthly.groupBy("origin").agg(best).select(
        "origin", "best.year", "best.month", "best.cost"
    )


def min_cost_ranking(monthly: DataFrame) -> DataFrame:
    """Origins ranked by their smallest monthly cost, cheapest first (ties by origin).

    The ranking window runs over one row per origin airport, a set bounded by the
    number of airports.
    """
    order = [F.col("min_cost").asc(), F.col("origin").asc()]
    per_origin = monthly.groupBy("origin").agg(F.min("cost").alias("min_cost"))
    return per_origin.select(
        "origin", "min_cost", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    ).orderBy("rank")


def known_prices(dates: DataFrame, prices: DataFrame) -> DataFrame:
    """The fuel price known at the start of each day: (flight_date, price), null before the first publication.

    Of all that was published by then, the price of the latest month counts, in its latest
    publication. Days and publications are put on one time line, whose length the calendar
    bounds, and the best publication so far is carried along it.
    """
    best = F.struct("year", "month", "published_at", "price")
    events = dates.select("flight_date", F.col("flight_date").cast("timestamp_ntz").alias("at"), F.lit(None).alias("known")).unionAll(
        prices.select(F.lit(None).cast("date"), F.col("published_at").cast("timestamp_ntz"), best))
    # The default frame takes in all rows of equal time, so a publication at midnight counts for that day.
    return events.withColumn("known", F.max("known").over(Window.orderBy("at"))).where("flight_date is not null").select(
        "flight_date", F.col("known.price").alias("price"))


def cost_at_known_prices(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Per origin and month, the fuel cost at the prices known on each day and at the final prices.

    Distances are summed per origin and day first. ``unpriced_distance`` was flown before
    any price was known; ``final_cost`` is null for months without a price.
    """
    per_day = legs.where("distance is not null").groupBy("origin", "flight_date").agg(F.sum("distance").alias("flown"))
    known = F.broadcast(known_prices(per_day.select("flight_date").distinct(), prices).where("price is not null"))
    per_month = per_day.join(known, "flight_date", "left").groupBy(
        "origin", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        F.sum("flown").alias("total_distance"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("flown"))), F.lit(0)).alias("unpriced_distance"),
        F.coalesce(F.sum(F.col("flown") * F.col("price")), F.lit(0.0)).alias("known_cost"))
    final = F.broadcast(latest_prices(prices).select("year", "month", F.col("price").alias("final_price")))
    return per_month.join(final, ["year", "month"], "left").select(
        "origin", "year", "month", "total_distance", "unpriced_distance", "known_cost",
        (F.col("total_distance") * F.col("final_price")).alias("final_cost"))


def route_margins(tickets: DataFrame, legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Per route: its flown legs, ticket revenue, fuel cost and margin.

    ``legs`` are deduplicated; cancelled ones did not fly. Tickets know only their flight
    number, so their revenue is split evenly over its flown legs. A leg without distance
    or price has no fuel cost and counts as unpriced. Everything is summed per route,
    flight number and month before it is joined. Airport codes compare ignoring case.
    """
    months = legs.where("cancelled <> 'Cancel'").groupBy(
        F.upper("origin").alias("origin"), F.upper("dest").alias("dest"), "flight_num",
        F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        F.count("*").alias("legs"), F.count("distance").alias("measured"), F.sum("distance").alias("distance"))
    current = F.broadcast(latest_prices(prices).select("year", "month", "price"))
    priced = months.join(current, ["year", "month"], "left").groupBy("flight_num", "origin", "dest").agg(
        F.sum("legs").alias("legs"), F.sum(F.when(F.col("price").isNull(), F.col("legs")).otherwise(F.col("legs") - F.col("measured"))).alias("unpriced_legs"),
        F.coalesce(F.sum(F.col("distance") * F.col("price")), F.lit(0.0)).alias("fuel_cost"))
    revenue = F.col("passenger.revenue").cast("double")
    paid = tickets.select("ticket_id", "flight_num", revenue.alias("revenue")).dropDuplicates(["ticket_id"]).where(
        "revenue is not null and not isnan(revenue)").groupBy("flight_num").agg(F.sum("revenue").alias("paid"))
    of_number = F.sum("legs").over(Window.partitionBy("flight_num"))
    shares = priced.withColumn("share", F.col("legs") / of_number).join(paid, "flight_num", "left")
    return shares.groupBy("origin", "dest").agg(
        F.sum("legs").alias("legs"), F.sum("unpriced_legs").alias("unpriced_legs"),
        F.coalesce(F.sum(F.col("paid") * F.col("share")), F.lit(0.0)).alias("revenue"), F.sum("fuel_cost").alias("fuel_cost"),
    ).withColumn("margin", F.col("revenue") - F.col("fuel_cost"))


def annual_cost(monthly: DataFrame) -> DataFrame:
    """Per (origin, year): summed cost and the number of priced months."""
    return monthly.groupBy("origin", "year").agg(
        F.sum("cost").alias("annual_cost"), F.count(F.lit(1)).alias("priced_months")
    )


def unpriced_months(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Origin-months with legs but no fuel price row: legs and total known distance."""
    priced = prices.select("year", "month").distinct()
    flown = legs.groupBy(
        "origin", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum("distance"), F.lit(0)).cast("bigint").alias("total_distance"),
    )
    return flown.join(F.broadcast(priced), ["year", "month"], "left_anti").select(
        "origin", "year", "month", "legs", "total_distance"
    )
