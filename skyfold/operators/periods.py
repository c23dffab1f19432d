"""Periods in which a carrier operated a flight number, separated by long gaps.

Legs are first summed up per day. Sums of days can be added in any order, so the same
periods come from a whole table or from a stream of reports, also when a late report
closes a gap. A flight number has at most one row per day, however many legs it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.ghosts import with_departure_arrival

GAP_HOURS = 240
KEY = ("carrier", "flight_num")


def operating_days(legs: DataFrame) -> DataFrame:
    """First and last departure and number of legs per carrier, flight number and day; legs without a departure are left out."""
    return with_departure_arrival(legs).where("departure_ts is not null").groupBy(*KEY, F.to_date("departure_ts").alias("day")).agg(
        F.min("departure_ts").alias("first"), F.max("departure_ts").alias("last"), F.count("*").alias("legs"))


def add_days(days: DataFrame) -> DataFrame:
    """Add up the sums of days that came in several parts."""
    return days.groupBy(*KEY, "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("legs").alias("legs"))


def operating_periods(days: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Join days whose departures are at most ``gap_hours`` apart (a day or more) into periods."""
    in_order = Window.partitionBy(*KEY).orderBy("day")
    far = F.col("first") > F.timestamp_add("HOUR", F.lit(gap_hours), F.lag("last").over(in_order))
    numbered = days.withColumn("far", F.coalesce(far, F.lit(False)).cast("int")).withColumn("period", F.sum("far").over(in_order))
    return numbered.groupBy(*KEY, "period").agg(
        F.min("first").alias("first_departure"), F.max("last").alias("last_departure"), F.sum("legs").alias("legs")).drop("period")
