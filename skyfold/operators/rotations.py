"""Daily rotations: the airports a flight number visits in one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotation_paths(legs: DataFrame) -> DataFrame:
    """Per (carrier, flight_num, flight_date): legs, the airport path and cancelled legs.

    Legs are ordered by scheduled departure (ties by leg_id); the path is their
    origins followed by the last leg's destination. A group is one flight's
    legs on one day, whose size is bounded by the day, and the path itself is
    the output, so collecting the group's legs is inherent to the result.
    """
    leg = F.struct("crs_dep_time", "leg_id", "origin", "dest")
    grouped = legs.groupBy("carrier", "flight_num", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.array_sort(F.collect_list(leg)).alias("_legs"),
        F.count(F.when(F.col("cancelled") == "Cancel", 1)).alias("cancelled_legs"),
    )
    path = F.concat(
        F.transform("_legs", lambda x: x["origin"]),
        F.array(F.element_at("_legs", -1)["dest"]),
    )
    return grouped.select("carrier", "flight_num", "flight_date", "legs", path.alias("path"), "cancelled_legs")


def delay_propagation(legs: DataFrame) -> DataFrame:
    """How much of a leg's arrival delay the leg before it in its rotation passed on.

    Only legs that depart from the airport where the leg before them went have a
    row. ``passed_on`` is the smaller of both delays, 0 if either leg was on time.
    """
    order = Window.partitionBy("carrier", "flight_num", "flight_date").orderBy("crs_dep_time", "leg_id")
    rows = legs.select("leg_id", "carrier", "flight_num", "flight_date", "origin", "dest", "crs_dep_time", "arr_delay").withColumns({
        "previous_leg_id": F.lag("leg_id").over(order), "previous_arr_delay": F.lag("arr_delay").over(order),
        "previous_dest": F.lag("dest").over(order)})
    both = F.col("previous_arr_delay").isNotNull() & F.col("arr_delay").isNotNull()
    passed = F.when(both, F.greatest(F.lit(0), F.least("previous_arr_delay", "arr_delay")))
    return rows.where(F.upper("previous_dest") == F.upper("origin")).withColumn("passed_on", passed).select(
        "leg_id", "carrier", "flight_num", "flight_date", "previous_leg_id", "previous_arr_delay", "arr_delay", "passed_on",
        F.when(F.col("arr_delay") > 0, F.col("passed_on") / F.col("arr_delay")).alias("passed_share"))
