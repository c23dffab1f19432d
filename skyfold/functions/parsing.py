"""Validation and decoding expressions for on-time CSV fields.

All checks are plain Spark SQL expressions so they run inside whole-stage
code generation. Casts alone are not validators (Spark's cast accepts ' 5' and
'+5'), so every integer goes through a digit pattern first. The patterns are
anchored with ``\\A`` and ``\\z``: Java's ``$`` would also match before a
trailing carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 header names of the on-time CSV format, in file order.
ONTIME_FIELDS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# (0-based position, typed column) of the 14 fields that must be integers, in
# validation order. Positions 0-2 also form the flight date.
INT_FIELDS = (
    (0, "year"), (1, "month"), (2, "day"), (4, "dep_time"), (5, "crs_dep_time"),
    (6, "arr_time"), (7, "crs_arr_time"), (9, "flight_num"), (11, "actual_elapsed"),
    (12, "crs_elapsed"), (14, "arr_delay"), (15, "dep_delay"), (18, "distance"),
    (22, "cancellation_code"),
)

UNSIGNED_DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"

# Status flags: exactly "0" is on time, exactly "1" is cancelled.
STATUS_ON_TIME = "OnTime"
STATUS_CANCEL = "Cancel"
STATUS_UNKNOWN = "Unknown"


def strict_int(c: Column, signed: bool = False) -> Column:
    """``c`` as an int when it is ASCII digits (optionally after one '-') that fit
    in 32 bits; NULL otherwise."""
    pattern = SIGNED_DIGITS if signed else UNSIGNED_DIGITS
    return F.when(c.rlike(pattern), c.try_cast("int"))


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """A date from integer year, month and day when they form a real Gregorian
    date (year 0-9999, month 1-12, day within the month); NULL otherwise."""
    plausible = y.between(0, 9999) & m.between(1, 12) & (d >= 1)
    # make_date raises under ANSI mode, so it only runs inside the guards.
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(plausible, F.when(d <= last_day, F.make_date(y, m, d)))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """A date from three text fields when they are unsigned digits forming a real
    Gregorian date; NULL otherwise."""
    return date_from_parts(strict_int(year), strict_int(month), strict_int(day))


def decode_status(c: Column) -> Column:
    """Exactly '0' -> OnTime, exactly '1' -> Cancel, anything else -> Unknown."""
    return (
        F.when(c == "0", F.lit(STATUS_ON_TIME))
        .when(c == "1", F.lit(STATUS_CANCEL))
        .otherwise(F.lit(STATUS_UNKNOWN))
    )
