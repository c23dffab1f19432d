"""Reconciliation of the on-time files with the operations feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A scheduled leg is identified by its date, carrier, number, route and
# scheduled departure.
LEG_KEY = ("flight_date", "carrier", "flight_num", "origin", "dest", "crs_dep_time")


def reconcile_sources(records: DataFrame, legs: DataFrame, key: Sequence[str] = LEG_KEY) -> DataFrame:
    """Scheduled legs whose number of records differs between the two sources.

    Both sides go through one grouping, which counts them per key before rows are
    moved. Columns: the key columns,
    ``in_lines``, ``in_legs`` and ``status`` (``lines_only``, ``legs_only`` or
    ``count_differs``).
    """
    key = list(key)
    rows = records.select(*key, F.lit(1).alias("line"), F.lit(0).alias("leg")).unionAll(legs.select(*key, F.lit(0), F.lit(1)))
    both = rows.groupBy(*key).agg(F.sum("line").alias("in_lines"), F.sum("leg").alias("in_legs"))
    status = (
        F.when(F.col("in_legs") == 0, "lines_only")
        .when(F.col("in_lines") == 0, "legs_only")
        .otherwise("count_differs")
    )
    return both.where(F.col("in_lines") != F.col("in_legs")).withColumn("status", status)


AGREED = ("dep_time", "arr_time", "arr_delay", "distance", "cancelled")


def consolidate_legs(records: DataFrame, filings: DataFrame) -> DataFrame:
    """One agreed record per scheduled leg from on-time records and the carriers' own filings.

    ``records`` are parsed lines with line_id and received_at. Of each source the latest
    record of a leg counts. A filed value wins; where there is none, the line's is taken.
    ``sources`` tells where the leg stands, ``differing`` which known values contradict each
    other. Carriers and airports compare trimmed and in capitals. Both sources go through one
    grouping, which keeps only the latest record of a leg before rows are moved.
    """
    text = [F.upper(F.trim(c)).alias(c) for c in ("carrier", "origin", "dest")]
    key = ["flight_date", "carrier", "flight_num", "origin", "dest", "crs_dep_time"]

    def side(rows: DataFrame, time: str, number: str, filed: bool) -> DataFrame:
        return rows.select("flight_date", "flight_num", "crs_dep_time", *text, F.struct(time, number).alias("at"),
                           F.struct(*AGREED).alias("values"), F.lit(filed).alias("filed"))

    both = side(records, "received_at", "line_id", False).unionAll(side(filings, "filed_at", "filing_id", True))
    latest = lambda own: F.max_by("values", F.when(own, F.col("at")))
    legs = both.groupBy(*key).agg(latest(~F.col("filed")).alias("line"), latest(F.col("filed")).alias("filing"),
                                  F.bool_or(~F.col("filed")).alias("in_lines"), F.bool_or("filed").alias("in_filings"))
    line, filing = (lambda c: F.col("line")[c]), (lambda c: F.col("filing")[c])
    return legs.select(
        *key, *[F.coalesce(filing(c), line(c)).alias(c) for c in AGREED],
        F.when(F.col("in_lines") & F.col("in_filings"), "both").when(F.col("in_lines"), "lines").otherwise("filings").alias("sources"),
        F.array_compact(F.array(*[F.when(filing(c) != line(c), F.lit(c)) for c in AGREED])).alias("differing"))
