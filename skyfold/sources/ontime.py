"""On-time CSV lines: staging, validation and typed parsing.

The landing zone keeps one row per raw line (``line_id``, ``file_name``,
``line_no``, ``received_at``, ``line``). A line is split at every comma with no
quoting or trimming, so a trailing carriage return stays in the last field.

Validation rules for a line:

* exactly 29 fields, else one ``Wrong Field Count`` error on field ``line``;
* each of the 14 integer fields is ASCII digits (optionally signed) that fit in
  32 bits, else ``Int Not Parseable`` on that field's header name;
* fields 0-2 are unsigned digits forming a real Gregorian date, else one
  ``Date Not Parseable`` error on field ``Date``.

A line is kept by :func:`parse_lines` exactly when :func:`line_errors` gives it
no rows. Both run as one narrow scan-project(-generate) pipeline: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.parsing import (
    INT_FIELDS,
    ONTIME_FIELDS,
    date_from_parts,
    decode_status,
    strict_int,
)

N_FIELDS = len(ONTIME_FIELDS)
WRONG_FIELD_COUNT = "Wrong Field Count"
INT_NOT_PARSEABLE = "Int Not Parseable"
DATE_NOT_PARSEABLE = "Date Not Parseable"

# Typed column name -> position of its text field.
_TEXT_COLUMNS = (("carrier", 8), ("origin", 16), ("dest", 17))
_DELAY_CAUSES = (("carrier", 24), ("weather", 25), ("nas", 26), ("security", 27),
                 ("late_aircraft", 28))

FLIGHT_COLUMNS = (
    "flight_date", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time", "carrier",
    "flight_num", "actual_elapsed", "crs_elapsed", "arr_delay", "dep_delay", "origin",
    "dest", "distance", "cancelled", "cancellation_code", "delays",
)


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (the line split at every comma) and ``n_fields``."""
    fields = F.split(F.col(line_col), ",", -1)
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def _field(i: int) -> Column:
    # get() gives NULL past the end instead of raising under ANSI mode.
    return F.get(F.col("fields"), i)


def staging_fields(lines: DataFrame, keep: Iterable[str] = ("line_id", "file_name", "line_no")) -> DataFrame:
    """One row per line with ``n_fields`` and ``f0``..``f28`` exactly as written.

    Fields past the 29th are dropped; missing ones are NULL.
    """
    split = split_fields(lines)
    return split.select(
        *keep, "n_fields", *[_field(i).alias(f"f{i}") for i in range(N_FIELDS)]
    )


def _checked(split: DataFrame, keep: Iterable[str], signed: bool) -> DataFrame:
    """Per line: the parsed integers, the date and the field-count flag."""
    ints = [strict_int(_field(i), signed).alias(name) for i, name in INT_FIELDS]
    # The date check is unsigned even when the integers may be signed.
    parts = ("year", "month", "day")
    unsigned_parts = (
        [strict_int(_field(i)).alias(f"_date_{name}") for i, name in INT_FIELDS[:3]] if signed else []
    )
    staged = split.select(
        *keep, "fields", (F.col("n_fields") == N_FIELDS).alias("count_ok"), *ints, *unsigned_parts
    )
    date_cols = [F.col(f"_date_{p}" if signed else p) for p in parts]
    return staged.withColumn("flight_date", date_from_parts(*date_cols)).drop(
        *[f"_date_{p}" for p in parts]
    )


def parse_lines(lines: DataFrame, signed: bool = False, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Typed flight records from the valid lines; invalid lines are dropped.

    ``signed=True`` also accepts a leading minus on the integer fields, so early
    arrivals (negative delays) and the ghost marker ``arr_time = -1`` survive.
    The date check stays unsigned either way. Repeated texts give repeated rows.
    """
    keep = list(keep)
    checked = _checked(split_fields(lines), keep, signed)
    valid = F.col("count_ok") & F.col("flight_date").isNotNull()
    for _, name in INT_FIELDS:
        valid = valid & F.col(name).isNotNull()
    text = {name: _field(i) for name, i in _TEXT_COLUMNS}
    record = F.struct(
        *[F.col(k) for k in keep],
        "flight_date", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
        text["carrier"].alias("carrier"),
        "flight_num", "actual_elapsed", "crs_elapsed", "arr_delay", "dep_delay",
        text["origin"].alias("origin"),
        text["dest"].alias("dest"),
        "distance",
        decode_status(_field(21)).alias("cancelled"),
        "cancellation_code",
        F.struct(*[decode_status(_field(i)).alias(name) for name, i in _DELAY_CAUSES]).alias("delays"),
    )
    # Dropping invalid lines through a zero-or-one element generator instead of a
    # Filter keeps the optimizer from pushing the checks below the split, where
    # they would re-split the line once per field.
    return checked.select(F.inline(F.array_compact(F.array(F.when(valid, record)))))


def scheduled_keys(lines: DataFrame) -> DataFrame:
    """Date, carrier, number, route and scheduled departure of every line that states them.

    The other fields may be anything, so cancelled legs without times take part.
    Verbatim repeats of a line count once.
    """
    checked = _checked(split_fields(lines), ["line"], False)
    valid = F.col("count_ok") & F.col("flight_date").isNotNull() & F.col("flight_num").isNotNull() & F.col("crs_dep_time").isNotNull()
    text = {name: _field(i).alias(name) for name, i in _TEXT_COLUMNS}
    key = F.struct("line", "flight_date", text["carrier"], "flight_num", text["origin"], text["dest"], "crs_dep_time")
    return checked.select(F.inline(F.array_compact(F.array(F.when(valid, key))))).distinct().drop("line")


def line_errors(lines: DataFrame, signed: bool = False, keep: Iterable[str] = ("line_id", "line")) -> DataFrame:
    """Every validation error of every line as ``(*keep, field, error)`` rows.

    A line with the wrong field count gets only that error. Otherwise each failing
    integer field gives a row named by its header, and a bad date one ``Date`` row.
    """
    keep = list(keep)
    checked = _checked(split_fields(lines), keep, signed)
    count_ok = F.col("count_ok")
    candidates = [
        F.when(~count_ok, F.struct(F.lit("line").alias("field"), F.lit(WRONG_FIELD_COUNT).alias("error")))
    ]
    for i, name in INT_FIELDS:
        candidates.append(
            F.when(count_ok & F.col(name).isNull(),
                   F.struct(F.lit(ONTIME_FIELDS[i]).alias("field"), F.lit(INT_NOT_PARSEABLE).alias("error")))
        )
    candidates.append(
        F.when(count_ok & F.col("flight_date").isNull(),
               F.struct(F.lit("Date").alias("field"), F.lit(DATE_NOT_PARSEABLE).alias("error")))
    )
    return checked.select(*keep, F.inline(F.array_compact(F.array(*candidates))))


def line_messages(lines: DataFrame) -> DataFrame:
    """For each line, its error messages and how many ``times`` it has each: (error, times)."""
    checked = _checked(split_fields(lines), [], False)
    count_ok = F.col("count_ok")
    bad_ints = F.size(F.array_compact(F.array(*[F.when(F.col(name).isNull(), 1) for _, name in INT_FIELDS])))
    found = [
        (WRONG_FIELD_COUNT, F.when(~count_ok, 1)),
        (INT_NOT_PARSEABLE, F.when(count_ok & (bad_ints > 0), bad_ints)),
        (DATE_NOT_PARSEABLE, F.when(count_ok & F.col("flight_date").isNull(), 1)),
    ]
    return checked.select(F.inline(F.array_compact(F.array(*[
        F.when(times.isNotNull(), F.struct(F.lit(message).alias("error"), times.alias("times"))) for message, times in found]))))


def read_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of all files below the given paths, as ``(file_name, line)``.

    The text source reads whole lines, so the validator sees every field of every
    line, header included. A line ends at ``\\n``; one ``\\r`` directly before it belongs
    to the line end, so files from different systems give the same rows.
    """
    return (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
        .select(F.col("_metadata.file_path").alias("file_name"), F.regexp_replace("value", r"\r\z", "").alias("line"))
    )
