"""Data-quality operators over the landing tables: duplicates, late data, error counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.sources.ontime import N_FIELDS, line_messages

# Landing file names end in _YYYY_MM.csv or _YYYY_MM_resend.csv.
FILE_MONTH_PATTERN = r"_([0-9]{4})_([0-9]{2})(_resend)?\.csv$"

LEG_IDENTITY_EXCLUDED = ("leg_id", "reported_at")


def field_count(line: str = "line"):
    """Number of comma-separated fields (commas plus one), without splitting."""
    c = F.col(line)
    return (F.length(c) - F.length(F.replace(c, F.lit(",")))).cast("int") + 1


def wrong_field_count_lines(lines: DataFrame) -> DataFrame:
    """Lines whose field count is not 29, with that count."""
    return (
        lines.withColumn("n_fields", field_count())
        .where(F.col("n_fields") != N_FIELDS)
        .select("line_id", "file_name", "line_no", "n_fields", "line")
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts in two or more rows: copies, distinct files and the first line_id.

    Texts are counted by a 64-bit hash first; only those whose hash repeats are
    compared. They are counted per (text, file), so the distinct-file count needs no
    further pass.
    """
    hashed = lines.select("line", "file_name", "line_id", F.xxhash64("line").alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count("*").alias("_rows")).where("_rows > 1")
    lines = hashed.join(again, "_hash", "left_semi")
    per_file = lines.groupBy("line", "file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    return (
        per_file.groupBy("line")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"),
             F.min("_first").alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )


def errors_by_message(lines: DataFrame) -> DataFrame:
    """Per error message: error rows and lines that have it, counted within each line first."""
    return line_messages(lines).groupBy("error").agg(F.sum("times").alias("error_rows"), F.count("*").alias("lines"))


def errors_by_field(errors: DataFrame) -> DataFrame:
    """Per failing field: error rows."""
    return errors.groupBy("field").agg(F.count(F.lit(1)).alias("error_rows"))


def late_arriving_lines(records: DataFrame) -> DataFrame:
    """Parsed lines delivered in a file for a later month than their flight date.

    ``records`` are parsed lines that kept ``file_name`` and ``received_at``.
    """
    fy = F.regexp_extract("file_name", FILE_MONTH_PATTERN, 1)
    fm = F.regexp_extract("file_name", FILE_MONTH_PATTERN, 2)
    file_month = F.when(fy != "", fy.cast("int") * 12 + fm.cast("int") - 1)
    flight_month = F.year("flight_date") * 12 + F.month("flight_date") - 1
    return (
        records.withColumn("months_late", (file_month - flight_month).cast("int"))
        .where(F.col("months_late") > 0)
        .select("line_id", "file_name", "flight_date", "received_at", "months_late")
    )


def dedupe_legs(legs: DataFrame) -> DataFrame:
    """One row per group of re-reported copies: the one with the smallest leg_id.

    Copies are equal in every column but ``leg_id`` and ``reported_at``. The
    grouping is a decomposable min, so a large group of copies is reduced on the
    map side before the shuffle.
    """
    identity = [c for c in legs.columns if c not in LEG_IDENTITY_EXCLUDED]
    kept = legs.groupBy(*identity).agg(
        F.min("leg_id").alias("leg_id"), F.min_by("reported_at", "leg_id").alias("reported_at")
    )
    return kept.select(*legs.columns)


def late_reported_legs(legs: DataFrame, days: int = 7) -> DataFrame:
    """Legs reported more than ``days`` after flight_date 00:00, with whole days late."""
    start = F.col("flight_date").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", start, F.col("reported_at"))
    return (
        legs.where(F.col("reported_at") > F.timestamp_add("DAY", F.lit(days), start))
        .select("leg_id", "flight_date", "reported_at",
                F.floor(seconds / 86400).cast("int").alias("lateness_days"))
    )
