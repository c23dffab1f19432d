"""CSV line parsing and validation on small hand-built lines."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyfold.sources.ontime import line_errors, parse_lines, staging_fields
from skyfold.operators.quality import wrong_field_count_lines
from skyfold.plans import jobs

BASE = "1987,10,14,3,741,730,912,849,PS,1451,NA,91,79,NA,23,11,SAN,SFO,447,NA,NA,0,0,NA,NA,NA,NA,NA,NA"


def change(**edits):
    fields = BASE.split(",")
    for k, v in edits.items():
        fields[int(k[1:])] = v
    return ",".join(fields)


def lines_df(spark, lines):
    rows = [(i, "in/ontime_1987_10.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_valid_lines_parse(spark):
    lines = [BASE, change(f24="1", f28="0"), change(f0="1988", f1="11"), change(f16="SFO", f17="SAN")]
    rows = {r.line_id: r for r in parse_lines(lines_df(spark, lines)).collect()}
    assert len(rows) == 4
    r = rows[0]
    assert (r.flight_date, r.dep_time, r.crs_dep_time, r.arr_time, r.crs_arr_time) == (date(1987, 10, 14), 741, 730, 912, 849)
    assert (r.carrier, r.flight_num, r.actual_elapsed, r.crs_elapsed, r.arr_delay, r.dep_delay) == ("PS", 1451, 91, 79, 23, 11)
    assert (r.origin, r.dest, r.distance, r.cancelled, r.cancellation_code) == ("SAN", "SFO", 447, "OnTime", 0)
    assert r.delays.asDict() == dict.fromkeys(["carrier", "weather", "nas", "security", "late_aircraft"], "Unknown")
    assert rows[1].delays.carrier == "Cancel" and rows[1].delays.late_aircraft == "OnTime"
    assert rows[2].flight_date == date(1988, 11, 14)
    assert (rows[3].origin, rows[3].dest) == ("SFO", "SAN")


def test_error_lines(spark):
    lines = [BASE, change(f1="13", f15="12", f22="NA", f23="0"), change(f0="A", f22="NA", f24="1", f28="0")]
    errs = line_errors(lines_df(spark, lines)).collect()
    assert len(errs) == 5
    got = sorted((e.line_id, e.field, e.error) for e in errs)
    assert got == [
        (1, "CancellationCode", "Int Not Parseable"), (1, "Date", "Date Not Parseable"),
        (2, "CancellationCode", "Int Not Parseable"), (2, "Date", "Date Not Parseable"),
        (2, "Year", "Int Not Parseable"),
    ]


@pytest.mark.parametrize("edit, valid, signed_valid", [
    ({"f14": "-5"}, False, True),
    ({"f6": "-1"}, False, True),
    ({"f18": ""}, False, False),
    ({"f18": "99999999999"}, False, False),
    ({"f18": "+5"}, False, False),
    ({"f18": "1.0"}, False, False),
    ({"f18": " 5"}, False, False),
    ({"f18": "٤٤٧"}, False, False),
    ({"f18": "007"}, True, True),
    ({"f1": "2", "f2": "29"}, False, False),
    ({"f0": "1988", "f1": "2", "f2": "29"}, True, True),
    ({"f1": "0"}, False, False),
    ({"f0": "-1987"}, False, False),
    ({"f9": "2147483647"}, True, True),
    ({"f9": "2147483648"}, False, False),
    ({"f14": "-2147483648"}, False, True),
])
def test_edge_cases(spark, edit, valid, signed_valid):
    df = lines_df(spark, [change(**edit)])
    assert parse_lines(df).count() == (1 if valid else 0)
    assert parse_lines(df, signed=True).count() == (1 if signed_valid else 0)


def test_decoding_and_carriage_return(spark):
    df = lines_df(spark, [change(f24="15", f28="0\r"), change(f21="1")])
    rows = {r.line_id: r for r in parse_lines(df).collect()}
    assert rows[0].delays.carrier == "Unknown" and rows[0].delays.late_aircraft == "Unknown"
    assert rows[1].cancelled == "Cancel"


def test_wrong_field_count(spark):
    short = ",".join(BASE.split(",")[:28])
    long = BASE + ",x"
    df = lines_df(spark, [short, long, "", BASE])
    errs = line_errors(df).collect()
    assert sorted((e.line_id, e.field, e.error) for e in errs) == [
        (0, "line", "Wrong Field Count"), (1, "line", "Wrong Field Count"), (2, "line", "Wrong Field Count")]
    counts = {r.line_id: r.n_fields for r in wrong_field_count_lines(df).collect()}
    assert counts == {0: 28, 1: 30, 2: 1}


def test_staging_keeps_text(spark):
    df = lines_df(spark, [change(f16=" san", f28="NA\r"), "a,b"])
    rows = {r.line_id: r for r in staging_fields(df).collect()}
    assert rows[0].f16 == " san" and rows[0].f28 == "NA\r" and rows[0].n_fields == 29
    assert rows[1].n_fields == 2 and rows[1].f1 == "b" and rows[1].f2 is None


def test_parse_and_errors_partition_odd_lines(spark, odd):
    lines = spark.read.parquet(f"{odd}/ontime_lines.parquet")
    kept = parse_lines(lines).select("line_id")
    failed = line_errors(lines).select("line_id").distinct()
    assert kept.join(failed, "line_id").count() == 0
    assert kept.count() + failed.count() == lines.count()
    assert parse_lines(lines).where(F.col("flight_date").isNull()).count() == 0


def test_folder_of_files_becomes_a_table(spark, tmp_path):
    lines = [BASE, change(f24="1", f28="0"), change(f0="1988", f1="11"), change(f16="SFO", f17="SAN")]
    found = []
    for end in ("\n", "\r\n"):
        folder = tmp_path / f"files{len(end)}"
        (folder / "1987" / "10").mkdir(parents=True)
        (folder / "a.csv").write_bytes(("﻿Year,Month" + end + lines[0] + end + lines[1] + end).encode())
        (folder / "1987" / "10" / "b.csv").write_bytes((lines[2] + end + end + "1,2" + end + lines[3] + end).encode())
        (folder / "empty.csv").write_bytes(b"")
        jobs.load_ontime_files(spark, str(folder), "flights_of_test")
        found.append(sorted(spark.sql("SELECT * FROM flights_of_test").collect()))
        assert spark.sql("SELECT count(*) AS n FROM flights_of_test WHERE origin = 'SAN'").first().n == 3
    assert len(found[0]) == 4 and found[0] == found[1]
    assert [r.delays.late_aircraft for r in found[0]].count("OnTime") == 1
