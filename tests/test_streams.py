from datetime import date, datetime

import pytest

from skyfold.streaming import common, ingest
from skyfold.streaming.ingest import LINE_SCHEMA, ingest_lines, stream_dedupe_lines, stream_error_counts
from skyfold.streaming.legs import stream_daily_counts, stream_monthly_fuel_cost
from skyfold.streaming.periods import stream_operating_periods

LEGS = ("leg_id bigint, flight_date date, dep_time int, crs_dep_time int, arr_time int, crs_arr_time int, carrier string, "
        "flight_num int, crs_elapsed int, origin string, dest string, distance int, reported_at timestamp_ntz")


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def land_lines(spark, folder, first, texts):
    rows = [(first + i, "made up.csv", i, datetime(2007, 1, 1), text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def land_legs(spark, folder):
    rows = [(i, date(2007, 1, 1 + i), 900, 900, 1000, 1000, "A1", 7, 60, "AAA", "BBB", 100, datetime(2007, 2, 1)) for i in range(20)]
    spark.createDataFrame(rows, LEGS).coalesce(1).write.parquet(folder)
    return spark.read.parquet(folder).schema


def state_partitions(checkpoint):
    return len([p for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()])


def test_line_state_has_no_more_partitions_than_cores(spark, tmp_path, many_partitions):
    land_lines(spark, str(tmp_path / "in"), 0, ["a", "b", "a"])
    first = stream_dedupe_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted((r.line_id, r.line) for r in first.collect()) == [(0, "a"), (1, "b")]
    assert state_partitions(tmp_path / "checkpoint") == 8


def test_lines_are_kept_without_a_second_lookup_also_after_a_restart_of_older_state(spark, tmp_path, monkeypatch):
    started = []
    monkeypatch.setattr(ingest, "run", lambda *writers: started.extend(common.run(*writers)))
    places = [str(tmp_path / name) for name in ("in", "out", "checkpoint")]
    land_lines(spark, places[0], 10, ["a", "b", None, "a", ""])
    with monkeypatch.context() as older:
        older.setitem(common.ON_DISK, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
        stream_dedupe_lines(spark, *places)
    land_lines(spark, places[0], 5, ["b", "c", "c", None])
    first = stream_dedupe_lines(spark, *places)
    assert {(r.line_id, r.line) for r in first.collect()} == {(10, "a"), (5, "b"), (8, None), (14, ""), (6, "c")} and first.count() == 5
    looked_up = [p["stateOperators"][0]["customMetrics"]["rocksdbGetCount"] for p in started[-1].recentProgress if p["numInputRows"]]
    assert looked_up == [0]  # by the writing side


def test_error_counts_of_a_batch_do_not_hold_earlier_ones(spark, tmp_path):
    for wave in range(2):
        land_lines(spark, str(tmp_path / "in"), 10 * wave, ["too short", "also, short"])
        found = stream_error_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert [tuple(r) for r in found.collect()] == [("Wrong Field Count", 2 * wave + 2, 2 * wave + 2)]
    published = [spark.read.parquet(str(p)).collect() for p in (tmp_path / "out" / "data").iterdir()]
    assert [r.lines for rows in published for r in rows] == [2, 2]


def test_records_and_quarantine_are_written_side_by_side(spark, tmp_path, monkeypatch):
    from pyspark.sql.streaming import StreamingQuery

    running = []
    wait = StreamingQuery.awaitTermination
    monkeypatch.setattr(StreamingQuery, "awaitTermination", lambda query, *a: (running.append((tmp_path / "checkpoint" / "quarantine").exists()), wait(query, *a))[1])
    land_lines(spark, str(tmp_path / "in"), 0, ["too short"])
    records = ingest_lines(spark, str(tmp_path / "in"), str(tmp_path / "records"), str(tmp_path / "quarantine"), str(tmp_path / "checkpoint"))
    assert records.count() == 0 and spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    assert running == [True, True]
