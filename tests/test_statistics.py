"""Passenger statistics: bands, counter maps, merges and durable folding."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyfold.operators.passengers import (
    STAT_MAPS, airport_statistics, merge_statistics, passenger_bands, statistics_long, ticket_statistics, ticket_violations,
)
from skyfold.plans.commits import CommitLog
from skyfold.plans.statistics_store import airport_statistics_long_by_batch, fold_batches, statistics_history, upsert_newest_batch
from skyfold.streaming.statistics import stream_airport_statistics

TICKETS = ("ticket_id bigint, flight_num int, passenger struct<name:string, gender:string, age:smallint, "
           "revenue:float>, payer string, batch_date date")

# Passengers sitting on the band limits (names are made up for the test).
ROWS = [
    (1, 1451, ("P1", "F", 12, None), "Personal", date(2007, 1, 1)),
    (2, 1451, ("P2", "M", 13, 150.0), "Personal", date(2007, 1, 1)),
    (3, 1451, ("P3", "F", 20, 150.5), "Company", date(2007, 1, 2)),
    (4, 1451, ("P4", "M", 21, 300.0), "Company", date(2007, 1, 2)),
    (5, 1451, ("P5", "X", 65, 300.5), "Personal", date(2007, 1, 3)),
    (6, 1451, ("P6", "F", 66, 0.0), "Personal", date(2007, 1, 3)),
]


def as_dicts(df, key):
    return {r[key]: {m: dict(r[m]) for m in STAT_MAPS} for r in df.collect()}


def test_band_limits(spark):
    t = spark.createDataFrame(ROWS, TICKETS)
    stats = as_dicts(ticket_statistics(t, ["flight_num"]), "flight_num")[1451]
    assert stats == {
        "gender_counts": {"F": 3, "M": 2, "X": 1},
        "revenue_counts": {"Low": 2, "Medium": 2, "High": 1},
        "age_counts": {"Child": 1, "Young": 2, "Adult": 2, "Elder": 1},
        "payer_counts": {"Company": 2, "Personal": 4},
    }
    alone = as_dicts(ticket_statistics(t.where("ticket_id = 1"), ["flight_num"]), "flight_num")[1451]
    assert alone["revenue_counts"] == {}


def test_odd_values(spark):
    rows = [(7, 1, ("Q", None, None, float("nan")), None, date(2007, 1, 1)),
            (8, 1, ("Q", " f", -1, 150.01), "COMPANY", date(2007, 1, 1)),
            (8, 1, ("Q", " f", -1, 150.01), "COMPANY", date(2007, 1, 1))]
    t = spark.createDataFrame(rows, TICKETS)
    stats = as_dicts(ticket_statistics(t, ["flight_num"]), "flight_num")[1]
    assert stats["gender_counts"] == {" f": 2}
    assert stats["revenue_counts"] == {"High": 1, "Medium": 2}
    assert stats["age_counts"] == {"Child": 2}
    assert stats["payer_counts"] == {"COMPANY": 2}
    bands = {r.ticket_id: (r.age_band, r.revenue_band) for r in passenger_bands(t).collect()}
    assert bands == {7: (None, "High"), 8: ("Child", "Medium")}
    rules = sorted((r.ticket_id, r.rule, r.value) for r in ticket_violations(t).collect())
    assert rules == [(7, "age", None), (7, "gender", None), (7, "payer", None), (7, "revenue", "NaN"),
                     (8, "age", "-1"), (8, "gender", " f"), (8, "payer", "COMPANY"), (8, "repeated", "2")]


def test_merge_laws(spark, sf001):
    t = spark.read.parquet(f"{sf001}/tickets.parquet")
    parts = [ticket_statistics(t.where(F.month("batch_date") % 3 == i), ["flight_num"]) for i in range(3)]
    whole = as_dicts(ticket_statistics(t, ["flight_num"]), "flight_num")
    keys = ["flight_num"]
    left = merge_statistics(merge_statistics(parts[0], parts[1], keys), parts[2], keys)
    right = merge_statistics(parts[2], merge_statistics(parts[1], parts[0], keys), keys)
    assert as_dicts(left, "flight_num") == whole
    assert as_dicts(right, "flight_num") == whole
    empty = parts[0].limit(0)
    assert as_dicts(merge_statistics(parts[0], empty, keys), "flight_num") == as_dicts(parts[0], "flight_num")


def test_folding_survives_stops(spark, sf001, tmp_path):
    stats = spark.read.parquet(f"{sf001}/airport_stats.parquet")
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    root = str(tmp_path / "store")
    for _ in range(3):
        fold_batches(spark, root, stats, tickets, legs, max_batches=2)
    final = fold_batches(spark, root, stats, tickets, legs).table()
    again = fold_batches(spark, root, stats, tickets, legs).table()
    from skyfold.plans.jobs import merge_statistics_tables
    want = as_dicts(merge_statistics_tables(spark, sf001), "origin")
    assert as_dicts(final, "origin") == want
    assert as_dicts(again, "origin") == want


def test_upsert_law(spark, sf001, tmp_path):
    stats = spark.read.parquet(f"{sf001}/airport_stats.parquet")
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    attributed = tickets.join(legs.select("flight_num").distinct(), "flight_num")
    newest = attributed.agg(F.max("batch_date")).first()[0]
    out = upsert_newest_batch(spark, str(tmp_path / "s"), stats, tickets, legs, batch_date=newest)
    assert {r.as_of for r in out.select("as_of").distinct().collect()} == {newest}
    before = as_dicts(stats.drop("as_of"), "origin")
    after = as_dicts(out.drop("as_of"), "origin")
    assert set(before) <= set(after)
    total = lambda d: sum(sum(m.values()) for v in d.values() for m in v.values())
    batch = airport_statistics(tickets.where(F.col("batch_date") == newest), legs)
    assert total(after) == total(before) + total(as_dicts(batch, "origin")) > total(before)
    assert not any(math.isnan(x) for v in after.values() for m in v.values() for x in m.values())


def one_ticket(i, day):
    # Made up for the test.
    return (i, 7, ("Someone", "F", 30, 100.0), "Personal", date(2007, 1, day))


def small_tables(spark, days):
    schema = "ticket_id long, flight_num int, passenger struct<name string, gender string, age smallint, revenue float>, payer string, batch_date date"
    stats = spark.createDataFrame([("AAA", {"F": 5}, {}, {}, {})],
                                  "origin string, gender_counts map<string,bigint>, revenue_counts map<string,bigint>, "
                                  "age_counts map<string,bigint>, payer_counts map<string,bigint>")
    return stats, spark.createDataFrame([one_ticket(i, d) for i, d in enumerate(days)], schema), spark.createDataFrame(
        [(7, "AAA")], "flight_num int, origin string")


def test_new_day_after_a_run_with_nothing_new(spark, tmp_path):
    root = str(tmp_path / "store")
    women = lambda store: {r.origin: r.gender_counts["F"] for r in store.table().collect()}
    stats, tickets, legs = small_tables(spark, [1, 1, 2])
    assert women(fold_batches(spark, root, stats, tickets, legs)) == {"AAA": 8}
    assert women(fold_batches(spark, root, stats, tickets, legs)) == {"AAA": 8}
    stats, tickets, legs = small_tables(spark, [1, 1, 2, 3, 3, 4])
    store = fold_batches(spark, root, stats, tickets, legs)
    assert women(store) == {"AAA": 11}
    history = {str(r.as_of): r.gender_counts["F"] for r in statistics_history(store).collect()}
    assert history == {"2007-01-01": 7, "2007-01-02": 8, "2007-01-03": 10, "2007-01-04": 11}


def test_days_share_the_rows_of_their_counters(spark, tmp_path):
    stats, tickets, legs = small_tables(spark, [1, 1, 2, 3])
    fold_batches(spark, str(tmp_path / "store"), stats, tickets, legs)
    stored = spark.read.parquet(*map(str, (tmp_path / "store" / "data").glob("days-*")))
    assert sorted(r.dimension for r in stored.collect()) == sorted(STAT_MAPS)


def test_a_stop_leaves_no_day_applied_without_an_earlier_one(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    stats, tickets, legs = small_tables(spark, [1, 1, 2, 3, 31])
    history = lambda store: {str(r.as_of): r.gender_counts["F"] for r in statistics_history(store).collect()}
    with monkeypatch.context() as stop:
        stop.setattr(CommitLog, "publish_all", lambda log, units: [log.publish(u, p) for u, p in units.items() if u != "2007-01-02"])
        store = fold_batches(spark, root, stats, tickets, legs)
    assert history(store) == {"2007-01-01": 7} and store.table().first().gender_counts == {"F": 7}
    store = fold_batches(spark, root, stats, tickets, legs)
    assert history(store) == {"2007-01-01": 7, "2007-01-02": 8, "2007-01-03": 9, "2007-01-31": 10}
    assert store.table().first().gender_counts == {"F": 10}


def test_stream_keeps_a_day_that_arrives_in_two_files(spark, tmp_path):
    stats, tickets, legs = small_tables(spark, [1, 1, 1])
    args = (spark, str(tmp_path / "in"), tickets.schema, stats, legs, str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    tickets.where("ticket_id = 0").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    assert stream_airport_statistics(*args).first().gender_counts == {"F": 6}
    tickets.where("ticket_id > 0").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    assert stream_airport_statistics(*args).first().gender_counts == {"F": 8}


def test_publishing_reports_storage_errors(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "log"))
    assert log.publish("a", {"data": None}) and not log.publish("a", {"data": "other"})
    assert log.committed() == {"a": {"data": None}}
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception):
        CommitLog(spark, str(tmp_path / "file")).publish("a", {})


def test_no_history_before_the_first_batch(spark, tmp_path):
    stats, tickets, legs = small_tables(spark, [1])
    store = fold_batches(spark, str(tmp_path / "store"), stats, tickets.limit(0), legs)
    assert statistics_history(store).count() == 0 and store.table().count() == 1


def test_days_are_attributed_without_a_row_per_ticket_and_origin(spark):
    _, tickets, _ = small_tables(spark, [1, 1, 2, 31])
    tickets = tickets.unionAll(tickets.selectExpr("ticket_id + 10", "CAST(null AS int)", "passenger", "payer", "batch_date"))
    tickets = tickets.unionAll(tickets.selectExpr("ticket_id + 20", "flight_num + 1", "named_struct('name', passenger.name, 'gender', CAST(null AS string), 'age', passenger.age, 'revenue', passenger.revenue)", "payer", "batch_date"))
    legs = spark.range(3000).selectExpr("CAST(id % 1500 + 5 AS int) AS flight_num", "IF(id = 3, null, concat('A', id % 7)) AS origin")
    got = airport_statistics_long_by_batch(tickets, legs)
    want = statistics_long(tickets, ["batch_date", "flight_num"]).join(legs.distinct(), "flight_num").groupBy(
        "batch_date", "origin", "dimension", "key").agg(F.sum("n").alias("n"))
    rows = lambda df: sorted(map(str, df.select("batch_date", "origin", "dimension", "key", "n").collect()))
    assert rows(got) == rows(want) and got.count() > 20
    assert "Inner" not in got._jdf.queryExecution().optimizedPlan().toString()
