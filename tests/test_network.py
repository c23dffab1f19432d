"""Network reports against solvers that take one airport or leg at a time."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest

from skyfold.operators.network import earliest_arrivals, pagerank
from skyfold.plans import jobs


def exact_pagerank(routes):
    names = sorted({x for r in routes for x in r})
    n, flown = len(names), Counter(routes)
    out = Counter(u for u, _ in routes)
    step = np.full((n, n), 1 / n)  # airports without departures lead everywhere
    for i, u in enumerate(names):
        if out[u]:
            step[:, i] = [flown[u, v] / out[u] for v in names]
    ranks = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    return dict(zip(names, ranks))


ROUTES = [("AAA", "BBB")] * 7 + [("bbb", "CCC"), ("CCC", "aaa"), ("AAA", "DDD"), ("EEE", "EEE"), ("FFF", "AAA")]


@pytest.mark.parametrize("routes", [ROUTES, ROUTES * 3, [("AAA", "BBB")], [("AAA", "AAA")]])
def test_pagerank_of_small_graphs(spark, routes):
    got = {r.airport: r for r in pagerank(spark.createDataFrame(routes, "origin string, dest string")).collect()}
    capitals = [(u.upper(), v.upper()) for u, v in routes]
    want = exact_pagerank(capitals)
    assert got.keys() == want.keys() and abs(sum(r.pagerank for r in got.values()) - 1) < 1e-9
    for name, rank in want.items():
        assert abs(got[name].pagerank / rank - 1) < 1e-4
        assert (got[name].departures, got[name].arrivals) == (sum(u == name for u, _ in capitals), sum(v == name for _, v in capitals))


def test_pagerank_of_all_airports(spark, sf001):
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet").select("origin", "dest").collect()
    want = exact_pagerank([(r.origin.upper(), r.dest.upper()) for r in legs])
    got = {r.airport: r.pagerank for r in jobs.airport_pagerank(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(abs(got[a] / want[a] - 1) < 1e-4 for a in want)


def test_pagerank_without_legs(spark):
    assert pagerank(spark.createDataFrame([], "origin string, dest string")).collect() == []


def test_shared_numbers_are_close(spark, sf001):
    numbers = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/flight_legs.parquet").select("origin", "flight_num").collect():
        numbers[r.origin.upper()].add(r.flight_num)
    got = {(r.airport_a, r.airport_b): r for r in jobs.shared_flight_numbers(spark, sf001).collect()}
    assert got.keys() == set(combinations(sorted(numbers), 2))
    for (a, b), r in got.items():
        both, total = len(numbers[a] & numbers[b]), len(numbers[a] | numbers[b])
        assert abs(r.shared_estimate - both) <= 0.05 * total and abs(r.total_estimate - total) <= 0.05 * total
        assert r.shared_estimate <= r.total_estimate


def searched(legs):
    """Earliest arrivals by relaxing all legs of a day until nothing changes, one origin after the other."""
    days = defaultdict(list)
    for r in legs:
        days[r.flight_date].append((r.origin.upper(), r.dest.upper(), r.departure_ts, r.arrival_ts))
    out = {}
    for day, flown in days.items():
        for start in {u for u, *_ in flown}:
            at, changed = {start: datetime.min}, True
            while changed:
                changed = False
                for u, v, leaves, arrives in flown:
                    if u in at and at[u] <= leaves and arrives < at.get(v, datetime.max):
                        at[v], changed = arrives, True
            for end, arrives in at.items():
                if end != start:
                    direct = any((u, v, a) == (start, end, arrives) for u, v, _, a in flown)
                    out[day, start, end] = arrives, direct
    return out


def test_changing_planes(spark):
    d, schema = date(2007, 5, 1), "flight_date date, dep_time int, arr_time int, crs_elapsed int, origin string, dest string, cancelled string"
    rows = [(d, 800, 1, 60, "A", "B", "OnTime"), (d, 900, 1, 60, "b", "C", "OnTime"), (d, 700, 1, 300, "A", "C", "OnTime"),
            (d, 859, 1, 1, "B", "D", "OnTime"), (d, 900, -1, 5, "B", "E", "OnTime"), (d, 900, 1, 5, "B", "F", "Cancel"),
            (d, None, 1, 5, "A", "G", "OnTime"), (date(2007, 5, 2), 1200, 1, 5, "C", "H", "OnTime")]
    got = {(r.origin, r.dest): (r.arrival_ts.hour, r.direct) for r in earliest_arrivals(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("A", "B"): (9, True), ("A", "C"): (10, False), ("B", "C"): (10, True), ("B", "D"): (9, True), ("C", "H"): (12, True)}
