"""Fuel cost over records spread across months, under both price-month conventions."""

from datetime import date, datetime

import pytest

from skyfold.operators.fuel import cheapest_month, fuel_cost, min_cost_ranking
from skyfold.operators.legs import average_distance

RECORDS = [
    (date(1987, 10, 14), "SAN", 447), (date(1987, 10, 13), "SAN", 10885), (date(1988, 11, 14), "SAN", 447),
    (date(1987, 10, 13), "SFO", 330), (date(1988, 11, 13), "SFO", 330),
]


@pytest.mark.parametrize("base, months", [(1, (10, 11)), (0, (9, 10))])
def test_costs(spark, base, months):
    records = spark.createDataFrame(RECORDS, "flight_date date, origin string, distance int")
    published = datetime(1990, 1, 1)
    prices = spark.createDataFrame([(1987, months[0], 0.25, published), (1988, months[1], 1.5, published)],
                                   "year int, month int, price double, published_at timestamp_ntz")
    monthly = {(r.origin, r.year): r.cost for r in fuel_cost(records, prices, price_month_base=base).collect()}
    assert monthly == {("SAN", 1987): 2833.0, ("SAN", 1988): 670.5, ("SFO", 1987): 82.5, ("SFO", 1988): 495.0}
    best = {r.origin: (r.year, r.month) for r in cheapest_month(fuel_cost(records, prices, price_month_base=base)).collect()}
    assert best == {"SAN": (1988, 11), "SFO": (1987, 10)}
    ranked = [(r.origin, r.min_cost, r.rank) for r in min_cost_ranking(fuel_cost(records, prices, price_month_base=base)).collect()]
    assert ranked == [("SFO", 82.5, 1), ("SAN", 670.5, 2)]


def test_average_distance(spark):
    records = spark.createDataFrame(RECORDS, "flight_date date, origin string, distance int")
    got = {r.origin: r.avg_distance for r in average_distance(records).collect()}
    assert got["SFO"] == 330.0 and got["SAN"] == pytest.approx(3926.3333333333335)
    as_float = {r.origin: r.avg_distance for r in average_distance(records, dtype="float").collect()}
    assert as_float["SAN"] == pytest.approx(3926.333251953125)


def test_no_gap_between_neighbouring_months(spark):
    from skyfold.operators.fuel import price_gaps

    gaps = lambda months: sorted(tuple(r) for r in price_gaps(spark.createDataFrame([(2007, m) for m in months], "year int, month int")).collect())
    assert gaps([5]) == gaps([5, 6]) == []
    assert gaps([5, 8]) == [(2007, 6), (2007, 7)]
