"""Delay periods, fair carrier delays and column dependencies against plain versions."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from skyfold.operators.delays import adjusted_delays, steady_periods
from skyfold.operators.quality import dedupe_legs
from skyfold.plans import jobs


def split(delays):
    """Lengths of the steady periods of a series, by the rule written out."""
    n, mean = len(delays), sum(delays) / len(delays)
    spread = math.sqrt(sum((d - mean) ** 2 for d in delays) / n)
    sums = [abs(sum(delays[:t]) - t * mean) for t in range(1, n)]
    if n < 2 or len(set(delays)) == 1 or max(sums) <= 1.63 * spread * math.sqrt(n):
        return [n]
    cut = next(t for t, s in enumerate(sums, 1) if s >= max(sums) - 1e-9)
    return split(delays[:cut]) + split(delays[cut:])


def test_steady_periods():
    rng = np.random.default_rng(3)
    for _ in range(300):
        levels = rng.choice([0, 5, 12, -8], rng.integers(1, 5))
        values = np.concatenate([rng.normal(level, 2, rng.integers(1, 40)).round(1) for level in levels])
        assert [b - a for a, b in steady_periods(values)] == split(values.tolist())
    assert steady_periods(np.array([0.1] * 50)) == [(0, 50)]
    assert [b - a for a, b in steady_periods(np.array([1.0] * 30 + [9.0] * 30))] == [30, 30]


def test_route_delay_periods(spark, sf001):
    months = defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(f"{sf001}/delay_archive.parquet").collect():
        if r.legs > 0 and r.delay_minutes is not None:
            total = months[r.origin.upper(), r.dest.upper(), r.year, r.month]
            total[0] += r.delay_minutes
            total[1] += r.legs
    routes = defaultdict(list)
    for (a, b, year, month), (delay, legs) in sorted(months.items()):
        routes[a, b].append((year, month, delay / legs))
    want = []
    for (a, b), series in routes.items():
        at = 0
        for i, n in enumerate(split([d for *_, d in series]), 1):
            want.append((a, b, i, *series[at][:2], n, round(sum(d for *_, d in series[at:at + n]) / n, 6)))
            at += n
    got = [(*r[:6], round(r.avg_delay, 6)) for r in jobs.route_delay_periods(spark, sf001).collect()]
    assert sorted(got) == sorted(want) and max(r[2] for r in got) > 1


def test_adjusted_delays(spark, sf001):
    legs = dedupe_legs(spark.read.parquet(f"{sf001}/flight_legs.parquet")).where("arr_delay is not null")
    table = legs.select("carrier", F.upper("origin").alias("origin"), F.floor(F.col("crs_dep_time") / 100).alias("hour"), "arr_delay").toPandas()
    import pandas as pd

    dummies = pd.get_dummies(table[["carrier", "origin", "hour"]].astype(str), dtype=float)
    effects = dict(zip(dummies.columns, np.linalg.lstsq(dummies.to_numpy(), table["arr_delay"].to_numpy(float), rcond=None)[0]))
    own = table["carrier"].map(lambda c: effects[f"carrier_{c}"])
    shift = table["arr_delay"].mean() - own.mean()
    got = jobs.adjusted_carrier_delays(spark, sf001).collect()
    assert {r.carrier for r in got} == set(table["carrier"])
    for r in got:
        mine = table[table["carrier"] == r.carrier]["arr_delay"]
        assert r.legs == len(mine) and abs(r.avg_delay - mine.mean()) < 1e-9
        assert abs(r.adjusted_delay - effects[f"carrier_{r.carrier}"] - shift) < 1e-3
    assert adjusted_delays(legs.limit(0)).collect() == []
