"""Lasting shifts of delays, and delays compared fairly between carriers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A period splits if its summed deviations stray further than chance does in 99 of 100 steady series.
CRITICAL = 1.63
PERIODS = "origin string, dest string, period int, from_year int, from_month int, months bigint, avg_delay double"


def steady_periods(values: np.ndarray, critical: float = CRITICAL) -> list[tuple[int, int]]:
    """Cut a series where its mean shifts: the (start, end) of each steady part, in order.

    A part is cut after the value at which the summed deviations from its mean are
    largest, if they exceed ``critical`` standard deviations times the root of its length.
    """
    done, todo = [], [(0, len(values))]
    while todo:
        start, end = todo.pop()
        part = values[start:end]
        strayed = np.abs(np.cumsum(part - part.mean()))[:-1]
        if len(part) > 1 and part.min() < part.max() and strayed.max() > critical * part.std() * np.sqrt(len(part)):
            # Sums that differ by rounding alone count as equal: the first wins.
            cut = start + 1 + int(np.argmax(strayed >= strayed.max() * (1 - 1e-12)))
            todo += [(cut, end), (start, cut)]
        else:
            done.append((start, end))
    return done


def _route_periods(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["year", "month"], ignore_index=True)
    delay = months["delay"].to_numpy()
    rows = [(months["origin"][a], months["dest"][a], i + 1, months["year"][a], months["month"][a], b - a, delay[a:b].mean())
            for i, (a, b) in enumerate(steady_periods(delay))]
    return pd.DataFrame(rows, columns=["origin", "dest", "period", "from_year", "from_month", "months", "avg_delay"])


def route_delay_periods(archive: DataFrame) -> DataFrame:
    """Divide each route's monthly mean arrival delays into periods of steady delay.

    ``archive`` has one row per month, carrier and route, with its number of legs and
    their summed delay. Months are summed over carriers first, so a route has one row per
    calendar month, however many legs it has. Airport codes compare ignoring case.
    """
    months = archive.where("legs > 0 and delay_minutes is not null").groupBy(
        F.upper("origin").alias("origin"), F.upper("dest").alias("dest"), "year", "month").agg(
        (F.sum("delay_minutes") / F.sum("legs")).alias("delay"))
    return months.groupBy("origin", "dest").applyInPandas(_route_periods, PERIODS)


def adjusted_delays(legs: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay, and what it would be with the same airports and hours as all others.

    Every delay is explained by its carrier, its origin and its scheduled hour of departure,
    with the least squared error. That needs only how often two of these meet and the
    delays summed for each, which Spark counts; the equations have one unknown per
    carrier, airport and hour, so they are solved on the driver. Legs without an arrival
    delay are left out. ``adjusted_delay`` has the same mean over all legs as the delays.
    """
    causes = F.array(F.concat(F.lit("c"), "carrier"), F.concat(F.lit("o"), F.upper("origin")),
                     F.concat(F.lit("h"), F.floor(F.col("crs_dep_time") / 100).cast("string")))
    cells = legs.where("arr_delay is not null").groupBy(causes.alias("causes")).agg(
        F.count("*").alias("legs"), F.sum("arr_delay").alias("delay"))
    met = cells.select(F.explode("causes").alias("a"), "causes", "legs", "delay").select(
        "a", F.explode("causes").alias("b"), "legs", "delay").groupBy("a", "b").agg(F.sum("legs").alias("legs"), F.sum("delay").alias("delay")).toPandas()
    alone = met[met["a"] == met["b"]].set_index("a").sort_index()
    places = {name: i for i, name in enumerate(alone.index)}
    normal = np.zeros((len(places), len(places)))
    normal[met["a"].map(places), met["b"].map(places)] = met["legs"]
    effects = np.linalg.lstsq(normal, alone["delay"].to_numpy(float), rcond=None)[0] if len(places) else np.zeros(0)
    own = alone.assign(effect=effects)[alone.index.str.startswith("c")]
    shift = (own["delay"].sum() - (own["effect"] * own["legs"]).sum()) / max(own["legs"].sum(), 1)
    rows = [(name[1:], int(n), delay / n, float(effect + shift)) for name, n, delay, effect in own[["legs", "delay", "effect"]].itertuples()]
    return legs.sparkSession.createDataFrame(rows, "carrier string, legs bigint, avg_delay double, adjusted_delay double")
