"""Passenger bands used by the ticket statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands (upper bounds inclusive): Child <= 12 < Young <= 20 < Adult <= 65 < Elder.
AGE_BANDS = (("Child", 12), ("Young", 20), ("Adult", 65))
AGE_TOP_BAND = "Elder"

# Revenue bands (upper bounds inclusive): Low <= 150 < Medium <= 300 < High.
REVENUE_BANDS = (("Low", 150.0), ("Medium", 300.0))
REVENUE_TOP_BAND = "High"


def age_band(age: Column) -> Column:
    """Child, Young, Adult or Elder; NULL for a NULL age. Negative ages are Child."""
    expr = None
    for name, upper in AGE_BANDS:
        expr = F.when(age <= upper, F.lit(name)) if expr is None else expr.when(age <= upper, F.lit(name))
    return expr.when(age > AGE_BANDS[-1][1], F.lit(AGE_TOP_BAND))


def revenue_band(revenue: Column) -> Column:
    """Low, Medium or High; NULL for a NULL revenue; NaN is High.

    Bounds compare the stored float value, so a float 150.01 is Medium.
    """
    expr = F.when(F.isnan(revenue), F.lit(REVENUE_TOP_BAND))
    for name, upper in REVENUE_BANDS:
        expr = expr.when(revenue <= F.lit(upper).cast("float"), F.lit(name))
    return expr.when(revenue.isNotNull(), F.lit(REVENUE_TOP_BAND))
