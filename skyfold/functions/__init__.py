"""Column expressions shared by the operators."""

from skyfold.functions.bands import age_band, revenue_band
from skyfold.functions.parsing import (
    INT_FIELDS,
    ONTIME_FIELDS,
    calendar_date,
    decode_status,
    strict_int,
)

__all__ = [
    "INT_FIELDS",
    "ONTIME_FIELDS",
    "age_band",
    "calendar_date",
    "decode_status",
    "revenue_band",
    "strict_int",
]
