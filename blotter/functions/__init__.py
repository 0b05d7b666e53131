"""Column expressions shared by every job. All of them are built-in Spark expressions."""

from blotter.functions.times import INCIDENT_TIME_FORMAT, calendar_parts, parse_time
from blotter.functions.values import (
    arrest_flag,
    district_int,
    finite_double,
    is_finite_double,
    key_or_default,
    percent,
    percent_decimal,
    safe_ratio,
    text_double,
)

__all__ = [
    "INCIDENT_TIME_FORMAT",
    "arrest_flag",
    "calendar_parts",
    "district_int",
    "finite_double",
    "is_finite_double",
    "key_or_default",
    "parse_time",
    "percent",
    "percent_decimal",
    "safe_ratio",
    "text_double",
]
