"""Typed values from export text: flags, district numbers, coordinates and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits only, so '8.0' and '' are not integers.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Decimal or scientific number, or the special values NaN and Infinity. Spark's cast alone also
# accepts Java literals such as '1d' or '0x1p3', which are not numbers in the export.
_DOUBLE_TEXT = (
    r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|[+-]?(?i:inf|infinity)|(?i:nan))\s*$"
)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arrest_flag(text: Column | str) -> Column:
    """True only for the exact text ``'true'``; anything else, NULL included, is false."""
    return as_col(text).eqNullSafe(F.lit("true"))


def district_int(text: Column | str) -> Column:
    """District text as an integer, surrounding white space ignored ('008' is 8, '8.0' is NULL)."""
    trimmed = F.btrim(as_col(text), F.lit(" \t\r\n\x0b\x0c"))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))


def text_double(text: Column | str) -> Column:
    """Number text as a double, else NULL. 'NaN' and 'Infinity' parse as those values."""
    c = as_col(text)
    return F.when(c.rlike(_DOUBLE_TEXT), F.trim(c).try_cast("double"))


def is_finite_double(value: Column) -> Column:
    """Non-NULL, not NaN and not infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def finite_double(text: Column | str) -> Column:
    """Number text as a finite double, else NULL (NaN and infinities are rejected)."""
    d = text_double(text)
    return F.when(is_finite_double(d), d)


def key_or_default(key: Column | str, default: str = "000") -> Column:
    """The grouping key as given, or ``default`` when it is NULL."""
    return F.coalesce(as_col(key), F.lit(default))


def safe_ratio(k: Column | str, n: Column | str) -> Column:
    """k / n as a double, NULL when n is zero or NULL."""
    return F.try_divide(as_col(k).cast("double"), as_col(n).cast("double"))


def percent(k: Column | str, n: Column | str, scale: int | None = 2) -> Column:
    """k / n × 100, rounded half up to ``scale`` places from the double value (None: unrounded).

    The order of operations is kept: 23 of 160 gives 14.37, not 14.38.
    """
    value = safe_ratio(k, n) * F.lit(100)
    return value if scale is None else F.round(value, scale)


def percent_decimal(k: Column | str, n: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """The rounded percentage as ``decimal(precision, scale)``."""
    return percent(k, n, scale).cast(f"decimal({precision},{scale})")
