"""Grouped counts, arrest rates, rankings and the district correlation.

Every grouped aggregate keeps NULL as a group of its own, and every count includes repeated
rows. Aggregates run as partial (map-side) plus final aggregation, so a hot key costs one
partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import arrest_flag, percent, percent_decimal


def count_by(df: DataFrame, key: str, alias: str | None = None, count_name: str = "count") -> DataFrame:
    """Rows per value of ``key`` as given (case and white space matter)."""
    out = df.groupBy(F.col(key).alias(alias or key)).agg(F.count(F.lit(1)).alias(count_name))
    return out


def rate_by(df: DataFrame, keys: Sequence[str | Column], arrest: str = "Arrest",
            total: str = "total", arrests: str = "arrests", rate: str = "arrest_rate",
            scale: int | None = 2, decimal: tuple[int, int] | None = None,
            flag_is_text: bool = True) -> DataFrame:
    """Rows, arrests and arrest percentage per group.

    An arrest is the exact text 'true' when ``flag_is_text``, else a boolean column. The rate is
    arrests / total × 100 rounded half up (``scale``), or a decimal when ``decimal`` is given.
    """
    flag = arrest_flag(arrest) if flag_is_text else F.coalesce(F.col(arrest), F.lit(False))
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(flag).alias(arrests),
    )
    if decimal is not None:
        value = percent_decimal(arrests, total, *decimal)
    else:
        value = percent(arrests, total, scale)
    return grouped.withColumn(rate, value)


def min_support(df: DataFrame, n: int, total: str = "total") -> DataFrame:
    """Groups with more than ``n`` rows (a HAVING on the group total)."""
    return df.filter(F.col(total) > n)


def over_threshold(df: DataFrame, threshold: int, inclusive: bool = True,
                   count: str = "event_count") -> DataFrame:
    """Rows whose ``count`` reaches ``threshold`` (``>=``), or exceeds it when not inclusive."""
    c = F.col(count)
    return df.filter(c >= threshold if inclusive else c > threshold)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order``; Spark plans this as a per-task top-k and one merge."""
    return df.orderBy(*order).limit(k)


def pearson(df: DataFrame, x: str, y: str, name: str = "pearson") -> DataFrame:
    """Pearson's r: sample covariance over the product of sample standard deviations.

    NULL with fewer than two rows or when either column is constant.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd)).alias(name)
    )
