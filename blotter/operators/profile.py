"""Profiles of text columns: missing, padded and unreadable values, and the commonest ones."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, forms: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per column of ``df``, all of them texts; none for a table without rows.

    ``forms`` tells for some columns whether a value is readable. Blanks are empty or hold only
    spaces; they are neither padded nor unreadable. Every column is read and counted by value on its own,
    with most of it done before the shuffle, so a task holds values of one column at a time. Everything
    else looks at distinct values.
    """
    return reduce(DataFrame.union, [_profile(df, c, forms.get(c)) for c in df.columns])


def _profile(df: DataFrame, column: str, form: Callable[[Column], Column] | None) -> DataFrame:
    value, n = F.col("value"), F.col("n")
    counts = df.select(F.col(f"`{column}`").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    blank = F.trim(value) == ""
    readable = F.coalesce(form(value), F.lit(False)) if form else F.lit(True)

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    top = F.min(F.when(~blank, F.struct((-n).alias("n"), value.alias("value"))))
    return counts.agg(
        rows(value.isNull()).alias("nulls"), rows(blank).alias("blanks"),
        rows(~blank & (F.trim(value) != value)).alias("padded"), rows(~blank & ~readable).alias("unreadable"),
        F.count("value").alias("distinct_values"), top.alias("top")).filter("nulls IS NOT NULL").select(
        F.lit(column).alias("column_name"), "nulls", "blanks", "padded", "unreadable", "distinct_values",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))
