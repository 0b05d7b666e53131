"""Weeks in which a series jumps far above its own recent level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import stage

BASELINE_WEEKS = 8
LEAST_COUNT = 5
DEVIATIONS = 3


def weekly_spikes(rows: DataFrame, series: list[str], ts: str) -> DataFrame:
    """The weeks whose count exceeds the mean of the ``BASELINE_WEEKS`` weeks before by more than
    ``DEVIATIONS`` standard deviations, and is at least ``LEAST_COUNT``.

    Weeks start on Monday, and those without rows count as 0. Weeks whose baseline would reach back
    before the table's first week aren't judged. Rows without a time are skipped. Only weeks with
    rows are kept and sorted, so a series costs no more than its number of weeks. The test is done in
    whole numbers: a count that exactly equals the limit is no spike.
    """
    week = F.datediff(F.to_date(F.date_trunc("week", ts)), F.lit("1970-01-05").cast("date")) / 7
    weekly = stage(rows.filter(F.col(ts).isNotNull()).groupBy(*series, week.cast("int").alias("week"))
                   .agg(F.count("*").alias("crime_count")), "weekly-counts")
    first = weekly.agg(F.min("week")).first()[0] or 0
    before = Window.partitionBy(*series).orderBy("week").rangeBetween(-BASELINE_WEEKS, -1)
    n = F.lit(BASELINE_WEEKS)
    # Decimals, as the squares of large counts don't fit into a long.
    count = F.col("crime_count").cast("decimal(14,0)")
    total = F.coalesce(F.sum(count).over(before), F.lit(0)).cast("decimal(16,0)")
    squares = F.coalesce(F.sum(count * count).over(before), F.lit(0)).cast("decimal(32,0)")
    judged = weekly.withColumn("_total", total).withColumn("_spread", n * squares - total * total) \
        .withColumn("_above", n * count - F.col("_total"))
    return judged.filter(
        (F.col("week") >= first + BASELINE_WEEKS) & (F.col("crime_count") >= LEAST_COUNT) & (F.col("_above") > 0)
        & (F.col("_above") * F.col("_above") > DEVIATIONS ** 2 * F.col("_spread"))).select(
        *series, F.date_add(F.lit("1970-01-05").cast("date"), F.col("week") * 7).alias("week_start"), "crime_count",
        (F.col("_total").cast("double") / n).alias("baseline_mean"),
        (F.sqrt(F.col("_spread").cast("double")) / n).alias("baseline_deviation"))
