"""Records of several datasets linked by case number, each case counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import arrest_flag, percent


def case_number(column: str) -> Column:
    """A case number as given; an empty one is none."""
    return F.when(F.col(column) != "", F.col(column))


def clearance(victims: DataFrame, incidents: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per kind of victimisation the cases, those with an incident, and those of them with an arrest.

    A case has an arrest if any of its incident rows says so or a booking names it. Victims are
    reduced to one row for each kind and case before they meet the other tables, which are reduced
    to one row for each case.
    """
    kinds = victims.groupBy(F.col("VICTIMIZATION").alias("victimization"), case_number("CASE_NUMBER").alias("case")) \
        .agg(F.count("*").alias("victims"))
    known = incidents.groupBy(case_number("Case_Number").alias("case")).agg(F.max(arrest_flag("Arrest")).alias("arrest"))
    booked = bookings.select(case_number("CASE_NUMBER").alias("case")).distinct().withColumn("booked", F.lit(True))
    cases = kinds.join(known, "case", "left").join(booked, "case", "left")
    matched = F.col("arrest").isNotNull()
    return cases.groupBy("victimization").agg(
        F.sum("victims").alias("victims"), F.count("case").alias("cases"), F.count_if(matched).alias("matched_cases"),
        F.count_if(matched & (F.col("arrest") | F.col("booked").isNotNull())).alias("cleared_cases")) \
        .withColumn("clearance_rate", percent("cleared_cases", "matched_cases"))


def serving_totals(incidents: DataFrame, messages: DataFrame) -> DataFrame:
    """Totals and arrests per district over stored incidents and the live ones not stored yet.

    ``messages`` are valid ones with ``_event``. A case counts once, by its latest message, and not
    at all once the stored incidents hold it, so neither a redelivered message nor the next load of
    the export changes what was counted before.
    """
    stored = incidents.groupBy(F.col("District").alias("district")).agg(
        F.count("*").alias("batch_count"), F.count_if(arrest_flag("Arrest")).alias("total_arrests"))
    latest = messages.groupBy(F.col("_event.case_number").alias("case")).agg(F.max_by(
        F.struct(F.col("_event.district").alias("district"), F.col("_event.arrest").alias("arrest")),
        F.struct("timestamp", "partition", "offset")).alias("_event"))
    fresh = latest.join(incidents.select(F.col("Case_Number").alias("case")).distinct(), "case", "left_anti")
    live = fresh.groupBy("_event.district").agg(
        F.count("*").alias("live_count"), F.count_if(arrest_flag("_event.arrest")).alias("total_arrests"))
    both = stored.unionByName(live, allowMissingColumns=True).groupBy("district").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("batch_count", "live_count", "total_arrests")])
    return both.withColumn("total_crimes", F.col("batch_count") + F.col("live_count")).select(
        "district", "batch_count", "live_count", "total_crimes", "total_arrests",
        percent("total_arrests", "total_crimes").alias("arrest_rate"))
