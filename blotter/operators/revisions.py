"""Incident revisions and ordered samples of the export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.sources.tables import INCIDENT_COLUMNS


def current_versions(df: DataFrame, key: str | Sequence[str] = "ID", revised: str = "Updated_On") -> DataFrame:
    """One row per ``key``, a column or several: the latest revision time, NULL oldest; ties go to the row whose
    values are greatest column by column in table order, NULL lowest.

    This is one ``max`` over a struct per key, which aggregates partially on each task before
    the shuffle, so a key with many revisions costs one row per task.
    """
    columns = [c for c in df.columns]
    version = F.struct(parse_time(revised).alias("_revised"), *[F.col(c) for c in columns])
    keys = [key] if isinstance(key, str) else key
    latest = df.groupBy(*keys).agg(F.max(version).alias("_v"))
    return latest.select(*[c if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])


def merge_revisions(stored: DataFrame | None, incoming: DataFrame, key: str = "ID") -> DataFrame:
    """The stored table after an upsert of ``incoming`` under the same rule; idempotent."""
    incoming = incoming.select(*INCIDENT_COLUMNS)
    combined = incoming if stored is None else stored.select(*INCIDENT_COLUMNS).unionByName(incoming)
    return current_versions(combined, key)


def head_sample(df: DataFrame, n: int = 50_000) -> DataFrame:
    """The first n rows by incident time (NULL last), then ID, then the other columns as
    strings with NULL first.

    Instead of shipping every task's top n to one merge task, the sample first finds the
    earliest day by which n dated rows have occurred (from per-day counts) and keeps only rows
    up to that day; rows of later days cannot be among the first n.
    """
    columns = list(df.columns)
    timed = df.withColumn("_ts", parse_time("Date")).withColumn("_day", F.to_date("_ts"))
    daily = timed.filter(F.col("_day").isNotNull()).groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    cumulative = daily.withColumn("_upto", F.sum("_n").over(Window.orderBy("_day")))
    cutoff = cumulative.filter(F.col("_upto") >= n).agg(F.min("_day").alias("_cut"))
    cut = cutoff.scalar()
    kept = timed.filter(cut.isNull() | (F.col("_day") <= cut))
    others = [c for c in columns if c != "ID"]
    ordered = kept.orderBy(F.asc_nulls_last("_ts"), F.asc_nulls_first("ID"),
                           *[F.asc_nulls_first(c) for c in others])
    return ordered.limit(n).select(*columns)
