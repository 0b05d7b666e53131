"""Stored alerts: the latest ones, breakdowns, duplicates, store drift, JSON and summaries.

Stored alerts are ``id, district, timestamp, event_count, threshold, severity``. An alert's
identity is everything but ``id``, with a NULL district equal to another NULL district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from blotter.functions.json import is_json_object, iso_local_time, json_object

ALERT_COLUMNS = ["id", "district", "timestamp", "event_count", "threshold", "severity"]
IDENTITY = ["district", "timestamp", "event_count", "threshold", "severity"]

_LOG_SCHEMA = StructType([
    StructField("district", IntegerType(), True),
    StructField("timestamp", StringType(), True),
    StructField("event_count", IntegerType(), True),
    StructField("threshold", IntegerType(), True),
    StructField("severity", StringType(), True),
])


def stored_alerts(alert_rows: DataFrame) -> DataFrame:
    """The stored alert columns with ``timestamp`` as a timestamp in the session zone (UTC)."""
    return alert_rows.select("id", "district", F.col("timestamp").cast("timestamp").alias("timestamp"),
                             "event_count", "threshold", "severity")


def latest_alerts(alerts: DataFrame, k: int = 100) -> DataFrame:
    """The k newest alerts: timestamp descending, then district descending (NULL last), then id
    descending. Stored duplicates are separate rows."""
    return alerts.orderBy(F.desc("timestamp"), F.desc_nulls_last("district"), F.desc("id")).limit(k)


def alerts_by_hour(alerts: DataFrame, k: int = 100) -> DataFrame:
    """``hour, count`` over the k latest alerts; hours without alerts are absent."""
    latest = latest_alerts(alerts, k)
    return latest.groupBy(F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def alerts_by_district(alerts: DataFrame, k: int = 100) -> DataFrame:
    """``district, count`` over the k latest alerts; NULL is a group."""
    latest = latest_alerts(alerts, k)
    return latest.groupBy("district").agg(F.count(F.lit(1)).alias("count"))


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert identity, the stored copy with the smallest id."""
    first = alerts.groupBy(*IDENTITY).agg(F.min("id").alias("id"))
    return first.select(*ALERT_COLUMNS)


def parse_alert_log(log: DataFrame) -> DataFrame:
    """``_id`` and the typed alert fields of each JSON document; NULLs for a non-object."""
    is_object = is_json_object("document")
    parsed = F.when(is_object, F.from_json("document", _LOG_SCHEMA))
    rows = log.select("_id", parsed.alias("_doc"))
    return rows.select(
        "_id",
        F.col("_doc.district").alias("district"),
        F.col("_doc.timestamp").try_cast("timestamp").alias("timestamp"),
        F.col("_doc.event_count").alias("event_count"),
        F.col("_doc.threshold").alias("threshold"),
        F.col("_doc.severity").alias("severity"),
    )


def reconcile(alerts: DataFrame, logged: DataFrame) -> DataFrame:
    """Identities whose number of copies differs between the table and the log.

    Both sides are tagged and grouped together, which is one shuffle and treats NULL districts
    as equal.
    """
    table = alerts.select(*IDENTITY, F.lit(True).alias("_in_table"))
    log = logged.select(*IDENTITY, F.lit(False).alias("_in_table"))
    counts = table.unionByName(log).groupBy(*IDENTITY).agg(
        F.count_if(F.col("_in_table")).alias("table_count"),
        F.count_if(~F.col("_in_table")).alias("log_count"))
    return counts.filter(F.col("table_count") != F.col("log_count"))


def alert_json(alerts: DataFrame) -> DataFrame:
    """``id, value``: each alert as the JSON message sent to the alert topic and log."""
    return alerts.select("id", json_object({
        "district": F.col("district"),
        "timestamp": iso_local_time("timestamp"),
        "event_count": F.col("event_count"),
        "threshold": F.col("threshold"),
        "severity": F.col("severity"),
    }).alias("value"))


def alert_summary(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """One row: alerts in the table, documents in the log, and the newest alert's district
    (the greatest district among alerts tied on the latest time)."""
    table = alerts.select(F.lit(True).alias("_in_table"), "district", "timestamp")
    docs = log.select(F.lit(False).alias("_in_table"),
                      F.lit(None).cast("int").alias("district"),
                      F.lit(None).cast("timestamp").alias("timestamp"))
    both = table.unionByName(docs)
    in_table = F.col("_in_table")
    return both.agg(
        F.count_if(in_table).alias("total_alerts"),
        F.count_if(~in_table).alias("logged_alerts"),
        F.max_by(F.when(in_table, F.col("district")),
                 F.when(in_table, F.struct("timestamp", "district"))).alias("latest_district"),
    )
