"""Jobs over the stored alerts and the alert document log, as the dashboard uses them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import alerts as al
from blotter.plans.common import default_store
from blotter.operators.counts import top_k
from blotter.plans.reports import stored_rates
from blotter.sources.stores import JdbcStore, ParquetStore
from blotter.session import stage
from blotter.sources.tables import read_table


def _alerts(spark: SparkSession, base: str) -> DataFrame:
    return al.stored_alerts(read_table(spark, base, "alert_rows"))


def latest_alerts(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k newest stored alerts."""
    return al.latest_alerts(_alerts(spark, base), k)


_LATEST = """latest AS (SELECT * FROM alert_rows
           ORDER BY timestamp DESC, district DESC NULLS LAST, id DESC LIMIT 100)"""

LATEST_ALERTS_SQL = f"WITH {_LATEST} SELECT * FROM latest"


def alerts_by_hour(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Alert counts per hour of day over the k latest alerts."""
    return al.alerts_by_hour(_alerts(spark, base), k)


ALERTS_BY_HOUR_SQL = f"""
WITH {_LATEST} SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS count FROM latest GROUP BY 1
"""


def alerts_by_district(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Alert counts per district over the k latest alerts."""
    return al.alerts_by_district(_alerts(spark, base), k)


ALERTS_BY_DISTRICT_SQL = f"""
WITH {_LATEST} SELECT district, count(*) AS count FROM latest GROUP BY 1
"""


def dedupe_stored_alerts(spark: SparkSession, base: str,
                         store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """Rewrite the stored alert table keeping the first stored copy of every alert."""
    store = store or default_store(spark, base)
    store.overwrite(al.dedupe_alerts(_alerts(spark, base)), "alerts")
    return store.read(spark, "alerts")


DEDUPE_STORED_ALERTS_SQL = """
SELECT min(id) AS id, district, timestamp, event_count, threshold, severity
FROM alert_rows GROUP BY district, timestamp, event_count, threshold, severity
"""


def parse_alert_log(spark: SparkSession, base: str) -> DataFrame:
    """The alert document log as typed alert columns."""
    return al.parse_alert_log(read_table(spark, base, "alert_log"))


_PARSED_LOG = """parsed AS (
  SELECT _id,
         CASE WHEN json_valid(document) AND json_type(document) = 'OBJECT' THEN document END AS d
  FROM alert_log),
log AS (
  SELECT _id,
         TRY_CAST(json_extract(d, '$.district') AS INTEGER) AS district,
         TRY_CAST(json_extract_string(d, '$.timestamp') AS TIMESTAMP) AS timestamp,
         TRY_CAST(json_extract(d, '$.event_count') AS INTEGER) AS event_count,
         TRY_CAST(json_extract(d, '$.threshold') AS INTEGER) AS threshold,
         json_extract_string(d, '$.severity') AS severity
  FROM parsed)"""

PARSE_ALERT_LOG_SQL = f"WITH {_PARSED_LOG} SELECT * FROM log"


def reconcile_alert_stores(spark: SparkSession, base: str) -> DataFrame:
    """Alert identities stored a different number of times in the table and in the log."""
    logged = al.parse_alert_log(read_table(spark, base, "alert_log"))
    return al.reconcile(_alerts(spark, base), logged)


RECONCILE_ALERT_STORES_SQL = f"""
WITH {_PARSED_LOG},
tagged AS (SELECT district, timestamp, event_count, threshold, severity, 1 AS t, 0 AS l FROM alert_rows
           UNION ALL
           SELECT district, timestamp, event_count, threshold, severity, 0, 1 FROM log)
SELECT district, timestamp, event_count, threshold, severity,
       sum(t)::BIGINT AS table_count, sum(l)::BIGINT AS log_count
FROM tagged GROUP BY district, timestamp, event_count, threshold, severity
HAVING sum(t) <> sum(l)
"""


def encode_alert_json(spark: SparkSession, base: str) -> DataFrame:
    """``id, value``: stored alerts as JSON messages for the alert topic and the log."""
    return al.alert_json(_alerts(spark, base))


@dataclass
class Dashboard:
    """The dashboard's data: the summary row and its four side tables."""

    summary: DataFrame
    latest: DataFrame
    latest_detail: DataFrame
    by_hour: DataFrame
    by_district: DataFrame
    top_rates: DataFrame


def dashboard(spark: SparkSession, base: str, k: int = 100, detail: int = 10,
              rates: int = 10) -> Dashboard:
    """The dashboard's parts. The k latest alerts are staged once and feed the list, the detail
    view and both breakdowns."""
    alerts = _alerts(spark, base)
    log = read_table(spark, base, "alert_log")
    latest = stage(al.latest_alerts(alerts, k), "latest-alerts")
    rates_table = stored_rates(read_table(spark, base, "crime_records"))
    return Dashboard(
        summary=al.alert_summary(alerts, log),
        latest=latest,
        latest_detail=al.latest_alerts(latest, detail).select("district", "event_count", "timestamp"),
        by_hour=latest.groupBy(F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("count")),
        by_district=latest.groupBy("district").agg(F.count(F.lit(1)).alias("count")),
        top_rates=top_k(rates_table, [F.desc("arrest_rate"), F.asc_nulls_first("crime_type")], rates),
    )


def dashboard_refresh(spark: SparkSession, base: str,
                      store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """Refresh the dashboard: the latest alerts (and 10 in detail), their hourly and district
    breakdowns and the top stored rates are stored as ``dashboard_*`` tables; the summary row
    (alerts in the table, documents in the log, the newest alert's district) is returned."""
    board = dashboard(spark, base)
    store = store or default_store(spark, base)
    for name in ("latest", "latest_detail", "by_hour", "by_district", "top_rates"):
        store.overwrite(getattr(board, name), f"dashboard_{name}")
    return board.summary


DASHBOARD_REFRESH_SQL = """
SELECT (SELECT count(*) FROM alert_rows) AS total_alerts,
       (SELECT count(*) FROM alert_log) AS logged_alerts,
       (SELECT district FROM alert_rows ORDER BY timestamp DESC, district DESC NULLS LAST LIMIT 1)
         AS latest_district
"""
