"""Batch jobs over the incident topic's records: decoding, classification, keys, running and
trailing counts, and the burst rule both by reported incident time and by arrival time (the
batch truth for the live detector). Redelivered copies (same topic, partition and offset) count
once throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.operators.bursts import alert_record, burst_alerts
from blotter.operators.windows import SECOND_US, running_count, trailing_count
from blotter.plans.bursts import burst_oracle_sql
from blotter.sources import topic as tp
from blotter.sources.tables import read_table

ARRIVAL_ORDER = ["partition", "offset"]


def _records(spark: SparkSession, base: str) -> DataFrame:
    records = read_table(spark, base, "crime_topic")
    return records.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def decode_event_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its eight event fields and a corrupt flag."""
    return tp.decode_messages(_records(spark, base))


MESSAGES_SQL = """msg AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts,
         CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
              THEN try(decode(value)) END AS doc
  FROM crime_topic)"""

_FIELDS = ["case_number", "date", "block", "primary_type", "district", "arrest", "latitude",
           "longitude"]

DECODE_EVENT_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT "partition", "offset", ts AS "timestamp",
       {", ".join(f"json_extract_string(doc, '$.{f}') AS {f}" for f in _FIELDS)},
       doc IS NULL AS corrupt
FROM msg
"""


def classify_event_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every record labelled ok, malformed or parse_error."""
    return tp.classify_messages(_records(spark, base))


STATUS_SQL = """CASE WHEN doc IS NULL THEN 'parse_error'
            WHEN coalesce(json_extract_string(doc, '$.case_number'), '') = ''
              OR coalesce(json_extract_string(doc, '$.district'), '') = '' THEN 'malformed'
            ELSE 'ok' END"""

CLASSIFY_EVENT_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT "partition", "offset", ts AS "timestamp", {STATUS_SQL} AS status FROM msg
"""

_DISTINCT = """dmsg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM msg)"""


def key_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Distinct JSON-object records with their district key ('000' when absent or null)."""
    keyed = tp.keyed_messages(_records(spark, base))
    return tp.once(keyed, ["partition", "offset", "timestamp", "district_key"]).drop("topic")


KEY_BY_DISTRICT_SQL = f"""
WITH {MESSAGES_SQL}, {_DISTINCT}
SELECT "partition", "offset", ts AS "timestamp",
       coalesce(json_extract_string(doc, '$.district'), '000') AS district_key
FROM dmsg WHERE doc IS NOT NULL
"""


def running_district_count(spark: SparkSession, base: str) -> DataFrame:
    """Valid distinct messages numbered within their district in arrival order."""
    valid = tp.valid_messages(_records(spark, base))
    timed = tp.once(valid, ["partition", "offset", "timestamp", "district_key"]) \
        .withColumn("_us", F.unix_micros("timestamp"))
    counted = running_count(timed, "district_key", "_us", ARRIVAL_ORDER)
    return counted.select("partition", "offset", "timestamp", "district_key", "event_count")


RUNNING_DISTRICT_COUNT_SQL = f"""
WITH {MESSAGES_SQL}, {_DISTINCT},
v AS (SELECT *, json_extract_string(doc, '$.district') AS district_key FROM dmsg WHERE {STATUS_SQL} = 'ok')
SELECT "partition", "offset", ts AS "timestamp", district_key,
       row_number() OVER (PARTITION BY district_key ORDER BY ts, "partition", "offset") AS event_count
FROM v
"""


def _keyed_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """JSON-object records keyed by district, copies still present: the windows below drop
    them inside their own shuffle (``distinct_rows``)."""
    keyed = tp.keyed_messages(_records(spark, base))
    return keyed.select("topic", "partition", "offset", "timestamp", "district_key",
                        F.col("_event.date").alias("_date"), F.unix_micros("timestamp").alias("_us"))


def trailing_district_count(spark: SparkSession, base: str, window_s: int = 60) -> DataFrame:
    """For every distinct JSON-object message, its district's messages in the trailing window
    of arrival time, itself included; ties at the same instant count up to itself."""
    counted = trailing_count(_keyed_arrivals(spark, base), "district_key", "_us", ARRIVAL_ORDER,
                             window_s * SECOND_US, distinct_rows=True)
    return counted.select("partition", "offset", "timestamp", "district_key", "event_count")


TRAILING_DISTRICT_COUNT_SQL = f"""
WITH {MESSAGES_SQL}, {_DISTINCT},
k AS (SELECT *, coalesce(json_extract_string(doc, '$.district'), '000') AS district_key, epoch_us(ts) AS us
      FROM dmsg WHERE doc IS NOT NULL)
SELECT "partition", "offset", ts AS "timestamp", district_key,
       row_number() OVER (PARTITION BY district_key ORDER BY us, "partition", "offset")
       - count(*) OVER (PARTITION BY district_key ORDER BY us
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 60000000 PRECEDING) AS event_count
FROM k
"""


def event_time_burst_alerts(spark: SparkSession, base: str, window_s: int = 60,
                            threshold: int = 5, cooldown_s: int = 10) -> DataFrame:
    """The burst rule on topic messages by their reported incident time (the ``date`` field),
    ties ordered by arrival; messages whose date does not parse are skipped."""
    keyed = _keyed_arrivals(spark, base).withColumn("ts", parse_time(F.col("_date")))
    timed = keyed.filter(F.col("ts").isNotNull()).select(
        "district_key", "ts", F.unix_micros("ts").alias("_t"), F.col("_us").alias("_arrival"),
        "topic", "partition", "offset")
    alerts = burst_alerts(timed, "district_key", "_t", ["_arrival", "partition", "offset"],
                          window_s * SECOND_US, threshold, cooldown_s * SECOND_US,
                          distinct_rows=True)
    return alert_record(alerts, "district_key", "ts", threshold)


_EVENT_TIMED = f"""{MESSAGES_SQL}, {_DISTINCT},
timed AS (
  SELECT coalesce(json_extract_string(doc, '$.district'), '000') AS k, ts AS arrival, "partition", "offset",
         CASE WHEN regexp_full_match(json_extract_string(doc, '$.date'),
                                     '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
              THEN try_strptime(json_extract_string(doc, '$.date'), '%m/%d/%Y %I:%M:%S %p') END AS ts
  FROM dmsg WHERE doc IS NOT NULL)"""

EVENT_TIME_BURST_ALERTS_SQL = burst_oracle_sql(
    _EVENT_TIMED, 'epoch_us(arrival), "partition", "offset"', 60 * SECOND_US, 5, 10 * SECOND_US)


def arrival_burst_alerts(spark: SparkSession, base: str, window_s: int = 60, threshold: int = 5,
                         cooldown_s: int = 10) -> DataFrame:
    """The live detector's rule replayed in batch over the topic's arrival times: the alerts
    the streaming detector must produce, used to backfill or audit it."""
    keyed = _keyed_arrivals(spark, base).drop("_date")
    alerts = burst_alerts(keyed, "district_key", "_us", ARRIVAL_ORDER, window_s * SECOND_US,
                          threshold, cooldown_s * SECOND_US, distinct_rows=True)
    return alert_record(alerts, "district_key", "timestamp", threshold)


_ARRIVAL_TIMED = f"""{MESSAGES_SQL}, {_DISTINCT},
timed AS (SELECT coalesce(json_extract_string(doc, '$.district'), '000') AS k, ts, "partition", "offset"
          FROM dmsg WHERE doc IS NOT NULL)"""

ARRIVAL_BURST_ALERTS_SQL = burst_oracle_sql(
    _ARRIVAL_TIMED, '"partition", "offset"', 60 * SECOND_US, 5, 10 * SECOND_US)


def arrival_trailing_alerts_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """The burst alerts that the topic's messages raise, per district and hour of day: when a desk
    has to expect them."""
    return arrival_burst_alerts(spark, base).groupBy(
        "district_key", "district", F.hour("timestamp").alias("hour")).agg(F.count("*").alias("count"))


ARRIVAL_TRAILING_ALERTS_BY_HOUR_SQL = f"""
SELECT district_key, district, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS count
FROM ({ARRIVAL_BURST_ALERTS_SQL}) GROUP BY ALL
"""
