"""Alert rules replayed over the incident export's own times (backfill)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.functions.values import key_or_default
from blotter.operators import bursts as rules
from blotter.operators.bursts import MINUTE_US, alert_record, burst_alerts
from blotter.operators.windows import SECOND_US
from blotter.sources.tables import read_table


def _timed_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Incidents with a parseable time: ``district_key`` (District, '000' when NULL), ``ID``,
    ``ts`` and ``_us`` (microseconds)."""
    df = read_table(spark, base, "crime_records")
    timed = df.select(key_or_default("District").alias("district_key"), F.col("ID"),
                      parse_time("Date").alias("ts"))
    return timed.filter(F.col("ts").isNotNull()).withColumn("_us", F.unix_micros("ts"))


def backfill_burst_alerts(spark: SparkSession, base: str, window_s: int = 60, threshold: int = 5,
                          cooldown_s: int = 10) -> DataFrame:
    """The burst rule over incident times: ``threshold`` or more incidents of a district within
    ``window_s`` seconds, muted for ``cooldown_s`` seconds after each alert."""
    events = _timed_incidents(spark, base)
    alerts = burst_alerts(events, "district_key", "_us", ["ID"], window_s * SECOND_US, threshold,
                          cooldown_s * SECOND_US)
    return alert_record(alerts, "district_key", "ts", threshold)


_TIMED = """timed AS (
  SELECT coalesce(District, '000') AS k, ID,
         CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
              THEN try_strptime(Date, '%m/%d/%Y %I:%M:%S %p') END AS ts
  FROM crime_records)"""


def burst_oracle_sql(timed_cte: str, order: str, window_us: int, threshold: int,
                     cooldown_us: int) -> str:
    """A recursive SQL statement of the burst rule over a CTE ``timed(k, ts, ...)``."""
    return f"""
WITH RECURSIVE {timed_cte},
numbered AS (
  SELECT k, ts, epoch_us(ts) AS us, row_number() OVER (PARTITION BY k ORDER BY epoch_us(ts), {order}) AS rn
  FROM timed WHERE ts IS NOT NULL),
counted AS (
  SELECT *, rn - count(*) OVER (PARTITION BY k ORDER BY us
                                RANGE BETWEEN UNBOUNDED PRECEDING AND {window_us} PRECEDING) AS n
  FROM numbered),
cand AS (SELECT * FROM counted WHERE n >= {threshold}),
fired(k, rn) AS (
  SELECT k, min(rn) FROM cand GROUP BY k
  UNION ALL
  SELECT c.k, min(c.rn)
  FROM fired f JOIN cand p ON p.k = f.k AND p.rn = f.rn
               JOIN cand c ON c.k = f.k AND c.us >= p.us + {cooldown_us}
  GROUP BY c.k)
SELECT c.k AS district_key,
       CASE WHEN regexp_full_match(trim(c.k), '[+-]?[0-9]+') THEN TRY_CAST(trim(c.k) AS INTEGER) END AS district,
       c.ts AS timestamp, CAST(c.n AS INTEGER) AS event_count, {threshold} AS threshold, 'HIGH' AS severity
FROM cand c JOIN fired f USING (k, rn)
"""


BACKFILL_BURST_ALERTS_SQL = burst_oracle_sql(_TIMED, "ID", 60 * SECOND_US, 5, 10 * SECOND_US)


def hopping_alerts(spark: SparkSession, base: str, length_min: int = 5, slide_min: int = 1,
                   threshold: int = 100) -> DataFrame:
    """The configured window rule: more than ``threshold`` incidents of a district in a
    ``length_min``-minute window sliding by ``slide_min`` minutes."""
    events = _timed_incidents(spark, base)
    return rules.hopping_alerts(events, "district_key", "_us", length_min * MINUTE_US,
                          slide_min * MINUTE_US, threshold)


def hopping_oracle_sql(timed_cte: str, length_min: int, threshold: int) -> str:
    """SQL of the hopping-window rule over a CTE ``timed(k, ts)``, with a one-minute slide."""
    return f"""
WITH {timed_cte},
per_minute AS (SELECT k, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS m, count(*) AS n
               FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2),
windows AS (SELECT k, m - b AS s, sum(n) AS event_count
            FROM per_minute, range(0, {length_min}) r(b) GROUP BY 1, 2)
SELECT k AS district_key,
       CASE WHEN regexp_full_match(trim(k), '[+-]?[0-9]+') THEN TRY_CAST(trim(k) AS INTEGER) END AS district,
       make_timestamp(s * 60000000) AS window_start,
       make_timestamp((s + {length_min}) * 60000000) AS timestamp,
       CAST(event_count AS BIGINT) AS event_count, {threshold} AS threshold, 'HIGH' AS severity
FROM windows WHERE event_count > {threshold}
"""


HOPPING_ALERTS_SQL = hopping_oracle_sql(_TIMED, 5, 100)

