"""Streaming jobs over the incident topic, replayed from the topic's records in a folder.

Each job reads ``crime_topic`` from ``base`` as a file stream in the Kafka record layout, runs
until the available records are processed, and returns what its sinks hold. Checkpoints and
outputs live below the shared folder, keyed by job and input, so running a job again resumes
from its checkpoint and adds nothing twice. Against a live topic the same jobs take
``topic_stream(spark, fmt='kafka', options=...)`` and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.topic import MESSAGES_SQL
from blotter.session import ensure_utc, job_dir
from blotter.sources.topic import topic_stream
from blotter.streaming import jobs
from blotter.streaming.jobs import StreamRun

TOPIC_TABLE = "crime_topic.parquet"
# Bytes of topic files that one micro-batch reads.
BATCH_BYTES = 4 << 30

_EVENT_STRINGS = ", ".join(f"{f} string" for f in
                           ["case_number", "date", "block", "primary_type", "district", "arrest",
                            "latitude", "longitude"])

# What each job's sink holds.
LINES = "partition int, offset bigint, line string"
COUNTS = "district_key string, event_count bigint"
TRAILING = "partition int, offset bigint, timestamp timestamp, district_key string, event_count bigint"
EVENTS = f"partition int, offset bigint, timestamp timestamp, {_EVENT_STRINGS}"


def _topic_records(spark: SparkSession, base: str) -> DataFrame:
    """The topic table in ``base``, one file or a folder of part files, as a stream."""
    ensure_utc(spark)
    # The file source takes a plain path for a folder; a pattern may match either.
    pattern = f"{base.rstrip('/')}/{TOPIC_TABLE[:-1]}[{TOPIC_TABLE[-1]}]"
    return topic_stream(spark, path=pattern, fmt="parquet",
                        options={"maxBytesPerTrigger": str(BATCH_BYTES)})


def stream_run(spark: SparkSession, name: str, base: str) -> StreamRun:
    return StreamRun(job_dir(spark, f"stream-{name}", base))


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_event_lines(spark: SparkSession, base: str) -> DataFrame:
    """Readable lines of every JSON-object record on the topic."""
    run = stream_run(spark, "event-lines", base)
    _finish(jobs.event_lines(_topic_records(spark, base), run))
    return run.store.read(spark, "lines", LINES)


def stream_running_count(spark: SparkSession, base: str) -> DataFrame:
    """The final never-evicted count of valid messages per district."""
    run = stream_run(spark, "running-count", base)
    _finish(jobs.running_counts(_topic_records(spark, base), run))
    return jobs.latest_counts(spark, run)


def stream_trailing_count(spark: SparkSession, base: str) -> DataFrame:
    """Every message with its district's count in the trailing 60 seconds of arrival time."""
    run = stream_run(spark, "trailing-count", base)
    _finish(jobs.trailing_counts(_topic_records(spark, base), run))
    return run.store.read(spark, "trailing", TRAILING)


def stream_hopping_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of five-minute arrival windows with more than 100 messages of a district."""
    run = stream_run(spark, "hopping-alerts", base)
    _finish(jobs.hopping_alerts(_topic_records(spark, base), run))
    return jobs.current_hopping_alerts(spark, jobs.busy_windows_of(run))


def ingest_event_stream(spark: SparkSession, base: str) -> DataFrame:
    """The landed event table of 'ok' records; rejected records are in the quarantine."""
    run = stream_run(spark, "ingest", base)
    _finish(jobs.ingest_events(_topic_records(spark, base), run))
    return run.store.read(spark, "events", EVENTS)


def topology_cumulative_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on every valid message past a district's hundredth."""
    run = stream_run(spark, "cumulative-alerts", base)
    _finish(jobs.cumulative_alerts(_topic_records(spark, base), run))
    return jobs.current_cumulative_alerts(spark, jobs.numbered_messages_of(run))


def live_burst_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The live detector's alerts, delivered to table, log and topic when the input ends."""
    run = stream_run(spark, "live-bursts", base)
    _finish(jobs.live_burst_alerts(_topic_records(spark, base), run))
    rule = jobs.burst_alerts_of(run)
    jobs.deliver_alerts(spark, rule, jobs.default_fanout(run))
    return jobs.current_burst_alerts(spark, rule)


def stream_burst_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of five or more messages of a district, each less than 60 seconds after the one before,
    with their start, end, size and cases: one row to follow instead of repeated alerts."""
    run = stream_run(spark, "burst-episodes", base)
    _finish(jobs.burst_episodes(_topic_records(spark, base), run))
    return jobs.store_burst_episodes(spark, run, jobs.burst_episodes_of(run))


STREAM_BURST_EPISODES_SQL = f"""
WITH {MESSAGES_SQL},
m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") ts,
         coalesce(json_extract_string(doc, '$.district'), '000') AS district_key,
         nullif(json_extract_string(doc, '$.case_number'), '') AS case_number
  FROM msg WHERE doc IS NOT NULL),
gaps AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY district_key ORDER BY ts)) >= 60000000,
                     true) AS opens
  FROM m),
runs AS (
  SELECT *, sum(opens::int) OVER (PARTITION BY district_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM gaps)
SELECT district_key, TRY_CAST(CASE WHEN regexp_full_match(trim(district_key), '[+-]?[0-9]+')
                                   THEN trim(district_key) END AS INT) AS district,
       min(ts) AS start_time, max(ts) AS end_time, count(*) AS event_count,
       coalesce(list_sort(list(DISTINCT case_number) FILTER (case_number IS NOT NULL)), []) AS case_numbers
FROM runs GROUP BY district_key, run HAVING count(*) >= 5
"""
