"""Streaming jobs: event lines, running and trailing counts, burst, cumulative and hopping
alerts, and landing the topic as a table.

Every job takes the record stream (``blotter.sources.topic.topic_stream``) and a folder on
shared storage for its checkpoint and outputs, runs until the available input is processed
(``availableNow``) or continuously (``processing_time``), and returns the started query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.json import EVENT_FIELDS
from blotter.functions.values import district_int
from blotter.sources import topic as tp
from blotter.sources.stores import DocumentLog, JdbcStore, MessageSink, ParquetStore, alert_documents
from blotter.streaming.revisions import BurstAlerts, BurstEpisodes, BusyWindows, NumberedMessages
from blotter.streaming.state import (
    BUFFERED_STATE,
    COUNT_OUTPUT,
    TRAILING_STATE,
    trailing_count_fn,
)

from blotter.operators.windows import SECOND_US

ALERT_COLUMNS = ("district_key string, district int, timestamp timestamp, event_count int, "
                 "threshold int, severity string, alert_id string")


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and outputs."""

    root: str
    processing_time: str | None = None

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root.rstrip('/')}/checkpoint/{name}"

    @property
    def store(self) -> ParquetStore:
        return ParquetStore(f"{self.root.rstrip('/')}/out")

    def trigger(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


def deduplicated(records: DataFrame) -> DataFrame:
    """Drop redelivered copies, which have the same topic, partition and offset.

    There is no watermark here: it would also drop every record that arrives late. The ids seen so
    far stay in the state store, which keeps them on disk with RocksDB.
    """
    return records.dropDuplicates(tp.RECORD_ID)


def _with_us(df: DataFrame) -> DataFrame:
    return df.withColumn("_us", F.unix_micros("timestamp"))


def _parquet_sink(df: DataFrame, run: StreamRun, name: str, mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode)
                .option("checkpointLocation", run.checkpoint(name))
                .option("path", run.store.path(name)))
    return run.trigger(writer).start()


def event_lines(records: DataFrame, run: StreamRun) -> StreamingQuery:
    """Tail the topic as readable lines, every record including copies."""
    return _parquet_sink(tp.event_line(records), run, "lines")


def running_counts(records: DataFrame, run: StreamRun) -> StreamingQuery:
    """Per-district running count of valid messages, never evicted; each micro-batch writes
    the new count of every district it changed."""
    valid = tp.valid_messages(deduplicated(records))
    counts = valid.groupBy("district_key").agg(F.count(F.lit(1)).alias("event_count"))
    store = run.store

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, "counts", batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", run.checkpoint("counts")))
    return run.trigger(writer).start()


def latest_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The final count per district from the updates written so far."""
    updates = run.store.read(spark, "counts", "district_key string, event_count bigint")
    return updates.groupBy("district_key").agg(F.max("event_count").alias("event_count"))


def _keyed(records: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    keyed = tp.keyed_messages(deduplicated(records).withWatermark("timestamp", lateness))
    # The watermarked time column stays in, as event-time timeouts require it.
    return _with_us(keyed).select("partition", "offset", "_us", "district_key", "timestamp")


def _state_mode(buffered: str | None):
    """State layout and timeout: immediate processing, or buffering until the watermark."""
    if buffered:
        return BUFFERED_STATE, "EventTimeTimeout", buffered
    return TRAILING_STATE, "NoTimeout", "10 minutes"


def trailing_counts(records: DataFrame, run: StreamRun, window_s: int = 60,
                    buffered: str | None = None) -> StreamingQuery:
    """Every message with its district's count in the trailing ``window_s`` seconds.

    ``buffered`` (a lateness such as ``"30 seconds"``) holds messages until the watermark passes
    them, so micro-batches that interleave arrival times still give the exact counts.
    """
    state_schema, timeout, lateness = _state_mode(buffered)
    counted = _keyed(records, lateness).groupBy("district_key").applyInPandasWithState(
        trailing_count_fn(window_s * SECOND_US, bool(buffered)), COUNT_OUTPUT, state_schema,
        "append", timeout)
    out = counted.select(F.col("partition").cast("int"), "offset",
                         F.timestamp_micros("_us").alias("timestamp"), "district_key", "event_count")
    return _parquet_sink(out, run, "trailing")


@dataclass
class AlertFanout:
    """Deliver each batch of alerts to the alert table, the document log and the alert topic, in
    that order. ``outbox`` is a folder that notes which batches each of them has taken, so a
    replayed batch is delivered only where it is missing."""

    store: ParquetStore | JdbcStore
    log: DocumentLog
    topic: MessageSink
    outbox: ParquetStore
    table: str = "alerts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        documents = alert_documents(batch)
        sinks = {
            "table": lambda: self.store.write_batch(batch, self.table, batch_id),
            "log": lambda: self.log.write_batch(
                documents.select("alert_id", F.col("value").alias("document")), batch_id),
            "topic": lambda: self.topic.publish(documents, batch_id),
        }
        for name, send in sinks.items():
            if not self.outbox.exists(batch.sparkSession, f"sent_{name}/batch_id={batch_id}"):
                send()
                self.outbox.write_batch(batch.sparkSession.range(1), f"sent_{name}", batch_id)


def burst_alerts_of(run: StreamRun, window_s: int = 60, threshold: int = 5, cooldown_s: int = 10) -> BurstAlerts:
    """The live detector's results in a job's folder."""
    return BurstAlerts(f"{run.root.rstrip('/')}/bursts", window_s * SECOND_US, threshold, cooldown_s * SECOND_US)


def current_burst_alerts(spark: SparkSession, rule: BurstAlerts) -> DataFrame:
    """The alerts as the records so far have them, each with a deterministic ``alert_id``."""
    name = f"burst-{rule.window_us // SECOND_US}-{rule.threshold}-{rule.cooldown_us // SECOND_US}"
    return rule.current(spark).select(
        "district_key",
        district_int("district_key").alias("district"),
        F.timestamp_micros("_us").alias("timestamp"),
        F.col("event_count").cast("int").alias("event_count"),
        F.lit(rule.threshold).cast("int").alias("threshold"),
        F.lit("HIGH").alias("severity"),
        F.sha2(F.concat_ws("|", F.lit(name), "district_key", F.col("partition").cast("string"),
                           F.col("offset").cast("string")), 256).alias("alert_id"),
    )


def default_fanout(run: StreamRun) -> AlertFanout:
    """Table, log and topic as files in the job's folder."""
    out = f"{run.root.rstrip('/')}/out"
    return AlertFanout(run.store, DocumentLog(f"{out}/alert_log"),
                       MessageSink("crime_alerts", fmt="text", path=f"{out}/topics"), run.store)


def deliver_alerts(spark: SparkSession, rule: BurstAlerts, fanout: AlertFanout, before_us: int | None = None) -> None:
    """Deliver the alerts that were not delivered yet, or those before a time.

    They are stored before they are sent, and what an earlier call stored but didn't send to every
    sink is sent first, so a stop at any point loses none.
    """
    outbox, stored = fanout.outbox, f"{ALERT_COLUMNS}, batch_id int"
    sent = outbox.read_batches(spark, "outbox", stored)
    alerts = current_burst_alerts(spark, rule)
    if before_us is not None:
        alerts = alerts.filter(F.unix_micros("timestamp") < before_us)
    number = (sent.agg(F.max("batch_id")).first()[0] or 0) + 1
    outbox.write_batch(alerts.join(sent.select("alert_id"), "alert_id", "left_anti"), "outbox", number)

    def batch(n: int) -> DataFrame:
        return spark.read.schema(ALERT_COLUMNS).parquet(f"{outbox.path('outbox')}/batch_id={n}")

    last = number - batch(number).isEmpty()
    # Batches are sent in turn: those before one that the last sink has taken are complete.
    first = last + 1
    while first > 1 and not outbox.exists(spark, f"sent_topic/batch_id={first - 1}"):
        first -= 1
    for n in range(first, last + 1):
        fanout(batch(n), n)


def live_burst_alerts(records: DataFrame, run: StreamRun, fanout: AlertFanout | None = None,
                      window_s: int = 60, threshold: int = 5, cooldown_s: int = 10,
                      lateness_s: int = 600) -> StreamingQuery:
    """The live detector. ``current_burst_alerts`` holds its alerts, exact for the records so far.

    A job that runs on delivers an alert once the newest record is ``lateness_s`` past it; later
    records that would still change it change the table only. After the end of a finite input,
    ``deliver_alerts`` sends the rest.
    """
    rule, fanout = burst_alerts_of(run, window_s, threshold, cooldown_s), fanout or default_fanout(run)

    def revise(batch: DataFrame, batch_id: int) -> None:
        rule(batch, batch_id)
        if run.processing_time and rule.arrivals.spans:
            newest = max(last for _, last in rule.arrivals.spans.values())
            deliver_alerts(batch.sparkSession, rule, fanout, newest - lateness_s * SECOND_US)

    keyed = _with_us(tp.keyed_messages(deduplicated(records)))
    writer = (keyed.writeStream.outputMode("append").foreachBatch(revise)
                   .option("checkpointLocation", run.checkpoint("alerts")))
    return run.trigger(writer).start()


def numbered_messages_of(run: StreamRun, threshold: int = 100) -> NumberedMessages:
    """The cumulative rule's results in a job's folder."""
    return NumberedMessages(f"{run.root.rstrip('/')}/numbers", threshold)


def current_cumulative_alerts(spark: SparkSession, rule: NumberedMessages) -> DataFrame:
    """One alert for every message past the threshold, numbered by arrival time."""
    return rule.current(spark).select(
        "district_key", district_int("district_key").alias("district"),
        F.timestamp_micros("_us").alias("timestamp"), "event_count",
        F.lit(rule.threshold).cast("int").alias("threshold"), F.lit("HIGH").alias("severity"))


def cumulative_alerts(records: DataFrame, run: StreamRun, threshold: int = 100) -> list[StreamingQuery]:
    """Parse and validate, key by district, count per district and alert on every message past
    ``threshold``; rejected messages go to a quarantine with their status."""
    checked = tp.with_message(deduplicated(records)).withColumn("status", tp.status())
    rejected = checked.filter(F.col("status") != F.lit(tp.OK)).select(
        "partition", "offset", "timestamp", F.col("value"), "status")
    valid = checked.filter(F.col("status") == F.lit(tp.OK)).withColumn("district_key", F.col("_event.district"))
    writer = (_with_us(valid).select("partition", "offset", "_us", "district_key").writeStream
              .foreachBatch(numbered_messages_of(run, threshold))
              .option("checkpointLocation", run.checkpoint("alerts")))
    return [_parquet_sink(rejected, run, "quarantine"), run.trigger(writer).start()]


def busy_windows_of(run: StreamRun, threshold: int = 100) -> BusyWindows:
    """The window rule's results in a job's folder."""
    return BusyWindows(f"{run.root.rstrip('/')}/hopping", threshold)


def current_hopping_alerts(spark: SparkSession, rule: BusyWindows) -> DataFrame:
    """One alert for each busy window, with its final count."""
    return rule.current(spark).select(
        "district_key", district_int("district_key").alias("district"),
        F.timestamp_micros("_us").alias("window_start"),
        F.timestamp_micros(F.col("_us") + rule.length_us).alias("timestamp"), "event_count",
        F.lit(rule.threshold).cast("int").alias("threshold"), F.lit("HIGH").alias("severity"))


def hopping_alerts(records: DataFrame, run: StreamRun, threshold: int = 100) -> StreamingQuery:
    """Alerts for keys with more than ``threshold`` messages in a five-minute arrival window that
    slides by a minute."""
    keyed = _with_us(tp.keyed_messages(deduplicated(records))).select("_us", "district_key")
    writer = (keyed.writeStream.foreachBatch(busy_windows_of(run, threshold))
                   .option("checkpointLocation", run.checkpoint("hopping")))
    return run.trigger(writer).start()


def burst_episodes_of(run: StreamRun, gap_s: int = 60, min_messages: int = 5) -> BurstEpisodes:
    """The episodes in a job's folder."""
    return BurstEpisodes(f"{run.root.rstrip('/')}/episodes", gap_s * SECOND_US, min_messages)


def burst_episodes(records: DataFrame, run: StreamRun, gap_s: int = 60, min_messages: int = 5) -> StreamingQuery:
    """Gather bursts of messages into episodes; ``store_burst_episodes`` writes them as a table."""
    keyed = _with_us(tp.keyed_messages(deduplicated(records))).select(
        "_us", "district_key", F.col("_event.case_number").alias("case_number"))
    writer = (keyed.writeStream.foreachBatch(burst_episodes_of(run, gap_s, min_messages))
                   .option("checkpointLocation", run.checkpoint("episodes")))
    return run.trigger(writer).start()


def store_burst_episodes(spark: SparkSession, run: StreamRun, rule: BurstEpisodes) -> DataFrame:
    """Replace the job's ``episodes`` table: one row per episode, with its extent and cases as the
    records so far have them. Episodes still open end at their newest message."""
    run.store.overwrite(rule.current(spark).select(
        "district_key", district_int("district_key").alias("district"),
        F.timestamp_micros("_start").alias("start_time"), F.timestamp_micros("_end").alias("end_time"),
        "event_count", "case_numbers"), "episodes")
    return run.store.read(spark, "episodes")


def ingest_events(records: DataFrame, run: StreamRun) -> StreamingQuery:
    """Land distinct records: 'ok' events in the event table, the rest with their raw value and
    status in a quarantine, both written per micro-batch."""
    checked = tp.with_message(deduplicated(records)).withColumn("status", tp.status())
    store = run.store

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok = batch.filter(F.col("status") == F.lit(tp.OK)).select(
                "partition", "offset", "timestamp", *[F.col(f"_event.{f}").alias(f) for f in EVENT_FIELDS])
            bad = batch.filter(F.col("status") != F.lit(tp.OK)).select(
                "partition", "offset", "timestamp", "value", "status")
            store.write_batch(ok, "events", batch_id)
            store.write_batch(bad, "quarantine", batch_id)
        finally:
            batch.unpersist()

    writer = (checked.writeStream.outputMode("append").foreachBatch(write)
                     .option("checkpointLocation", run.checkpoint("ingest")))
    return run.trigger(writer).start()
