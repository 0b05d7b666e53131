"""Streaming jobs equal their batch forms over several micro-batches and across a restart."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.plans import topic as batch
from blotter.sources.topic import topic_stream
from blotter.streaming import jobs
from blotter.streaming.jobs import StreamRun


def _split_topic(src, dest, parts):
    """Copy the topic table into ``parts`` files of consecutive arrival-time ranges."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    bounds = con.sql(
        f"SELECT quantile_disc(epoch_us(timestamp), [{', '.join(str(i / parts) for i in range(1, parts))}]) "
        f"FROM '{src}'").fetchall()[0][0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = " AND ".join(c for c in [f"epoch_us(timestamp) >= {lo}" if lo is not None else "",
                                        f"epoch_us(timestamp) < {hi}" if hi is not None else ""] if c)
        path = os.path.join(dest, f"part-{i:02d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE {cond or 'true'} ORDER BY timestamp) "
                    f"TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic_parts(request, data_root):
    import tempfile

    folder = tempfile.mkdtemp(prefix="blotter-topic-")
    src = os.path.join(data_root, request.param, "crime_topic.parquet")
    parts = _split_topic(src, folder, 4)
    return os.path.join(data_root, request.param), parts


def _stream_over(spark, files, folder):
    """Stage ``files`` as the topic's arrivals. The file source reads files in modification-time
    order, so each copy gets a later time than the one before."""
    live = os.path.join(folder, "live")
    os.makedirs(live, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(live, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copyfile(f, target)
            stamp = 1_700_000_000 + 60 * i
            os.utime(target, (stamp, stamp))
    return topic_stream(spark, path=live, fmt="parquet", glob="*.parquet", max_files_per_trigger=1)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _shuffled(src, dest, parts):
    """Records of the topic dealt over files without regard to time, copies included."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    os.makedirs(dest, exist_ok=True)
    paths = [os.path.join(dest, f"shuffled-{i:02d}.parquet") for i in range(parts)]
    for i, path in enumerate(paths):
        con.execute(f"""COPY (SELECT * FROM '{src}' WHERE hash("partition", "offset") % {parts} = {i})
                        TO '{path}' (FORMAT parquet)""")
    return paths


@pytest.fixture(scope="module", params=["time", "offset", "shuffled"])
def split_parts(request, data_root):
    """The topic in four files: by time, by offset as a broker's micro-batches are, and shuffled."""
    import tempfile

    base = os.path.join(data_root, "sf0.01")
    split = {"time": _split_topic, "offset": _split_by_offsets, "shuffled": _shuffled}[request.param]
    return base, split(os.path.join(base, "crime_topic.parquet"), tempfile.mkdtemp(prefix="blotter-topic-"), 4)


ALERT = ["district_key", "district", "timestamp", "event_count"]


def test_live_bursts_equal_batch_across_restart(spark, split_parts, scratch):
    base, parts = split_parts
    run = StreamRun(f"{scratch}/run")
    for upto in (2, 4, 4):
        jobs.live_burst_alerts(_stream_over(spark, parts[:upto], scratch), run).awaitTermination()
    rule = jobs.burst_alerts_of(run)
    got = jobs.current_burst_alerts(spark, rule)
    assert _rows(got, ALERT) == _rows(batch.arrival_burst_alerts(spark, base), ALERT)
    assert got.select("alert_id").distinct().count() == got.count()
    # Delivering again adds nothing to any sink, nor does a stop before the last sink has taken a batch.
    fanout = jobs.default_fanout(run)
    jobs.deliver_alerts(spark, rule, fanout)
    os.rename(f"{scratch}/run/out/sent_topic", f"{scratch}/forgotten")
    for _ in range(2):
        jobs.deliver_alerts(spark, rule, fanout)
    ids = _rows(got, ["alert_id"])
    assert _rows(run.store.read(spark, "alerts"), ["alert_id"]) == ids
    assert _rows(spark.read.json(f"{scratch}/run/out/alert_log"), ["alert_id"]) == ids
    assert spark.read.text(f"{scratch}/run/out/topics/crime_alerts").count() == len(ids)


def test_burst_stream_on_odd_records(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    parts = _split_by_offsets(os.path.join(base, "crime_topic.parquet"), f"{scratch}/src", 2)
    run = StreamRun(f"{scratch}/run")
    jobs.live_burst_alerts(_stream_over(spark, parts, scratch), run).awaitTermination()
    got = jobs.current_burst_alerts(spark, jobs.burst_alerts_of(run))
    assert _rows(got, ALERT) == _rows(batch.arrival_burst_alerts(spark, base), ALERT)


def test_cumulative_alerts_equal_batch_across_restart(spark, split_parts, scratch):
    base, parts = split_parts
    run = StreamRun(f"{scratch}/run")
    for upto in (3, 4):
        for query in jobs.cumulative_alerts(_stream_over(spark, parts[:upto], scratch), run, threshold=20):
            query.awaitTermination()
    got = jobs.current_cumulative_alerts(spark, jobs.numbered_messages_of(run, threshold=20))
    truth = batch.running_district_count(spark, base).filter("event_count > 20")
    cols = ["district_key", "timestamp", "event_count"]
    assert _rows(got, cols) == _rows(truth, cols)


def test_hopping_stream_equals_batch(spark, split_parts, scratch):
    from blotter.operators.bursts import hopping_alerts as batch_hopping
    from blotter.sources import topic as tp

    base, parts = split_parts
    records = spark.read.parquet(os.path.join(base, "crime_topic.parquet"))
    keyed = tp.keyed_messages(tp.distinct_records(records)).withColumn("_us", F.unix_micros("timestamp"))
    expected = batch_hopping(keyed, "district_key", "_us", threshold=3)
    run = StreamRun(f"{scratch}/hop")
    for upto in (2, 4):
        jobs.hopping_alerts(_stream_over(spark, parts[:upto], scratch), run, threshold=3).awaitTermination()
    got = jobs.current_hopping_alerts(spark, jobs.busy_windows_of(run, threshold=3))
    assert got.columns == expected.columns
    assert _rows(got, got.columns) == _rows(expected, got.columns) and got.count() > 0


def test_episodes_equal_sql_across_restart(spark, split_parts, scratch):
    from blotter.plans.streams import STREAM_BURST_EPISODES_SQL

    base, parts = split_parts
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW crime_topic AS SELECT * FROM '{base}/crime_topic.parquet'")
    expected = sorted((k, d, a.replace(tzinfo=None), b.replace(tzinfo=None), n, cases)
                      for k, d, a, b, n, cases in con.sql(STREAM_BURST_EPISODES_SQL).fetchall())
    run = StreamRun(f"{scratch}/run")
    for upto in (1, 3, 4):
        jobs.burst_episodes(_stream_over(spark, parts[:upto], scratch), run).awaitTermination()
        got = jobs.store_burst_episodes(spark, run, jobs.burst_episodes_of(run))
    assert sorted(tuple(r) for r in got.collect()) == expected and expected


def test_trailing_and_running_streams_equal_batch(spark, topic_parts, scratch):
    base, parts = topic_parts
    run = StreamRun(f"{scratch}/run")
    jobs.trailing_counts(_stream_over(spark, parts[:1], scratch), run).awaitTermination()
    jobs.trailing_counts(_stream_over(spark, parts, scratch), run).awaitTermination()
    cols = ["partition", "offset", "district_key", "event_count"]
    got = spark.read.parquet(run.store.path("trailing"))
    assert _rows(got, cols) == _rows(batch.trailing_district_count(spark, base), cols)

    jobs.running_counts(_stream_over(spark, parts, scratch), run).awaitTermination()
    final = jobs.latest_counts(spark, run)
    truth = batch.running_district_count(spark, base).groupBy("district_key").agg(
        F.max("event_count").alias("event_count"))
    assert _rows(final, ["district_key", "event_count"]) == _rows(truth, ["district_key", "event_count"])


def test_ingest_stream(spark, topic_parts, scratch):
    base, parts = topic_parts
    ingest = StreamRun(f"{scratch}/ingest")
    staging = f"{scratch}/ingest-files"
    jobs.ingest_events(_stream_over(spark, parts[:2], staging), ingest).awaitTermination()
    # A restart picks up the remaining files; a further restart writes nothing twice.
    jobs.ingest_events(_stream_over(spark, parts, staging), ingest).awaitTermination()
    jobs.ingest_events(_stream_over(spark, parts, staging), ingest).awaitTermination()
    run = ingest
    events = run.store.read(spark, "events")
    quarantine = run.store.read(spark, "quarantine")
    distinct = spark.read.parquet(os.path.join(base, "crime_topic.parquet")).dropDuplicates(
        ["topic", "partition", "offset"]).count()
    assert events.count() + quarantine.count() == distinct
    assert events.count() == batch.running_district_count(spark, base).count()
    assert set(r["status"] for r in quarantine.select("status").distinct().collect()) <= {"malformed", "parse_error"}


def _split_by_offsets(src, dest, parts):
    """Like a broker's micro-batches: each file holds a contiguous offset range per partition,
    so arrival times interleave between files."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"offsets-{i:02d}.parquet")
        con.execute(f"""COPY (SELECT * EXCLUDE (q) FROM (
                          SELECT *, ntile({parts}) OVER (PARTITION BY "partition" ORDER BY "offset") AS q
                          FROM '{src}') WHERE q = {i + 1}) TO '{path}' (FORMAT parquet)""")
        paths.append(path)
    return paths


def test_buffered_counts_exact_under_interleaved_batches(spark, data_root, scratch):
    import datetime

    from blotter.sources.topic import TOPIC_SCHEMA

    base = os.path.join(data_root, "sf0.01")
    src = os.path.join(base, "crime_topic.parquet")
    parts = _split_by_offsets(src, os.path.join(scratch, "src"), 4)
    # A made-up record long after the last arrival closes the buffer.
    last = spark.read.parquet(src).agg(F.max("timestamp")).collect()[0][0]
    closer = [(None, b'{"district": "closing"}', "crime_events", 99, 0, last + datetime.timedelta(days=400), 0)]
    closing = os.path.join(scratch, "closing")
    spark.createDataFrame(closer, TOPIC_SCHEMA).coalesce(1).write.parquet(closing)
    closing_file = os.path.join(scratch, "src", "offsets-99.parquet")
    shutil.copyfile(os.path.join(closing, [f for f in os.listdir(closing) if f.endswith(".parquet")][0]),
                    closing_file)
    run = StreamRun(f"{scratch}/buffered")
    for upto in (2, 5):
        stream = _stream_over(spark, [*parts, closing_file][:upto], scratch)
        jobs.trailing_counts(stream, run, buffered="365 days").awaitTermination()
    got = run.store.read(spark, "trailing").filter("district_key != 'closing'")
    cols = ["partition", "offset", "district_key", "event_count"]
    assert _rows(got, cols) == _rows(batch.trailing_district_count(spark, base), cols)


def test_streams_read_a_folder_of_part_files(spark, data_root, scratch):
    """Part files cut by offset interleave arrival times; no late record may be lost."""
    from blotter.plans import streams, topic

    single = os.path.join(data_root, "sf0.001")
    (spark.read.parquet(os.path.join(single, "crime_topic.parquet")).repartitionByRange(4, "offset")
     .write.parquet(os.path.join(scratch, "crime_topic.parquet")))
    valid = topic.running_district_count(spark, single).count()
    for base in (single, scratch):
        counts = streams.stream_running_count(spark, base)
        assert counts.groupBy().sum("event_count").first()[0] == valid
