"""Result stores: Parquet overwrite and batch replay, JDBC through embedded Derby."""

import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from blotter.sources.stores import DocumentLog, JdbcStore, MessageSink, ParquetStore
from blotter.streaming.jobs import AlertFanout

ALERT = ("district_key string, district int, timestamp timestamp, event_count int, threshold int, "
         "severity string, alert_id string")


def test_parquet_overwrite_and_replay(spark, scratch):
    store = ParquetStore(f"{scratch}/tables")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    store.overwrite(df, "t")
    store.overwrite(df.limit(2), "t")
    assert store.read(spark, "t").count() == 2
    store.write_batch(df, "b", 0)
    store.write_batch(df, "b", 0)
    store.write_batch(df, "b", 1)
    assert store.read(spark, "b").count() == 10
    assert store.exists(spark, "b") and not store.exists(spark, "missing")


def test_fanout_replay_adds_no_duplicates(spark, scratch):
    rows = [("008", 8, datetime.datetime(2024, 1, 1, 0, 0, 4), 5, 5, "HIGH", "id-1"),
            ("000", 0, datetime.datetime(2024, 1, 1, 0, 1, 4), 6, 5, "HIGH", "id-2")]
    batch = spark.createDataFrame(rows, ALERT)
    store = ParquetStore(f"{scratch}/out")
    fanout = AlertFanout(store, DocumentLog(f"{scratch}/log"),
                         MessageSink("crime_alerts", fmt="text", path=f"{scratch}/topics"),
                         ParquetStore(f"{scratch}/outbox"))
    fanout(batch, 3)
    fanout(batch, 3)
    assert store.read(spark, "alerts").count() == 2
    assert spark.read.json(f"{scratch}/log").count() == 2
    assert spark.read.text(f"{scratch}/topics/crime_alerts").count() == 2


def test_jdbc_store_with_embedded_derby(spark, scratch):
    url = f"jdbc:derby:{scratch}/derby;create=true"
    store = JdbcStore(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                      {"rates": "crime_type VARCHAR(100)"})
    df = spark.createDataFrame([("THEFT", 10, 2), ("BATTERY", 4, 1)], "crime_type string, total long, arrests long")
    store.overwrite(df, "rates")
    store.overwrite(df.filter("total > 5"), "rates")
    back = store.read(spark, "rates")
    assert [tuple(r) for r in back.collect()] == [("THEFT", 10, 2)]
    store.append_new(spark, df, "rates", "CRIME_TYPE" if "CRIME_TYPE" in back.columns else "crime_type")
    assert store.read(spark, "rates").count() == 2


def test_jdbc_errors_do_not_count_as_a_missing_table(spark, scratch):
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(Py4JJavaError, match="not found"):
        JdbcStore(f"jdbc:derby:{scratch}/absent", driver).append_new(spark, df, "ids", "id")
    store = JdbcStore(f"jdbc:derby:{scratch}/present;create=true", driver)
    for _ in range(2):
        store.append_new(spark, df, "ids", "id")
    assert store.read(spark, "ids").count() == 1
    with pytest.raises(AnalysisException):
        store.append_new(spark, df.withColumnRenamed("id", "other"), "ids", "other")


def test_fanout_to_jdbc_replay_adds_no_duplicates(spark, scratch):
    rows = [("008", 8, datetime.datetime(2024, 1, 1, 0, 0, 4), 5, 5, "HIGH", "id-1"),
            ("000", 0, datetime.datetime(2024, 1, 1, 0, 1, 4), 6, 5, "HIGH", "id-2")]
    batch = spark.createDataFrame(rows, ALERT)
    store = JdbcStore(f"jdbc:derby:{scratch}/alerts-db;create=true",
                      {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                      {"alerts": "district_key VARCHAR(64), severity VARCHAR(20), alert_id VARCHAR(64)"})
    fanout = AlertFanout(store, DocumentLog(f"{scratch}/log"),
                         MessageSink("crime_alerts", fmt="text", path=f"{scratch}/topics"),
                         ParquetStore(f"{scratch}/outbox"))
    fanout(batch, 0)
    fanout(batch, 0)
    fanout(batch.limit(1), 1)
    assert store.read(spark, "alerts").count() == 2


def test_alert_log_round_trip(spark, data_root, scratch):
    import os

    from blotter.operators.alerts import alert_json, parse_alert_log, stored_alerts

    alerts = stored_alerts(spark.read.parquet(os.path.join(data_root, "odd", "alert_rows.parquet")))
    docs = alert_json(alerts).select(F.col("id").cast("string").alias("_id"), F.col("value").alias("document"))
    DocumentLog(f"{scratch}/log").write_batch(docs, 0)
    back = spark.read.json(f"{scratch}/log").select("_id", "document")
    parsed = parse_alert_log(back)
    got = sorted((int(r["_id"]), r["district"], r["timestamp"], r["event_count"], r["threshold"], r["severity"])
                 for r in parsed.collect())
    expected = sorted(tuple(r) for r in alerts.collect())
    assert got == expected
