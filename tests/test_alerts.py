"""Stored alerts: latest, breakdowns, duplicates, drift between stores, JSON and summary."""

import datetime
import json

from blotter.operators import alerts as al

T0 = datetime.datetime(2024, 3, 1, 10, 0, 0)
ALERTS = "id long, district int, timestamp timestamp, event_count int, threshold int, severity string"
LOG = "_id string, document string"


def _alerts(spark, rows):
    return spark.createDataFrame(rows, ALERTS)


def test_breakdowns_use_the_latest_hundred(spark):
    rows = [(i, i % 7 if i % 10 else None, T0 + datetime.timedelta(minutes=37 * i), 5, 5, "HIGH")
            for i in range(101)]
    df = _alerts(spark, rows)
    latest = al.latest_alerts(df).collect()
    assert len(latest) == 100 and min(r["id"] for r in latest) == 1
    assert sum(r["count"] for r in al.alerts_by_hour(df).collect()) == 100
    assert sum(r["count"] for r in al.alerts_by_district(df).collect()) == 100


def test_latest_order_breaks_ties(spark):
    rows = [(1, 3, T0, 5, 5, "HIGH"), (2, None, T0, 5, 5, "HIGH"), (3, 3, T0, 6, 5, "HIGH"),
            (4, 9, T0 - datetime.timedelta(seconds=1), 5, 5, "HIGH")]
    got = [r["id"] for r in al.latest_alerts(_alerts(spark, rows), 3).collect()]
    assert got == [3, 1, 2]


def test_summary(spark):
    empty_log = spark.createDataFrame([("a", "{}"), ("b", "{}")], LOG)
    empty = al.alert_summary(_alerts(spark, []), empty_log).collect()[0]
    assert tuple(empty) == (0, 2, None)
    rows = [(1, 3, T0, 5, 5, "HIGH"), (2, None, T0, 5, 5, "HIGH"), (3, 1, T0, 5, 5, "HIGH"),
            (4, 9, T0 - datetime.timedelta(seconds=1), 5, 5, "HIGH")]
    got = al.alert_summary(_alerts(spark, rows), empty_log).collect()[0]
    assert tuple(got) == (4, 2, 3)
    nulls = [(1, None, T0, 5, 5, "HIGH"), (2, 4, T0 - datetime.timedelta(seconds=1), 5, 5, "HIGH")]
    assert al.alert_summary(_alerts(spark, nulls), empty_log).collect()[0]["latest_district"] is None


def test_dedupe_keeps_the_first_copy(spark):
    rows = [(1, None, T0, 5, 5, "HIGH"), (7, None, T0, 5, 5, "HIGH"), (3, 2, T0, 5, 5, "HIGH"),
            (2, 2, T0, 5, 5, "HIGH"), (5, 2, T0, 6, 5, "HIGH")]
    got = sorted(r["id"] for r in al.dedupe_alerts(_alerts(spark, rows)).collect())
    assert got == [1, 2, 5]


def test_log_round_trip_and_reconcile(spark):
    rows = [(1, 8, T0, 5, 5, "HIGH"), (2, None, T0 + datetime.timedelta(microseconds=250), 7, 5, "HIGH"),
            (3, 8, T0, 5, 5, "HIGH"), (4, 4, T0, 101, 100, "HIGH")]
    df = _alerts(spark, rows)
    encoded = {r["id"]: json.loads(r["value"]) for r in al.alert_json(df).collect()}
    assert encoded[1] == {"district": 8, "timestamp": "2024-03-01T10:00:00", "event_count": 5,
                          "threshold": 5, "severity": "HIGH"}
    assert encoded[2]["district"] is None and encoded[2]["timestamp"] == "2024-03-01T10:00:00.000250"
    # The log holds alert 1 once (not twice), alert 2 with an extra field, alert 4 twice,
    # and one document that is not an object.
    docs = [("a", json.dumps(encoded[1])), ("b", json.dumps({**encoded[2], "note": "x"})),
            ("c", json.dumps(encoded[4])), ("d", json.dumps(encoded[4])), ("e", "[1]")]
    log = spark.createDataFrame(docs, LOG)
    parsed = {r["_id"]: r for r in al.parse_alert_log(log).collect()}
    assert parsed["b"]["timestamp"] == T0 + datetime.timedelta(microseconds=250)
    assert parsed["e"]["district"] is None and parsed["e"]["timestamp"] is None
    drift = {(r["district"], r["event_count"]): (r["table_count"], r["log_count"])
             for r in al.reconcile(df, al.parse_alert_log(log)).collect()}
    assert drift == {(8, 5): (2, 1), (4, 101): (1, 2), (None, None): (0, 1)}
