"""Decoding and classifying topic messages, on made-up records (odd ones included)."""

import datetime
import json

from blotter.sources import topic as tp
from blotter.sources.topic import TOPIC_SCHEMA

T0 = datetime.datetime(2024, 1, 1, 0, 0, 0)


def _records(spark, values):
    rows = [(None, v, "crime_events", 0, i, T0 + datetime.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _msg(**fields):
    return json.dumps(fields).encode("utf-8")


# Invented messages: good ones, broken JSON, non-objects and missing or empty fields.
VALUES = [
    _msg(case_number="C1", district="008", primary_type="THEFT", date="01/01/2024 12:00:00 AM"),
    b"{bad",
    b"[1]",
    b"null",
    b"",
    None,
    b'{"case_number": "C2", "district": "0',
    b"\xff\xfe{}",
    _msg(case_number="C3"),
    _msg(case_number="C4", district=None),
    _msg(case_number="", district="008"),
    _msg(case_number="C5", district="  "),
    _msg(case_number="C6", district="8", extra="x", primary_type="T" * 3000),
    '{"case_number": "C7", "district": "011", "block": "CAFÉ"}'.encode("utf-8"),
]


def test_classify(spark):
    got = [r["status"] for r in tp.classify_messages(_records(spark, VALUES)).orderBy("offset").collect()]
    assert got == ["ok"] + ["parse_error"] * 7 + ["malformed"] * 3 + ["ok", "ok", "ok"]


def test_decode(spark):
    rows = tp.decode_messages(_records(spark, VALUES)).orderBy("offset").collect()
    assert [r["corrupt"] for r in rows] == [False] + [True] * 7 + [False] * 6
    assert rows[0]["district"] == "008" and rows[0]["case_number"] == "C1"
    assert all(r["case_number"] is None for r in rows[1:8])
    assert rows[12]["primary_type"] == "T" * 3000
    assert rows[13]["block"] == "CAFÉ"


def test_keys_and_lines(spark):
    keyed = tp.keyed_messages(_records(spark, VALUES)).orderBy("offset").collect()
    assert [r["district_key"] for r in keyed] == ["008", "000", "000", "008", "  ", "8", "011"]
    lines = [r["line"] for r in tp.event_line(_records(spark, VALUES)).orderBy("offset").collect()]
    assert lines[0] == "[008] THEFT - C1"
    assert lines[1] == "[unknown] unknown - C3"
    assert lines[2] == "[None] unknown - C4"
    assert lines[3] == "[008] unknown - "


def test_copies_count_once(spark):
    df = _records(spark, VALUES[:1])
    assert tp.distinct_records(df.unionByName(df)).count() == 1
