"""Queries without SQL beside them, checked against plain-Python versions over whole tables."""

import datetime
import json
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from blotter.operators.revisions import head_sample
from blotter.plans import alerts, compare, export, reports

SHAPE = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)")
NUMBER = re.compile(r"\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity)|(?i:nan))\s*")
COLUMNS = ["ID", "Case_Number", "Date", "Block", "Offense_Code", "Primary_Type", "Description",
           "Location_Description", "Arrest", "Domestic", "Beat", "District", "Ward",
           "Community_Area", "Updated_On", "Latitude", "Longitude", "Location"]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def parse_time(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return datetime.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def parse_double(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text.strip())


def district_int(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_typed_incidents(spark, base):
    expected = [(r["ID"], r["Case_Number"], parse_time(r["Date"]), r["Block"], r["Primary_Type"],
                 r["District"], district_int(r["District"]), r["Arrest"] == "true",
                 parse_double(r["Latitude"]), parse_double(r["Longitude"]))
                for r in _rows(base, "crime_records")]
    got = [tuple(r) for r in reports.typed_incidents(spark, base).collect()]

    def key(row):
        return tuple(str(x) for x in row)

    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
    assert len(got) == len(expected)


def test_point_features(spark, base):
    expected = Counter()
    for r in _rows(base, "crime_records"):
        lat, lon = parse_double(r["Latitude"]), parse_double(r["Longitude"])
        if lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon):
            expected[(r["ID"], lat, lon)] += 1
    got = Counter((r["id"], r["features"][0], r["features"][1])
                  for r in reports.point_features(spark, base).collect())
    assert got == expected


def test_encode_event_json_round_trip(spark, base):
    fields = dict(zip(["case_number", "date", "block", "primary_type", "district", "arrest",
                       "latitude", "longitude"],
                      ["Case_Number", "Date", "Block", "Primary_Type", "District", "Arrest",
                       "Latitude", "Longitude"]))
    expected = Counter((r["ID"], json.dumps({k: r[c] if r[c] is not None else "" for k, c in fields.items()},
                                            sort_keys=True))
                       for r in _rows(base, "crime_records"))
    got = Counter((r["id"], json.dumps(json.loads(r["value"]), sort_keys=True))
                  for r in reports.encode_event_json(spark, base).collect())
    assert got == expected


def test_alert_json_round_trip(spark, base):
    got = {r["id"]: json.loads(r["value"]) for r in alerts.encode_alert_json(spark, base).collect()}
    for r in _rows(base, "alert_rows"):
        doc = got[r["id"]]
        assert set(doc) == {"district", "timestamp", "event_count", "threshold", "severity"}
        assert doc["district"] == r["district"] and doc["event_count"] == r["event_count"]
        assert datetime.datetime.fromisoformat(doc["timestamp"]) == r["timestamp"]
        assert ("." in doc["timestamp"]) == (r["timestamp"].microsecond != 0)


def test_race_rates(spark, base):
    races = {}
    for b in _rows(base, "arrest_records"):
        if b["CASE_NUMBER"] is not None:
            races.setdefault(b["CASE_NUMBER"], set()).add(b["RACE"].strip().upper() if b["RACE"] is not None else None)
    totals = Counter()
    arrests = Counter()
    for r in _rows(base, "crime_records"):
        for race in (races.get(r["Case_Number"]) or {None}) if r["Case_Number"] is not None else {None}:
            k = (r["Primary_Type"], r["District"], race)
            totals[k] += 1
            arrests[k] += r["Arrest"] == "true"
    got = {(r["crime_type"], r["district"], r["race"]): (r["total_crimes"], r["total_arrests"])
           for r in reports.arrest_rates_by_type_district_race(spark, base).collect()}
    assert got == {k: (totals[k], arrests[k]) for k in totals}


def test_correlations_long_form(spark, base):
    crimes, arrested, victims, offenders = Counter(), Counter(), Counter(), Counter()
    for r in _rows(base, "crime_records"):
        crimes[r["District"]] += 1
        arrested[r["District"]] += r["Arrest"] == "true"
    for r in _rows(base, "violence_victims"):
        victims[r["DISTRICT"]] += 1
    for r in _rows(base, "offender_registry"):
        offenders[r["DISTRICT"]] += 1
    expected = Counter()
    for k, n in crimes.items():
        if k is None:
            continue
        if arrested[k] > 0:
            expected[("crime_vs_arrests", district_int(k), round(arrested[k] / n * 100, 9))] += 1
        if k in victims:
            expected[("crime_vs_violence", district_int(k), float(victims[k]))] += 1
        if k in offenders:
            expected[("crime_per_offender", district_int(k), round(n / offenders[k], 9))] += 1
    got = Counter((r["correlation_type"], r["district"], round(r["value"], 9))
                  for r in compare.store_correlations(spark, base).collect())
    assert got == expected


def _csv_split(text):
    cells, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            cells.append("".join(buf))
            k = text.find(",", j)
            if k < 0:
                return cells
            i = k + 1
        else:
            k = text.find(",", i)
            if k < 0:
                cells.append(text[i:])
                return cells
            cells.append(text[i:k])
            i = k + 1


def _decode(raw):
    try:
        return raw.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        return raw.decode("latin-1"), "ISO-8859-1"


def _clean(raw):
    text = _decode(raw)[0].replace("\x00", "")
    return text[:-1] if text.endswith("\r") else text


def test_export_lines(spark, base):
    lines = [(r["file_name"], r["line_no"], bytes(r["line"])) for r in _rows(base, "crime_csv_lines")]
    got = {(r["file_name"], r["line_no"]): bytes(r["line"]) for r in export.scrub_nul_bytes(spark, base).collect()}
    assert got == {(f, n): b.replace(b"\x00", b"") for f, n, b in lines}
    got = {(r["file_name"], r["line_no"]): (r["text"], r["encoding"])
           for r in export.decode_with_fallback(spark, base).collect()}
    assert got == {(f, n): _decode(b) for f, n, b in lines}
    headers = {f: [c.replace(" ", "_") for c in _csv_split(_clean(b))] for f, n, b in lines if n == 1}
    got = {(r["file_name"], r["position"]): r["column_name"]
           for r in export.normalize_column_names(spark, base).collect()}
    assert got == {(f, i + 1): c for f, h in headers.items() for i, c in enumerate(h)}
    parsed, messages = {}, {}
    sources = dict(zip(["case_number", "date", "block", "primary_type", "district", "arrest",
                        "latitude", "longitude"],
                       ["Case_Number", "Date", "Block", "Primary_Type", "District", "Arrest",
                        "Latitude", "Longitude"]))
    for f, n, b in lines:
        text = _clean(b)
        if n == 1 or text == "" or f not in headers:
            continue
        cells, h = _csv_split(text), headers[f]
        row = []
        for c in COLUMNS:
            v = cells[h.index(c)] if c in h and h.index(c) < len(cells) else None
            row.append(v if v != "" else None)
        parsed[(f, n)] = tuple(row)
        messages[(f, n)] = {k: ("" if c not in h else cells[h.index(c)] if h.index(c) < len(cells) else None)
                            for k, c in sources.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in export.parse_export_lines(spark, base).collect()}
    assert got == parsed
    got = {(r["file_name"], r["line_no"]): json.loads(r["value"])
           for r in export.publish_incident_events(spark, base).collect()}
    assert got == messages


def test_head_sample_is_a_prefix_of_the_full_order(spark, base):
    rows = _rows(base, "crime_records")

    def order(r):
        t = parse_time(r["Date"])
        rest = tuple((r[c] is not None, r[c] or "") for c in COLUMNS if c != "ID")
        return (t is None, t or datetime.datetime.min, r["ID"], rest)

    n = min(1000, len(rows) // 3)
    expected = [tuple(r[c] for c in COLUMNS) for r in sorted(rows, key=order)[:n]]
    df = spark.read.parquet(os.path.join(base, "crime_records.parquet"))
    assert [tuple(r) for r in head_sample(df, n).collect()] == expected


def test_current_versions(spark, base):
    from blotter.operators.revisions import current_versions

    def rank(r):
        t = parse_time(r["Updated_On"])
        return ((t is not None, t or datetime.datetime.min),
                *[(r[c] is not None, r[c] or "") for c in COLUMNS])

    best = {}
    for r in _rows(base, "crime_records"):
        if r["ID"] not in best or rank(r) > rank(best[r["ID"]]):
            best[r["ID"]] = r
    expected = sorted(tuple(r[c] for c in COLUMNS) for r in best.values())
    df = spark.read.parquet(os.path.join(base, "crime_records.parquet"))
    got = sorted(tuple(r) for r in current_versions(df).collect())
    assert got == expected
