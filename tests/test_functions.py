"""Scalar functions and CSV reading on small made-up rows, odd values included."""

import datetime

from pyspark.sql import functions as F

from blotter.functions import arrest_flag, district_int, finite_double, parse_time, percent, text_double
from blotter.functions.text import clean_line, csv_cells, decode_fallback, scrub_nul
from blotter.sources.tables import bind_columns, csv_scan, csv_scan_schema


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_time_is_strict(spark):
    values = ["01/01/2024 12:00:00 AM", "01/05/2024 01:30:00 PM", "02/30/2024 01:00:00 PM",
              "1/5/2024 01:00:00 PM", "01/05/2024 13:00:00 PM", "", " 01/05/2024 01:00:00 PM",
              "01/05/2024 01:00:00 PM ", "2024-01-05T13:00:00", "01/05/2024 01:00:00 pm",
              "01/05/2024 00:30:00 AM", None]
    got = [r[0] for r in _one_column(spark, values).select(parse_time("v")).collect()]
    assert got[0] == datetime.datetime(2024, 1, 1, 0, 0)
    assert got[1] == datetime.datetime(2024, 1, 5, 13, 30)
    assert got[2:] == [None] * 10


def test_percent_rounds_from_the_double_value(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (0, 5), (5, 5)], "k long, n long")
    got = [r[0] for r in df.select(percent("k", "n")).collect()]
    assert got == [14.37, 33.33, 0.0, 100.0]


def test_district_int(spark):
    values = ["007", " 008 ", "8.0", "", None, "x", "031", "99999999999"]
    got = [r[0] for r in _one_column(spark, values).select(district_int("v")).collect()]
    assert got == [7, 8, None, None, None, None, 31, None]


def test_arrest_flag_exact_text(spark):
    values = ["true", "TRUE", "True", "Y", " true", "", None, "false"]
    got = [r[0] for r in _one_column(spark, values).select(arrest_flag("v")).collect()]
    assert got == [True, False, False, False, False, False, False, False]


def test_coordinates(spark):
    values = ["41.81", " -87.6 ", "NaN", "Infinity", "-Infinity", "x", "", None, "0", "1d", "0x1p3", "1e2"]
    rows = _one_column(spark, values).select(text_double("v"), finite_double("v")).collect()
    parsed = [r[0] for r in rows]
    finite = [r[1] for r in rows]
    assert parsed[0:2] == [41.81, -87.6]
    assert parsed[3] == float("inf") and parsed[4] == float("-inf")
    assert parsed[5:8] == [None, None, None]
    assert parsed[8] == 0.0 and parsed[9] is None and parsed[10] is None and parsed[11] == 100.0
    assert finite == [41.81, -87.6, None, None, None, None, None, None, 0.0, None, None, 100.0]


def test_decode_and_scrub_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"caf\xe9,a\x00b"),), (bytearray("café\r".encode()),)], "b binary")
    rows = df.select(decode_fallback("b"), scrub_nul("b"), clean_line("b")).collect()
    assert rows[0][0] == "café,a\x00b"
    assert bytes(rows[0][1]) == b"caf\xe9,ab"
    assert rows[0][2] == "café,ab"
    assert rows[1][0] == "café\r" and rows[1][2] == "café"


def test_csv_cells(spark):
    lines = ['a,,"x ""y"", z",,"unclosed,q', ',a,', 'ab"c,d', '""', 'one']
    got = [r[0] for r in _one_column(spark, lines).select(csv_cells("v")).collect()]
    assert got == [["a", None, 'x "y", z', None, "unclosed,q"], [None, "a", None],
                   ['ab"c', "d"], [None], ["one"]]


def test_csv_scan_binds_by_name(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('Extra,District,Primary Type,Case Number,Date,Block,Arrest,Latitude,Longitude\n')
        f.write('z,007,"x ""y"", z",C1,01/01/2024 12:00:00 AM,B,true,,-87.6\n')
    raw = csv_scan(spark, path)
    assert "Primary_Type" in raw.columns and "Case_Number" in raw.columns
    row = csv_scan_schema(spark, path).collect()[0]
    assert row["Primary_Type"] == 'x "y", z'
    assert row["District"] == "007"
    assert row["Latitude"] is None
    assert list(bind_columns(raw, ["District", "Ward"]).collect()[0]) == ["007", None]


def test_csv_round_trip(spark, data_root, scratch):
    import os

    from blotter.sources.tables import write_csv

    source = spark.read.parquet(os.path.join(data_root, "odd", "crime_records.parquet"))
    write_csv(source, f"{scratch}/csv")
    back = csv_scan(spark, f"{scratch}/csv", multiline=True)
    assert back.columns == source.columns
    # In the export an empty cell is a missing value, so '' comes back as NULL.
    expected = [tuple(None if v == "" else v for v in r) for r in source.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_long_quoted_cells_and_text_behind_json(spark):
    from pyspark.sql import functions as F

    from blotter.functions.json import is_json_object
    from blotter.functions.text import CSV_CELL
    from blotter.functions.values import district_int

    cell = '"' + "x," * 50_000 + "x"
    rows = spark.createDataFrame([(f'a,{cell}"',), (f"a,{cell}",)], "line string")
    found = rows.select(F.regexp_extract_all("line", F.lit(CSV_CELL), F.lit(0)).alias("cells"))
    assert [r.cells for r in found.collect()] == [["a", f'{cell}"'], ["a", cell]]
    texts = ['{"a":"b"}', '{"a":1} more', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":"b\tc"}', "[1]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object("t").alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False, False, False, False, False]
    rows = spark.createDataFrame([("8\t",)], "t string").select(district_int("t").alias("d"))
    assert rows.first().d == 8
