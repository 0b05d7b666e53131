"""Raw export lines: per-file headers, odd encodings and broken lines (all made up)."""

import json

from blotter.sources import export_lines as ex

HEADER = b"ID,Case Number,Date,Block,Primary Type,District,Arrest,Latitude,Longitude"
REVERSED = b"Longitude,Latitude,Arrest,District,Primary Type,Block,Date,Case Number,ID,X Coordinate"


def _lines(spark, files):
    rows = [(name, i + 1, bytearray(line)) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


FILES = {
    "a.csv": [
        HEADER + b"\r",
        b'1,C1,01/01/2024 12:00:00 AM,"BLOCK, ""A""",THEFT,008,true,41.8,-87.6\r',
        b"2,C2,01/01/2024 12:00:00 AM,B\xe9,THEFT,,false,,",
        b"3,C3,01/01/2024 12:00:00 AM,B\x00C,THEFT",
        b"",
        b"\r",
        b'4,C4,01/01/2024 12:00:00 AM,"unclosed, block',
    ],
    "b.csv": [
        REVERSED,
        b"-87.6,41.8,true,011,ASSAULT,BLK,01/02/2024 01:00:00 PM,C5,5,1000",
    ],
}


def test_parse_lines(spark):
    rows = {(r["file_name"], r["line_no"]): r for r in ex.parse_lines(_lines(spark, FILES)).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 7), ("b.csv", 2)}
    first = rows[("a.csv", 2)]
    assert first["Block"] == 'BLOCK, "A"' and first["Longitude"] == "-87.6"
    assert first["Ward"] is None
    latin = rows[("a.csv", 3)]
    assert latin["Block"] == "Bé" and latin["District"] is None and latin["Latitude"] is None
    short = rows[("a.csv", 4)]
    assert short["Block"] == "BC" and short["District"] is None and short["Longitude"] is None
    assert rows[("a.csv", 7)]["Block"] == "unclosed, block"
    rev = rows[("b.csv", 2)]
    assert (rev["ID"], rev["Case_Number"], rev["District"], rev["Longitude"]) == ("5", "C5", "011", "-87.6")


def test_headers(spark):
    got = {(r["file_name"], r["position"]): (r["source_name"], r["column_name"])
           for r in ex.header_columns(_lines(spark, FILES)).collect()}
    assert got[("a.csv", 2)] == ("Case Number", "Case_Number")
    assert got[("a.csv", 9)] == ("Longitude", "Longitude")
    assert got[("b.csv", 10)] == ("X Coordinate", "X_Coordinate")


def test_event_messages(spark):
    got = {(r["file_name"], r["line_no"]): json.loads(r["value"])
           for r in ex.event_messages(_lines(spark, FILES)).collect()}
    assert got[("a.csv", 3)]["district"] == "" and got[("a.csv", 3)]["block"] == "Bé"
    assert got[("a.csv", 4)]["arrest"] is None
    assert got[("b.csv", 2)]["case_number"] == "C5"


def test_scrub_and_decode(spark):
    lines = _lines(spark, FILES)
    scrubbed = {r["line_no"]: bytes(r["line"]) for r in ex.scrub_lines(lines).collect() if r["file_name"] == "a.csv"}
    assert scrubbed[4] == b"3,C3,01/01/2024 12:00:00 AM,BC,THEFT"
    assert scrubbed[3] == FILES["a.csv"][2]
    decoded = {r["line_no"]: (r["text"], r["encoding"]) for r in ex.decode_lines(lines).collect()
               if r["file_name"] == "a.csv"}
    assert decoded[3][1] == "ISO-8859-1" and decoded[2][1] == "UTF-8"
    assert decoded[4][0] == "3,C3,01/01/2024 12:00:00 AM,B\x00C,THEFT"
