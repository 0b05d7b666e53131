"""Current versions of incidents and the ordered working sample."""

import os

from blotter.operators.revisions import current_versions, head_sample, merge_revisions
from blotter.plans import stores
from blotter.sources.tables import INCIDENT_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in INCIDENT_COLUMNS)


def _row(id_, updated, arrest="false", ptype="THEFT", date="01/01/2024 12:00:00 AM"):
    values = {c: None for c in INCIDENT_COLUMNS}
    values.update(ID=id_, Updated_On=updated, Arrest=arrest, Primary_Type=ptype, Date=date)
    return tuple(values[c] for c in INCIDENT_COLUMNS)


def test_latest_revision_wins(spark):
    rows = [
        _row("1", "01/02/2024 10:00:00 AM"), _row("1", "01/03/2024 10:00:00 AM", arrest="true"),
        _row("1", None, ptype="ROBBERY"),
        _row("2", "01/02/2024 10:00:00 AM", ptype="ASSAULT"), _row("2", "01/02/2024 10:00:00 AM", ptype="BATTERY"),
        _row("3", None), _row("3", "bad date", ptype="ZZZ"), _row("3", None),
        _row("4", "01/02/2024 10:00:00 AM"), _row("4", "01/02/2024 10:00:00 AM"),
    ]
    got = {r["ID"]: r for r in current_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 4
    assert got["1"]["Arrest"] == "true"
    assert got["2"]["Primary_Type"] == "BATTERY"
    assert got["3"]["Updated_On"] == "bad date"


def test_merge_is_idempotent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    first = sorted(tuple(r) for r in stores.merge_incident_revisions(spark, base).collect())
    again = sorted(tuple(r) for r in stores.merge_incident_revisions(spark, base).collect())
    assert first == again
    ids = spark.read.parquet(os.path.join(base, "crime_records.parquet")).select("ID").distinct().count()
    assert len(first) == ids


def test_merge_replaces_only_with_later_versions(spark):
    stored = spark.createDataFrame([_row("1", "01/05/2024 10:00:00 AM", arrest="true")], SCHEMA)
    older = spark.createDataFrame([_row("1", "01/04/2024 10:00:00 AM"), _row("2", None)], SCHEMA)
    got = {r["ID"]: r["Arrest"] for r in merge_revisions(stored, older).collect()}
    assert got == {"1": "true", "2": "false"}


def test_head_sample_matches_a_full_sort(spark):
    rows = [_row(str(i), None, date=d) for i, d in enumerate(
        ["01/02/2024 12:00:00 AM", "bad", None, "01/01/2024 12:00:00 PM", "01/01/2024 12:00:00 AM",
         "01/03/2024 12:00:00 AM", "01/01/2024 12:00:00 AM"])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r["ID"] for r in head_sample(df, 4).collect()] == ["4", "6", "3", "0"]
    assert [r["ID"] for r in head_sample(df, 10).collect()] == ["4", "6", "3", "0", "5", "1", "2"]
