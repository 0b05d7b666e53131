"""The incident table that is merged by ID, and the import of export files against plain Python."""

import csv
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.operators.revisions import current_versions
from blotter.plans import stores
from blotter.sources.stores import ParquetStore
from blotter.sources.tables import INCIDENT_COLUMNS
from blotter.sources.versioned import VersionedTable
from test_brute_force import parse_time
from test_revisions import SCHEMA, _row

OLD, NEW = "01/02/2024 10:00:00 AM", "01/03/2024 10:00:00 AM"


def test_merges_rewrite_only_what_changes(spark, scratch):
    table = VersionedTable(f"{scratch}/t", "ID", INCIDENT_COLUMNS, buckets=8)
    rows = [_row(str(i), OLD) for i in range(200)]
    assert table.read(spark).count() == 0
    assert table.merge(spark.createDataFrame(rows, SCHEMA), current_versions) == set(range(8))
    before = table.versions(spark)
    older = [_row("3", None, arrest="true"), _row("4", OLD)]
    assert table.merge(spark.createDataFrame(rows + older, SCHEMA), current_versions) == set()
    changed = table.merge(spark.createDataFrame([_row("3", NEW, arrest="true"), _row("4", OLD)], SCHEMA),
                          current_versions)
    assert len(changed) == 1
    assert {b for b, v in table.versions(spark).items() if v != before[b]} == changed
    found = {r.ID: r.Arrest for r in table.read(spark).collect()}
    assert found == {str(i): "true" if i == 3 else "false" for i in range(200)}


def test_a_merge_moves_whole_rows_once(spark, scratch):
    table = VersionedTable(f"{scratch}/t", "ID", INCIDENT_COLUMNS, buckets=2)
    plans = []

    def latest(rows, *keys):
        chosen = current_versions(rows, *keys)
        plans.append(chosen._jdf.queryExecution().sparkPlan().toString())
        return chosen

    assert table.merge(spark.createDataFrame([_row(str(i), OLD) for i in range(40)], SCHEMA), latest) == {0, 1}
    assert len(plans) == 1
    # New keys in every bucket tell without a look at whole rows that all of them change.
    assert table.merge(spark.createDataFrame([_row(str(i), OLD) for i in range(20, 60)], SCHEMA), latest) == {0, 1}
    assert len(plans) == 2 and table.read(spark).count() == 60


def test_a_merge_that_fails_leaves_the_table_readable(spark, scratch):
    table = VersionedTable(f"{scratch}/t", "ID", INCIDENT_COLUMNS, buckets=2)
    table.merge(spark.createDataFrame([_row("1", OLD)], SCHEMA), current_versions)
    # What a merge leaves behind that stopped while it wrote its list.
    os.makedirs(f"{scratch}/t/lists/2")
    Path(f"{scratch}/t/lists/2/part-0.parquet").write_bytes(b"PAR1")
    assert [r.Updated_On for r in table.read(spark).collect()] == [OLD]
    table.merge(spark.createDataFrame([_row("1", NEW)], SCHEMA), current_versions)
    assert [r.Updated_On for r in table.read(spark).collect()] == [NEW]


def imported(base):
    """The current version of every incident in both inputs, and the lines without an ID."""
    rows, lost, headers = [], set(), {}
    lines = {(r["file_name"], r["line_no"]): r["line"] for r in pq.read_table(
        os.path.join(base, "crime_csv_lines.parquet")).to_pylist()}
    for (file, number), line in sorted(lines.items()):
        try:
            text = line.decode()
        except UnicodeDecodeError:
            text = line.decode("latin-1")
        text = text.replace("\x00", "").removesuffix("\r")
        if not text:
            continue
        cells = next(csv.reader([text + '"' if text.count('"') % 2 else text]))
        if number == 1:
            headers[file] = [c.replace(" ", "_") for c in cells]
            continue
        row = dict(zip(headers.get(file, []), cells, strict=False))
        row = tuple(row.get(c) or None for c in INCIDENT_COLUMNS)
        if row[0] is None:
            lost.add((file, number))
        else:
            rows.append(row)
    rows += [tuple(r[c] for c in INCIDENT_COLUMNS) for r in pq.read_table(
        os.path.join(base, "crime_records.parquet")).to_pylist()]
    best = {}
    for row in rows:
        time = parse_time(row[INCIDENT_COLUMNS.index("Updated_On")])
        rank = (time is not None, time and time.timestamp(), [(c is not None, (c or "").encode()) for c in row])
        if row[0] not in best or rank > best[row[0]][0]:
            best[row[0]] = rank, row
    return {row for _, row in best.values()}, lost


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_imported_files_equal_brute_force(spark, data_root, scratch, scale):
    base, store = os.path.join(data_root, scale), ParquetStore(f"{scratch}/out")
    rows, lost = imported(base)
    found = [tuple(r) for r in stores.import_export_files(spark, base, store).collect()]
    assert len(found) == len(rows) and set(found) == rows
    quarantine = store.read(spark, "import_quarantine").select("file_name", "line_no").distinct()
    assert {tuple(r) for r in quarantine.collect()} == lost
    table = stores.incident_table(store, "incidents_imported")
    before = table.versions(spark)
    stores.import_export_files(spark, base, store)
    assert table.versions(spark) == before
