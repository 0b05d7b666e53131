"""The command-line runner finds every job and runs one."""

import os

from blotter.__main__ import jobs, main


def test_jobs_are_found():
    names = set(jobs())
    assert {"incident_report_batch", "backfill_burst_alerts", "live_burst_alerts",
            "parse_export_lines", "hotspot_table", "dashboard_refresh"} <= names
    assert "stored_rates" not in names and "district_comparison" not in names
    assert len(names) >= 66


def test_run_and_write(spark, data_root, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_types", os.path.join(data_root, "sf0.001"), "--write", out]) == 0
    assert spark.read.parquet(out).count() <= 10
    assert main(["--list"]) == 0
