"""Jobs that write result tables: contents, overwrite semantics and quarantine."""

import os

from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.plans import alerts, compare, reports, stores
from blotter.sources.stores import ParquetStore


def _base(data_root):
    return os.path.join(data_root, "odd")


def test_typed_incidents_and_quarantine(spark, data_root, scratch):
    base = _base(data_root)
    store = ParquetStore(scratch)
    written = stores.store_typed_incidents(spark, base, store)
    raw = spark.read.parquet(os.path.join(base, "crime_records.parquet"))
    quarantined = store.read(spark, "incidents_quarantine")
    assert written.count() + quarantined.count() == raw.count()
    assert written.filter(F.col("ts").isNull()).count() == 0
    assert set(r[0] for r in quarantined.select("reason").distinct().collect()) <= {"bad_date"}
    assert quarantined.count() == raw.filter(parse_time("Date").isNull()).count()
    mismatched = written.filter((F.year("ts") != F.col("year")) | (F.month("ts") != F.col("month")))
    assert mismatched.count() == 0
    assert any(name.startswith("year=") for name in os.listdir(store.path("incidents")))


def test_overwrites_replace_contents(spark, data_root, scratch):
    base = _base(data_root)
    store = ParquetStore(scratch)
    first = stores.store_crime_trends(spark, base, store).count()
    again = stores.store_crime_trends(spark, base, store)
    assert again.count() == first
    total = again.agg(F.sum("crime_count")).collect()[0][0]
    assert total == spark.read.parquet(os.path.join(base, "crime_records.parquet")).count()
    rates = stores.store_arrest_rates(spark, base, store)
    assert dict(rates.dtypes)["arrest_rate"] == "decimal(10,2)"
    corr = compare.store_correlations(spark, base, store)
    kinds = {r[0] for r in corr.select("correlation_type").distinct().collect()}
    assert kinds <= {"crime_vs_arrests", "crime_vs_violence", "crime_per_offender"}


def test_dedupe_rewrites_alert_table(spark, data_root, scratch):
    base = _base(data_root)
    store = ParquetStore(scratch)
    deduped = alerts.dedupe_stored_alerts(spark, base, store)
    identity = ["district", "timestamp", "event_count", "threshold", "severity"]
    assert deduped.count() == deduped.select(*identity).distinct().count()


def test_dashboard_parts(spark, data_root):
    board = alerts.dashboard(spark, _base(data_root))
    summary = board.summary.collect()[0]
    assert summary["total_alerts"] == spark.read.parquet(os.path.join(_base(data_root), "alert_rows.parquet")).count()
    assert board.latest.count() == min(100, summary["total_alerts"])
    assert board.latest_detail.count() == min(10, summary["total_alerts"])
    assert sum(r["count"] for r in board.by_hour.collect()) == board.latest.count()
    assert board.top_rates.count() <= 10


def test_report_side_outputs(spark, data_root):
    report = reports.incident_report(spark, _base(data_root))
    rows = report.row_count.collect()[0]["rows"]
    assert report.top_types.count() <= 10 and report.top_districts.count() <= 15
    assert all(r["total"] > 100 for r in report.top_arrest_types.collect())
    typed = reports.typed_report(spark, _base(data_root))
    assert sum(r["total"] for r in typed.districts.collect()) == rows
    assert all(r["total"] > 50 for r in typed.top_arrest_types.collect())


def test_jobs_store_their_side_reports(spark, data_root, scratch):
    from blotter.plans import hotspots

    base = _base(data_root)
    store = ParquetStore(scratch)
    raw = spark.read.parquet(os.path.join(base, "crime_records.parquet"))
    main = reports.incident_report_batch(spark, base, store)
    assert main.count() <= 15
    assert store.read(spark, "incident_report_row_count").collect()[0]["rows"] == raw.count()
    top = store.read(spark, "incident_report_top_types").collect()
    assert len(top) <= 10 and top == sorted(top, key=lambda r: -r["count"])
    assert all(r["total"] > 100 for r in store.read(spark, "incident_report_top_arrest_types").collect())
    assert store.read(spark, "incident_report_top_districts").count() <= 15
    reports.typed_incident_report(spark, base, store)
    assert store.read(spark, "typed_report_top_districts").count() <= 20
    compare.district_comparison_report(spark, base, store)
    assert store.read(spark, "comparison_correlation").count() == 1
    assert store.read(spark, "comparison_top_rates").count() <= 15
    alerts.dashboard_refresh(spark, base, store)
    assert store.read(spark, "dashboard_latest").count() <= 100
    assert store.read(spark, "dashboard_latest_detail").columns == ["district", "event_count", "timestamp"]
    hotspots.fit_hotspot_centers(spark, base, store)
    trained = store.read(spark, "hotspot_training_points").collect()[0]["valid_points"]
    assert trained == reports.valid_points(spark, base).count()
