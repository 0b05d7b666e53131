"""Physical plans keep the properties the jobs rely on at scale: only needed columns are read,
filters reach the scan, aggregation happens before joins and row-wise jobs never shuffle."""

import os

import pytest

from blotter.plans import compare, export, reports, topic


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_counts_read_one_column_and_aggregate_partially(spark, base, capsys):
    plan = _plan(reports.count_by_type(spark, base), capsys)
    assert "ReadSchema: struct<Primary_Type:string>" in plan
    assert "partial_count" in plan


def test_row_wise_jobs_do_not_shuffle(spark, base, capsys):
    for job in (reports.typed_incidents, reports.valid_points, reports.parse_incident_time,
                topic.classify_event_messages, export.decode_with_fallback):
        assert "Exchange" not in _plan(job(spark, base), capsys), job.__name__


def test_filters_reach_the_scan(spark, base, capsys):
    assert "PushedFilters: [IsNotNull(Arrest), EqualTo(Arrest,true)]" in _plan(
        reports.arrested_incidents(spark, base), capsys)
    plan = _plan(export.parse_export_lines(spark, base), capsys)
    assert "EqualTo(line_no,1)" in plan and "GreaterThan(line_no,1)" in plan


def test_sides_are_aggregated_before_the_join(spark, base, capsys):
    plan = _plan(compare.crime_vs_violence(spark, base), capsys)
    tree = plan.split("\n\n")[0]
    # Partial and final aggregation on each side, below the join.
    assert tree.index("Join") < tree.rindex("HashAggregate")
    assert tree.count("HashAggregate") >= 4
    assert "ReadSchema: struct<Arrest:string,District:string>" in plan
    assert "ReadSchema: struct<DISTRICT:string>" in plan


def test_top_k_is_planned_as_take_ordered(spark, base, capsys):
    assert "TakeOrderedAndProject" in _plan(reports.top_types(spark, base), capsys)
