"""Burst alerts, trailing and running counts against hand-worked cases and a brute force."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.operators.bursts import burst_alerts, cumulative_alerts, hopping_alerts
from blotter.operators.windows import SECOND_US, running_count, trailing_count

S = SECOND_US

# One district, 60 s window, alert at 5 or more, 10 s cooldown: event seconds -> (second, count).
CASES = [
    ([0, 1, 2, 3], []),
    ([0, 1, 2, 3, 4], [(4, 5)]),
    ([0, 15, 30, 45, 60], []),
    ([0, 1, 2, 3, 4, 5, 13, 14], [(4, 5), (14, 8)]),
    ([0, 1, 2, 3, 4, 10, 16, 22, 28], [(4, 5), (16, 7), (28, 9)]),
    ([0, 0, 0, 0, 0, 0], [(0, 5)]),
]


def _events(spark, rows):
    return spark.createDataFrame(rows, "k string, us long, id string")


def _alerts(df, **kw):
    out = burst_alerts(df, "k", "us", ["id"], **kw)
    return sorted((r["k"], r["us"], r["event_count"]) for r in out.collect())


@pytest.mark.parametrize("seconds,expected", CASES)
def test_burst_cases(spark, seconds, expected):
    rows = [("d", s * S, f"{i:04d}") for i, s in enumerate(seconds)]
    got = _alerts(_events(spark, rows))
    assert got == [("d", s * S, n) for s, n in expected]


def test_other_district_does_not_unmute(spark):
    rows = [("a", s * S, f"a{i}") for i, s in enumerate([0, 1, 2, 3, 4, 15])] + [("b", 13 * S, "b0")]
    got = _alerts(_events(spark, rows))
    assert got == [("a", 4 * S, 5), ("a", 15 * S, 6)]


def brute_bursts(rows, window, threshold, cooldown):
    out = []
    by_key = {}
    for k, us, i in rows:
        by_key.setdefault(k, []).append((us, i))
    for k, evs in by_key.items():
        evs.sort()
        last = None
        for n, (us, i) in enumerate(evs):
            count = sum(1 for u, _ in evs[: n + 1] if u > us - window)
            if count >= threshold and (last is None or us >= last + cooldown):
                out.append((k, us, count))
                last = us
    return sorted(out)


event_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), st.integers(0, 5)),
    min_size=0, max_size=120)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(event_rows, st.sampled_from([2, 7, 30, 1_000_000]))
def test_bursts_match_brute_force(spark, raw, range_rows):
    # Seconds with sub-second jitter; small ranges force windows and mutes across several of them.
    rows = [(k, s * S // 4 + j, f"{n:05d}") for n, (k, s, j) in enumerate(raw)]
    expected = brute_bursts(rows, 20 * S, 3, 7 * S)
    got = _alerts(_events(spark, rows), window_us=20 * S, threshold=3, cooldown_us=7 * S,
                  range_rows=range_rows)
    assert got == expected


@pytest.mark.parametrize("seconds,expected", CASES)
def test_burst_cases_across_ranges(spark, seconds, expected):
    rows = [("d", s * S, f"{i:04d}") for i, s in enumerate(seconds)]
    assert _alerts(_events(spark, rows), range_rows=1) == [("d", s * S, n) for s, n in expected]


def test_dense_run_across_ranges(spark):
    # A district above the threshold for ten minutes, one event every 0.3 s.
    rows = [("d", i * 300_000, f"{i:05d}") for i in range(2000)] + [("e", 5 * S, "e")]
    expected = brute_bursts(rows, 60 * S, 5, 10 * S)
    assert _alerts(_events(spark, rows), range_rows=100) == expected
    assert _alerts(_events(spark, rows)) == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(event_rows)
def test_counts_ignore_ranges(spark, raw):
    rows = [(k, s * S // 2, f"{n:05d}") for n, (k, s, _) in enumerate(raw)]
    df = _events(spark, rows)
    expected_trailing = {}
    expected_running = {}
    for k in {r[0] for r in rows}:
        evs = sorted((us, i) for kk, us, i in rows if kk == k)
        for n, (us, i) in enumerate(evs):
            expected_running[i] = n + 1
            expected_trailing[i] = sum(1 for u, _ in evs[: n + 1] if u > us - 30 * S)
    for size in (2, 15, 10**9):
        tr = trailing_count(df, "k", "us", ["id"], 30 * S, range_rows=size)
        assert {r["id"]: r["event_count"] for r in tr.collect()} == expected_trailing
        rc = running_count(df, "k", "us", ["id"], range_rows=size)
        assert {r["id"]: r["event_count"] for r in rc.collect()} == expected_running


def test_cumulative_alerts_past_threshold(spark):
    rows = [("d", i * S, f"{i:04d}") for i in range(102)] + [("e", 5 * S, "e0")]
    out = cumulative_alerts(_events(spark, rows), "k", "us", ["id"], threshold=100, range_rows=20)
    assert sorted((r["k"], r["event_count"]) for r in out.collect()) == [("d", 101), ("d", 102)]


def test_hopping_windows(spark):
    at = 600 * S
    hundred = [("d", at, f"{i}") for i in range(100)]
    assert hopping_alerts(_events(spark, hundred), "k", "us").count() == 0
    hundred_one = hundred + [("d", at, "x")]
    out = hopping_alerts(_events(spark, hundred_one), "k", "us").collect()
    starts = sorted(r["window_start"] for r in out)
    assert len(out) == 5 and all(r["event_count"] == 101 for r in out)
    assert [int(s.timestamp()) for s in starts] == [360, 420, 480, 540, 600]
    assert all(int(r["timestamp"].timestamp()) == int(r["window_start"].timestamp()) + 300 for r in out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(event_rows)
def test_runs_split_across_arrow_batches(spark, raw):
    rows = [(k, s * S // 4 + j, f"{n:05d}") for n, (k, s, j) in enumerate(raw)]
    expected = brute_bursts(rows, 20 * S, 3, 7 * S)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = _alerts(_events(spark, rows), window_us=20 * S, threshold=3, cooldown_us=7 * S)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(event_rows)
def test_bursts_of_tied_rows(spark, raw):
    # Many rows share an instant, which then spans several ranges.
    rows = [(k, (s // 40) * S, f"{n:05d}") for n, (k, s, _) in enumerate(raw)]
    expected = brute_bursts(rows, 20 * S, 3, 7 * S)
    got = _alerts(_events(spark, rows), window_us=20 * S, threshold=3, cooldown_us=7 * S,
                  range_rows=5)
    assert got == expected


def test_one_instant_holding_most_rows(spark):
    rows = [("d", 5 * S, f"{i:05d}") for i in range(3000)] + [("d", i * S, f"x{i}") for i in range(10)]
    df = _events(spark, rows)
    counted = trailing_count(df, "k", "us", ["id"], 60 * S, range_rows=100)
    got = sorted(r["event_count"] for r in counted.filter("us = 5000000").collect())
    # Five earlier rows, then the 3000 tied rows in id order, then 'x5' (it sorts after them).
    assert got == list(range(6, 3007))
    numbered = running_count(df, "k", "us", ["id"], range_rows=100)
    assert sorted(r["event_count"] for r in numbered.collect()) == list(range(1, 3011))
