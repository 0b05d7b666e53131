"""Weekly spikes, grid significance and column profiles on small made-up rows."""

import datetime
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators.profile import column_profile
from blotter.operators.space import cell_significance
from blotter.operators.spikes import weekly_spikes

MONDAY = datetime.datetime(2024, 1, 1)


def test_weekly_spikes_equal_brute_force(spark):
    random.seed(2)
    counts = {(s, w): random.choice([0, 0, 1, 2, 3, 6, 12]) for s in ("a", None, " a") for w in range(30)}
    # Mean 1 and deviation 1 before week 8, so 4 equals the limit and 5 passes it.
    counts |= {("tie", w): 2 * (w % 2) + (w == 8) * 7 for w in range(9)}
    # Mean 2 and deviation 1: 5 equals the limit and is no spike.
    counts |= {("even", w): 1 + 2 * (w % 2) if w < 8 else 5 for w in range(9)}
    rows = [(s, MONDAY + datetime.timedelta(weeks=w, hours=random.randrange(168)))
            for (s, w), n in counts.items() for _ in range(n)] + [("a", None)]
    first = min(w for (_, w), n in counts.items() if n)
    want = set()
    for (s, w), n in counts.items():
        base = [counts.get((s, w - k), 0) for k in range(1, 9)]
        if w - 8 >= first and n >= 5 and n > statistics.mean(base) + 3 * statistics.pstdev(base) + 1e-9:
            want.add((s, (MONDAY + datetime.timedelta(weeks=w)).date(), n, round(statistics.pstdev(base), 9)))
    found = weekly_spikes(spark.createDataFrame(rows, "series string, ts timestamp"), ["series"], "ts").collect()
    assert {(r.series, r.week_start, r.crime_count, round(r.baseline_deviation, 9)) for r in found} == want
    assert {"tie", None} <= {r.series for r in found} and "even" not in {r.series for r in found}


def test_grid_significance_equals_brute_force(spark):
    random.seed(3)
    points = [(random.gauss(0, 2), random.gauss(-1, 2)) for _ in range(300)] + [(0.5, 0.5)] * 100
    cells = Counter((int(a // 1), int(b // 1)) for a, b in points)
    n, mean, deviation = len(cells), statistics.mean(cells.values()), statistics.pstdev(cells.values())
    found = cell_significance(spark.createDataFrame(points, "lat double, lon double"), 1).collect()
    assert {(r.cell_row, r.cell_col): r.crime_count for r in found} == cells
    for r in found:
        near = [c for (a, b), c in cells.items() if abs(a - r.cell_row) <= 1 and abs(b - r.cell_col) <= 1]
        w = len(near)
        assert r.nearby_count == sum(near)
        assert r.z_score == pytest.approx((sum(near) - w * mean) / (deviation * ((n * w - w * w) / (n - 1)) ** 0.5))


@pytest.mark.parametrize("points", [[], [(1.0, 1.0)], [(1.0, 1.0), (5.0, 5.0)]])
def test_nothing_to_compare_gives_no_score(spark, points):
    found = cell_significance(spark.createDataFrame(points, "lat double, lon double"), 1).collect()
    assert [r.z_score for r in found] == [None] * len(points)


def test_profile_of_odd_values(spark):
    rows = [("x", None), ("x ", ""), (" ", "b"), (None, "a"), ("y", "a"), ("x", "b"), ("\t", None)]
    found = column_profile(spark.createDataFrame(rows, "k string, `v.w` string"), {"k": lambda c: F.length(c) == 1})
    assert {tuple(r) for r in found.collect()} == {
        ("k", 1, 1, 1, 1, 5, "x", 2), ("v.w", 2, 1, 0, 0, 3, "a", 2)}
    empty = column_profile(spark.createDataFrame([(None,)], "k string"), {}).collect()
    assert [tuple(r) for r in empty] == [("k", 1, 0, 0, 0, 0, None, 0)]


def test_profile_counts_each_column_on_its_own(spark):
    # Otherwise a task would hold the different values of all columns at once.
    table = spark.createDataFrame([("x", "y", "z")], "k string, l string, m string")
    plan = column_profile(table, {})._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate(keys=[value#") == 2 * len(table.columns)
