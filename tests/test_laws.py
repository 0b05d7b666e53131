"""Laws that hold for any input: counts sum to the rows, alerts respect the cooldown, and exact
operators do not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.operators.bursts import burst_alerts
from blotter.operators.counts import count_by, rate_by

S = 1_000_000

# Made-up incident rows: a district text (odd spellings and NULL included) and an arrest flag.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["008", "8", " 008 ", "", None, "011"]),
              st.sampled_from(["true", "false", "TRUE", None]),
              st.integers(0, 300)),
    min_size=0, max_size=80)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_group_counts_sum_to_the_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, "District string, Arrest string, t int").repartition(parts)
    counts = count_by(df, "District").collect()
    assert sum(r["count"] for r in counts) == len(rows)
    rates = rate_by(df, ["District"]).collect()
    assert sum(r["total"] for r in rates) == len(rows)
    assert sum(r["arrests"] for r in rates) == sum(1 for r in rows if r[1] == "true")
    assert all(0.0 <= r["arrest_rate"] <= 100.0 for r in rates)


@SETTINGS
@given(rows_strategy, st.integers(1, 7), st.integers(1, 9))
def test_alerts_are_a_cooldown_apart_and_ignore_partitioning(spark, rows, parts, other):
    events = [(d if d is not None else "000", t * S // 3, f"{i:04d}") for i, (d, _, t) in enumerate(rows)]
    df = spark.createDataFrame(events, "k string, us long, id string")

    def alerts(frame):
        out = burst_alerts(frame, "k", "us", ["id"], window_us=30 * S, threshold=2, cooldown_us=9 * S)
        return sorted((r["k"], r["us"], r["event_count"]) for r in out.collect())

    first = alerts(df.repartition(parts))
    assert first == alerts(df.repartition(other, F.col("id")))
    by_key = {}
    for k, us, _ in first:
        by_key.setdefault(k, []).append(us)
    for times in by_key.values():
        assert all(b - a >= 9 * S for a, b in zip(times, times[1:]))
