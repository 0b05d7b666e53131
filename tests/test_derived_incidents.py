"""Operators on incident rows that Spark derives from the ``events`` table, checked against
values stated independently for that derivation (sf0.01)."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.values import key_or_default
from blotter.operators import compare as cmp
from blotter.operators import incidents as inc
from blotter.operators.bursts import burst_alerts, cumulative_alerts, hopping_alerts
from blotter.operators.counts import pearson
from blotter.operators.hotspots import fit_centers, hotspot_counts
from blotter.plans.reports import type_rates

HOUR = 3_600_000_000


def derive(spark, data_root, scale):
    events = spark.read.parquet(os.path.join(data_root, scale, "events.parquet"))
    uid = F.col("user_id")
    eid = F.col("event_id")
    lat = F.when(eid % 50 != 0, (F.lit(416500) + uid % 5 * 800 + eid % 97 - 48) / F.lit(1e4))
    lon = F.when(eid % 50 != 0, (F.lit(-878500) + uid * 2 % 5 * 600 + eid % 89 - 44) / F.lit(1e4))
    ts = F.col("ts").cast("timestamp")
    return events.select(
        eid.cast("string").alias("ID"),
        F.concat(F.lit("C"), F.lpad(eid.cast("string"), 8, "0")).alias("Case_Number"),
        F.date_format(ts, "MM/dd/yyyy hh:mm:ss a").alias("Date"),
        F.concat(F.lit("BLOCK "), uid.cast("string")).alias("Block"),
        F.col("event_type").alias("Primary_Type"),
        F.lpad((uid % 25 + 1).cast("string"), 3, "0").alias("District"),
        F.when(F.col("value") > 80, "true").otherwise("false").alias("Arrest"),
        lat.cast("string").alias("Latitude"),
        lon.cast("string").alias("Longitude"),
        ts.alias("_ts"),
        eid.alias("_id"),
    )


@pytest.fixture(scope="module")
def incidents(spark, data_root):
    return derive(spark, data_root, "sf0.01").cache()


# Stated per scale: incidents, districts, arrests, valid points, Pearson's r, cumulative alerts
# (over 100), burst alerts (6 h, 5 or more, 1 h cooldown), hopping alerts (6 h by 1 h, over 8).
STATED = {
    "sf0.001": (1_000, 15, 213, 980, 0.1382, 0, 2, 0),
    "sf0.01": (10_000, 25, 1_985, 9_800, 0.1996, 7_500, 2_745, 118),
    "sf0.1": (100_000, 25, 19_972, 98_000, 0.4787, 97_500, 15_266, 18_070),
}


@pytest.mark.parametrize("scale", sorted(STATED))
def test_stated_values_per_scale(spark, data_root, scale):
    n, districts, arrests, valid, r, cumulative, bursts, hopping = STATED[scale]
    df = derive(spark, data_root, scale).cache()
    rates = cmp.district_rates(df)
    assert df.count() == n and rates.count() == districts
    assert rates.agg(F.sum("total_arrests")).collect()[0][0] == arrests
    assert inc.valid_coordinates(df).count() == valid
    assert round(pearson(rates, "total_crimes", "total_arrests").collect()[0][0], 4) == r
    timed = _timed(df)
    assert cumulative_alerts(timed, "district_key", "_us", ["_id"], threshold=100).count() == cumulative
    assert burst_alerts(timed, "district_key", "_us", ["_id"], window_us=6 * HOUR, threshold=5,
                        cooldown_us=HOUR).count() == bursts
    assert hopping_alerts(timed, "district_key", "_us", length_us=6 * HOUR, slide_us=HOUR,
                          threshold=8).count() == hopping
    df.unpersist()


def test_counts_and_rates(incidents):
    assert incidents.count() == 10_000
    rates = cmp.district_rates(incidents)
    assert rates.count() == 25
    assert sum(r["total_arrests"] for r in rates.collect()) == 1_985
    top = rates.orderBy(F.desc("arrest_rate"), F.asc_nulls_first("district")).limit(3).collect()
    assert [tuple(r) for r in top] == [("004", 405, 109, 26.91), ("015", 409, 91, 22.25),
                                       ("003", 380, 84, 22.11)]
    by_type = type_rates(incidents).orderBy(F.desc("arrest_rate")).collect()
    assert tuple(by_type[0]) == ("click", 2006, 422, 21.04)
    assert tuple(by_type[-1]) == ("purchase", 1981, 367, 18.53)
    r = pearson(rates, "total_crimes", "total_arrests").collect()[0][0]
    assert round(r, 4) == 0.1996
    assert inc.valid_coordinates(incidents).count() == 9_800
    assert inc.trends(incidents).count() == 7


def _timed(incidents):
    return incidents.select(key_or_default("District").alias("district_key"), "_id",
                            F.unix_micros("_ts").alias("_us"))


def test_alert_rules(incidents):
    timed = _timed(incidents)
    bursts = burst_alerts(timed, "district_key", "_us", ["_id"], window_us=6 * HOUR, threshold=5,
                          cooldown_us=HOUR)
    assert bursts.count() == 2_745
    hopping = hopping_alerts(timed, "district_key", "_us", length_us=6 * HOUR, slide_us=HOUR,
                             threshold=8)
    assert hopping.count() == 118
    cumulative = cumulative_alerts(timed, "district_key", "_us", ["_id"], threshold=100)
    assert cumulative.count() == 7_500


def test_hotspot_centres(spark, incidents):
    points = inc.valid_coordinates(incidents)
    table = hotspot_counts(points, fit_centers(points), spark).collect()
    expected = [(41.649950, -87.849974, 1976), (41.729987, -87.730036, 1922),
                (41.810117, -87.610057, 2024), (41.890029, -87.789992, 1924),
                (41.969901, -87.669987, 1954)]
    got = [(r["latitude"], r["longitude"], r["crime_count"]) for r in table]
    for (lat, lon, n), (elat, elon, en) in zip(got, expected):
        assert abs(lat - elat) < 2e-6 and abs(lon - elon) < 2e-6 and n == en
