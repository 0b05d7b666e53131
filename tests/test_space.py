"""Incidents that others follow nearby against brute force, with made-up places."""

import math
import random

import pytest

from blotter.operators import space
from blotter.operators.space import EARTH_KM, followed_nearby, station_distances

DAY = 86_400_000_000


def km(a, b):
    p, q = (math.radians(x[0]) for x in (a, b))
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(half))


@pytest.mark.parametrize("center", [(41.88, -87.63), (0.0, 180.0), (89.9995, 10.0)])
def test_followed_equals_brute_force(spark, center):
    random.seed(8)
    rows = []
    for i in range(700):
        spread = random.choice([0.0, 0.0008, 0.01])
        lat = min(90.0, center[0] + random.uniform(-spread, spread))
        lon = (center[1] + random.uniform(-spread, spread) + 180) % 360 - 180
        rows.append((random.choice(["A", "B", None]), str(i if random.random() < 0.7 else i // 9),
                     random.randint(0, 200) * DAY // 2, lat, lon))
    rows += rows[:40]
    found = followed_nearby(spark.createDataFrame(rows, "kind string, id string, _us long, lat double, lon double"),
                            0.2, 14 * DAY).collect()
    want = {a: any(b[0] == a[0] and b[1] != a[1] and a[2] < b[2] <= a[2] + 14 * DAY and km(a[3:], b[3:]) <= 0.2
                   for b in rows) for a in set(rows)}
    assert {(r.kind, r.id, r._us, r.lat, r.lon): r.followed for r in found} == want
    assert sum(r.n for r in found) == len(rows) and 0 < sum(want.values()) < len(want)


def test_search_stores_only_the_incidents(spark, monkeypatch):
    stored, stage = [], space.stage
    monkeypatch.setattr(space, "stage", lambda rows, label: stored.append(rows.columns) or stage(rows, label))
    columns = ["kind", "id", "_us", "lat", "lon"]
    rows = spark.createDataFrame([("A", "1", 0, 1.0, 1.0)], "kind string, id string, _us long, lat double, lon double")
    assert followed_nearby(rows, 0.2, 14 * DAY).count() == 1
    assert stored == [[*columns, "n"], [*columns, "n", "followed"]]


def test_station_ties_and_empty_districts(spark):
    stations = spark.createDataFrame([(2, "b", 0.0, 1.0), (1, "a", 0.0, -1.0), (3, "c", 50.0, 0.0)],
                                     "district int, district_name string, lat double, lon double")
    incidents = spark.createDataFrame([(2, 0.0, 0.0), (2, 0.0, -0.5), (None, 0.0, 0.0), (9, 0.0, 3.0)],
                                      "district int, lat double, lon double")
    found = {r.district: r for r in station_distances(incidents, stations).collect()}
    assert [(found[i].incidents, found[i].nearer_elsewhere, found[i].nearest_incidents) for i in (1, 2, 3)] == \
        [(0, 0, 3), (2, 1, 1), (0, 0, 0)]
    assert found[1].median_km is None
    assert found[2].median_km == pytest.approx((km((0, 0), (0, 1)) + km((0, -0.5), (0, 1))) / 2)
    assert sum(r.nearest_incidents for r in station_distances(incidents.limit(0), stations).collect()) == 0
