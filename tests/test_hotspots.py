"""K-means hotspots: exact on separated groups, and the stated checks on the export."""

import os
import random

from pyspark.sql import functions as F

from blotter.operators.hotspots import fit_centers, hotspot_counts
from blotter.operators.incidents import valid_coordinates
from blotter.plans import hotspots


def test_separated_groups_give_their_means(spark):
    rng = random.Random(7)
    centres = [(41.65, -87.85), (41.73, -87.73), (41.81, -87.61), (41.89, -87.79), (41.97, -87.67)]
    rows = [(f"{g}-{i}", lat + rng.uniform(-0.004, 0.004), lon + rng.uniform(-0.004, 0.004))
            for g, (lat, lon) in enumerate(centres) for i in range(40 + g)]
    points = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    fit = fit_centers(points)
    assert fit.valid_points == len(rows)
    means = {}
    for g in range(5):
        grp = [(la, lo) for (i, la, lo) in rows if i.startswith(f"{g}-")]
        means[g] = (sum(p[0] for p in grp) / len(grp), sum(p[1] for p in grp) / len(grp))
    expected = sorted(means.values())
    for (cid, lat, lon), (mlat, mlon) in zip(fit.centers, expected):
        assert abs(lat - mlat) < 1e-9 and abs(lon - mlon) < 1e-9
    table = hotspot_counts(points, fit, spark).collect()
    assert [r["crime_count"] for r in table] == [40, 41, 42, 43, 44]


def test_export_centres_are_means_of_their_points(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    table = hotspots.hotspot_table(spark, base).collect()
    points = valid_coordinates(spark.read.parquet(os.path.join(base, "crime_records.parquet")))
    assert sum(r["crime_count"] for r in table) == points.count()
    assert [r["cluster_id"] for r in table] == list(range(1, len(table) + 1))
    assert all(r["crime_count"] > 0 for r in table)
    from blotter.operators.hotspots import nearest_center

    centres = [(r["cluster_id"], r["latitude"], r["longitude"]) for r in table]
    means = points.groupBy(nearest_center(centres, F.col("latitude"), F.col("longitude")).alias("c")) \
                  .agg(F.avg("latitude").alias("la"), F.avg("longitude").alias("lo")).collect()
    for m in means:
        _, lat, lon = centres[m["c"] - 1]
        assert abs(lat - m["la"]) <= 1e-3 and abs(lon - m["lo"]) <= 1e-3


def test_assignments_agree_with_the_table(spark, data_root):
    from blotter.operators.hotspots import assign_points

    base = os.path.join(data_root, "odd")
    points = valid_coordinates(spark.read.parquet(os.path.join(base, "crime_records.parquet")))
    fit = fit_centers(points)
    table = {r["cluster_id"]: r["crime_count"] for r in hotspot_counts(points, fit, spark).collect()}
    assigned = assign_points(points, fit, spark)
    assert assigned.count() == points.count()
    counts = {r["cluster_id"]: r["count"] for r in assigned.groupBy("cluster_id").count().collect()}
    assert counts == table


def test_far_points_leave_five_centres(spark, data_root):
    from blotter.plans.hotspots import fit_hotspot_centers

    assert fit_hotspot_centers(spark, os.path.join(data_root, "sf0.1")).count() == 5
