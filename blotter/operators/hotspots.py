"""Hotspots: k-means centres of incident coordinates and the points nearest to each.

MLlib fits the model (k-means|| start, Lloyd iterations as distributed passes that broadcast
only the k centres). The centres are numbered by latitude, then longitude, so the numbering does
not depend on the start. Assigning points to centres is a plain column expression over the k
centres, so it stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


@dataclass
class HotspotFit:
    """The fitted centres as ``(cluster_id, latitude, longitude)`` and the training points."""

    centers: list[tuple[int, float, float]]
    valid_points: int

    def to_df(self, spark: SparkSession, digits: int | None = 6) -> DataFrame:
        rows = [(cid, round(lat, digits) if digits is not None else lat,
                 round(lon, digits) if digits is not None else lon)
                for cid, lat, lon in self.centers]
        return spark.createDataFrame(rows, "cluster_id int, latitude double, longitude double")


def fit_centers(points: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20,
                tol: float = 1e-4) -> HotspotFit:
    """Fit k-means on ``latitude, longitude`` (finite doubles) in plain degrees, Euclidean.

    Ten rounds of choosing starting centres leave enough of them in the city when a few points lie
    far away. With fewer distinct points than k there are fewer centres, and without points none.
    """
    if points.isEmpty():
        return HotspotFit([], 0)
    features = points.select(
        array_to_vector(F.array(F.col("latitude"), F.col("longitude"))).alias("features"))
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initSteps=10, featuresCol="features",
                       distanceMeasure="euclidean").fit(features)
        sizes = model.summary.clusterSizes
        centers = sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())
    finally:
        features.unpersist()
    numbered = [(i + 1, lat, lon) for i, (lat, lon) in enumerate(centers)]
    return HotspotFit(numbered, int(sum(sizes)))


def nearest_center(centers: list[tuple[int, float, float]], lat: Column, lon: Column) -> Column:
    """The id of the nearest centre by squared Euclidean distance, ties to the lower id."""
    best_id: Column | None = None
    best_d: Column | None = None
    for cid, clat, clon in sorted(centers):
        d = (lat - F.lit(clat)) * (lat - F.lit(clat)) + (lon - F.lit(clon)) * (lon - F.lit(clon))
        if best_id is None:
            best_id, best_d = F.lit(cid), d
        else:
            closer = d < best_d
            best_id = F.when(closer, F.lit(cid)).otherwise(best_id)
            best_d = F.when(closer, d).otherwise(best_d)
    return best_id


def hotspot_counts(points: DataFrame, fit: HotspotFit, spark: SparkSession,
                   digits: int | None = 6) -> DataFrame:
    """``cluster_id, latitude, longitude, crime_count``: centres with their assigned points."""
    if not fit.centers:
        return spark.createDataFrame([], "cluster_id int, latitude double, longitude double, crime_count int")
    assigned = points.select(
        nearest_center(fit.centers, F.col("latitude"), F.col("longitude")).alias("cluster_id"))
    counts = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("int").alias("crime_count"))
    return fit.to_df(spark, digits).join(counts, "cluster_id", "inner").orderBy("cluster_id")


def assign_points(points: DataFrame, fit: HotspotFit, spark: SparkSession) -> DataFrame:
    """``id, latitude, longitude, cluster_id``: every valid point with its nearest centre."""
    if not fit.centers:
        return spark.createDataFrame([], "id string, latitude double, longitude double, cluster_id int")
    return points.select("id", "latitude", "longitude",
                         nearest_center(fit.centers, F.col("latitude"), F.col("longitude"))
                         .cast("int").alias("cluster_id"))
