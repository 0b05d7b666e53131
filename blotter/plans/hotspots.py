"""Hotspots of incident coordinates with k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.hotspots import HotspotFit, assign_points, fit_centers, hotspot_counts
from blotter.operators.incidents import valid_coordinates
from blotter.plans.common import default_store
from blotter.sources.stores import JdbcStore, ParquetStore
from blotter.sources.tables import read_table


def fit_hotspots(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> HotspotFit:
    """Fit k-means on the valid incident coordinates; ``valid_points`` is the training size."""
    points = valid_coordinates(read_table(spark, base, "crime_records"))
    return fit_centers(points, k=k, seed=seed)


def fit_hotspot_centers(spark: SparkSession, base: str,
                        store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """``cluster_id, latitude, longitude``: five k-means centres numbered by position. The
    number of valid points trained on is stored as ``hotspot_training_points``."""
    fit = fit_hotspots(spark, base)
    store = store or default_store(spark, base)
    store.overwrite(spark.createDataFrame([(fit.valid_points,)], "valid_points long"),
                    "hotspot_training_points")
    return fit.to_df(spark)


def hotspot_table(spark: SparkSession, base: str,
                  store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """Replace the hotspots table with the centres and their assigned point counts."""
    store = store or default_store(spark, base)
    points = valid_coordinates(read_table(spark, base, "crime_records"))
    fit = fit_centers(points)
    table = hotspot_counts(points, fit, spark)
    store.overwrite(table, "hotspots")
    return store.read(spark, "hotspots")


def hotspot_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Every valid incident with the hotspot it belongs to (the nearest of the five k-means
    centres, ties to the lower id): the per-incident form of the hotspot table, for maps."""
    points = valid_coordinates(read_table(spark, base, "crime_records"))
    return assign_points(points, fit_centers(points), spark)
