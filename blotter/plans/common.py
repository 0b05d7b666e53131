"""Shared pieces of the jobs: the default result store."""

from __future__ import annotations

from pyspark.sql import SparkSession

from blotter.session import job_dir
from blotter.sources.stores import ParquetStore


def default_store(spark: SparkSession, base: str) -> ParquetStore:
    """The result store for the inputs in ``base``: Parquet tables on the shared folder."""
    return ParquetStore(job_dir(spark, "tables", base))
