"""Arrest forecasts: learn from past incidents, keep the model, score later ones."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.operators.arrests import arrest_features, fit_arrests, score_arrests
from blotter.plans.common import default_store
from blotter.session import job_dir
from blotter.sources.stores import JdbcStore, ParquetStore
from blotter.sources.tables import read_table

MODELS = "arrest_models"


def store_model(spark: SparkSession, model: PipelineModel, folder: str, store: ParquetStore | JdbcStore) -> None:
    """Save the model below ``folder`` and make it the current one.

    The table ``arrest_models`` names the current model. It changes once the new one is complete, so
    a failed save leaves the earlier model in use.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    model.save(path)
    store.overwrite(spark.createDataFrame([(path,)], "path string"), MODELS)


def current_model(spark: SparkSession, store: ParquetStore | JdbcStore) -> PipelineModel:
    """The stored model, for ``score_arrests``."""
    return PipelineModel.load(store.read(spark, MODELS).first()["path"])


def predict_arrests(spark: SparkSession, base: str, store: ParquetStore | JdbcStore | None = None,
                    since: str = "2024-01-01") -> DataFrame:
    """Every incident from ``since`` on with the probability of an arrest and whether there was one.

    The model learns from all incidents before that day and is kept for later scoring. Incidents
    without a readable time are left out.
    """
    store = store or default_store(spark, base)
    incidents = arrest_features(read_table(spark, base, "crime_records")
                                .withColumn("ts", parse_time("Date")).filter("ts is not null"))
    day = F.lit(since).cast("timestamp")
    model = fit_arrests(incidents.filter(F.col("ts") < day))
    if model is not None:
        store_model(spark, model, job_dir(spark, "arrest-models", base), store)
        model = current_model(spark, store)
    return score_arrests(model, incidents.filter(F.col("ts") >= day))
