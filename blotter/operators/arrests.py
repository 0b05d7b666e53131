"""How likely an incident is to end in an arrest, learnt from past incidents.

Every feature is a category, so incidents that agree in all of them are counted first and the model
is fitted to the counts: its passes read the distinct combinations, not the incidents. A penalty keeps rare
categories near the overall rate.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import district_int
from blotter.session import stage, unstage

FEATURES = ["crime_type", "place", "domestic", "district", "hour"]


def arrest_features(df: DataFrame) -> DataFrame:
    """``id, crime_type, ts, arrested`` and ``features_of``, the categories that the model reads.

    ``df`` has the export's columns and its parsed time ``ts``. The outcome and the time of the last
    revision, which are known only later, are no features. A missing value is a category.
    """
    def known(value: F.Column) -> F.Column:
        return F.coalesce(value.cast("string"), F.lit("(missing)"))

    return df.select(
        F.col("ID").alias("id"), F.col("Primary_Type").alias("crime_type"), "ts",
        F.coalesce(F.col("Arrest") == "true", F.lit(False)).alias("arrested"),
        F.struct(known(F.col("Primary_Type")).alias("crime_type"),
                 known(F.upper(F.trim("Location_Description"))).alias("place"),
                 known(F.lower(F.trim("Domestic"))).alias("domestic"),
                 known(district_int("District")).alias("district"),
                 known(F.hour("ts")).alias("hour")).alias("features_of"))


def fit_arrests(past: DataFrame, prior: float = 1.0, buckets: int = 1 << 14) -> PipelineModel | None:
    """Fit the model to rows of ``arrest_features``; None without rows.

    ``prior`` is the weight of the belief that no category matters. It counts like a fixed number of
    incidents, so the more there are, the less it does.
    """
    counted = stage(past.groupBy("features_of", F.col("arrested").cast("double").alias("label"))
                    .agg(F.count("*").cast("double").alias("weight"))
                    .select("features_of.*", "label", "weight"), "arrest-counts")
    try:
        incidents = counted.agg(F.sum("weight")).first()[0]
        if not incidents:
            return None
        return Pipeline(stages=[
            FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=buckets),
            LogisticRegression(weightCol="weight", regParam=prior / incidents, standardization=False),
        ]).fit(counted)
    finally:
        unstage(counted)


def score_arrests(model: PipelineModel | None, incidents: DataFrame) -> DataFrame:
    """``id, crime_type, arrested, probability`` for rows of ``arrest_features``; NULL without a model."""
    if model is None:
        return incidents.select("id", "crime_type", "arrested", F.lit(None).cast("double").alias("probability"))
    rows = incidents.select(F.struct("id", "crime_type", "arrested").alias("row"), "features_of.*")
    return model.transform(rows).select("row.*", vector_to_array("probability")[1].alias("probability"))
