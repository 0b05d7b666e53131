"""Arrest forecasts are no worse than each type's past share, and don't see the outcome."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.operators.arrests import arrest_features, fit_arrests, score_arrests
from blotter.plans.arrests import current_model, predict_arrests
from blotter.sources.stores import ParquetStore

COLUMNS = "ID string, Date string, Primary_Type string, Location_Description string, Domestic string, " \
          "District string, Arrest string, Updated_On string"


def _features(spark, rows):
    return arrest_features(spark.createDataFrame(rows, COLUMNS).withColumn("ts", parse_time("Date")))


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_error_against_the_share_of_each_type(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    got = predict_arrests(spark, base, ParquetStore(scratch)).toPandas()
    rows = spark.read.parquet(f"{base}/crime_records.parquet").select(
        "Primary_Type", parse_time("Date").alias("ts"), F.coalesce(F.col("Arrest") == "true", F.lit(False)).alias("arrested")) \
        .filter("ts is not null").toPandas()
    rows["arrested"] = rows["arrested"].astype(float)
    past = rows[rows.ts < "2024-01-01"]
    assert len(got) == (rows.ts >= "2024-01-01").sum()
    shares = past.groupby("Primary_Type", dropna=False)["arrested"].mean().to_dict()
    nulls = past[past.Primary_Type.isna()]["arrested"].mean()
    guess = [shares.get(t, past.arrested.mean()) if isinstance(t, str) else nulls for t in got.crime_type]
    outcome = got.arrested.astype(float)
    assert got.probability.between(0, 1).all()
    assert ((got.probability - outcome) ** 2).mean() <= ((guess - outcome) ** 2).mean() + 0.01


def test_outcome_and_revision_time_do_not_matter(spark, scratch):
    # Made-up incidents: thefts seldom end in an arrest, narcotics mostly do.
    past = [(str(i), "01/02/2023 03:00:00 PM", kind, None, "false", "8", str(i % 10 < arrests).lower(), None)
            for kind, arrests in (("THEFT", 1), ("NARCOTICS", 9)) for i in range(100)]
    model = fit_arrests(_features(spark, past))
    new = [(f"{kind}{arrest}", "02/03/2024 03:00:00 PM", kind, None, "false", "8", arrest, arrest)
           for kind in ("THEFT", "NARCOTICS", "NEW", None) for arrest in ("true", "false", None)]
    scores = {r["id"]: r["probability"] for r in score_arrests(model, _features(spark, new)).collect()}
    for kind in ("THEFT", "NARCOTICS", "NEW", None):
        assert scores[f"{kind}true"] == scores[f"{kind}false"] == scores[f"{kind}None"]
    assert abs(scores["THEFTtrue"] - 0.1) < 0.03 and abs(scores["NARCOTICStrue"] - 0.9) < 0.03


def test_one_outcome_and_no_incidents(spark):
    # Made-up incidents without any arrest.
    rows = [(str(i), "01/02/2023 03:00:00 PM", "THEFT", None, None, None, None, None) for i in range(5)]
    features = _features(spark, rows)
    model = fit_arrests(features)
    assert {r["probability"] for r in score_arrests(model, features).collect()} == {0.0}
    assert fit_arrests(features.limit(0)) is None
    assert {r["probability"] for r in score_arrests(None, features).collect()} == {None}


def test_stored_model_scores_alike(spark, data_root, scratch):
    base, store = os.path.join(data_root, "sf0.001"), ParquetStore(scratch)
    got = {r["id"]: r["probability"] for r in predict_arrests(spark, base, store).collect()}
    features = arrest_features(spark.read.parquet(f"{base}/crime_records.parquet")
                               .withColumn("ts", parse_time("Date"))).filter("ts >= '2024-01-01'")
    again = {r["id"]: r["probability"] for r in score_arrests(current_model(spark, store), features).collect()}
    assert again == got
