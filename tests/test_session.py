"""Session helpers: the shared folder, stable job folders and staged intermediates."""

import os

from pyspark.sql import functions as F

from blotter.session import discard_staged, ensure_utc, job_dir, shared_dir, stage, unstage


def test_job_folders_are_stable_and_distinct(spark):
    root = shared_dir(spark)
    assert job_dir(spark, "trends", "/data/a") == job_dir(spark, "trends", "/data/a")
    assert job_dir(spark, "trends", "/data/a") != job_dir(spark, "trends", "/data/b")
    assert job_dir(spark, "trends", "/data/a").startswith(root)


def test_stage_keeps_rows_and_types(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 7).cast("int").alias("k"),
                                 F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id").cast("string")).alias("s"))
    staged = stage(df, "test")
    assert staged.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_session_zone_is_utc(spark):
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_staged_folders_are_deleted_on_request(spark):
    first, second = stage(spark.range(3), "kept"), stage(spark.range(4), "dropped")
    folders = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (first, second)]
    unstage(second)
    assert [os.path.exists(f) for f in folders] == [True, False]
    assert first.count() == 3
    discard_staged(spark)
    assert not os.path.exists(folders[0])
