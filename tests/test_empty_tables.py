"""Every job runs on tables without rows and returns an empty or zero-count result."""

import glob
import os
import tempfile

import pytest

from blotter.__main__ import jobs

JOBS = jobs()


@pytest.fixture(scope="module")
def empty_tables(spark, data_root):
    folder = tempfile.mkdtemp(prefix="blotter-empty-")
    for path in glob.glob(os.path.join(data_root, "sf0.001", "*.parquet")):
        name = os.path.basename(path)
        spark.read.parquet(path).limit(0).coalesce(1).write.parquet(os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_tables, name):
    rows = JOBS[name](spark, empty_tables).collect()
    if name in ("incident_row_count", "district_correlation", "dashboard_refresh"):
        assert len(rows) == 1
        assert all(v in (0, None) for v in rows[0])
    else:
        assert rows == []
