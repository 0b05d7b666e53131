"""Session helpers: building a session, the shared folder for checkpoints and stores."""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import re
import uuid
import weakref
from collections.abc import Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(app_name: str = "blotter", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffles at run time, and the session
    time zone is UTC because every incident and alert time is a UTC wall-clock time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; incident times are parsed and reported in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream state, staged intermediates and stored result tables live below it, so
    they survive the loss of any executor. Only a session on a single machine may leave the
    setting out; it then uses a folder below the SQL warehouse. On a cluster that would be a
    folder that the executors do not share, so the missing setting is an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_blotter_shared"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, so a rerun resumes instead of starting over."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/blotter/{job}/{digest}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage of an intermediate that later steps read more than once: it is
    computed a single time, survives the loss of executors, and re-reads are column-pruned.
    The folder is deleted by ``unstage``, by ``discard_staged`` or when the program ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/blotter/staged/{label}-{uuid.uuid4().hex}"
    if not _staged:
        atexit.register(_discard_at_exit, spark)
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _staged[path] = weakref.ref(staged)
    if (own := _block.get()) is not None:
        own.append(path)
    return staged


@contextlib.contextmanager
def staged_until_done(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stage`` writes inside the block when the block ends, results included.

    For work that is done over and over in one program, such as the micro-batches of a stream.
    """
    token = _block.set([])
    try:
        yield
    finally:
        for path in _block.get():
            if path in _staged:
                _delete(spark, path)
        _block.reset(token)


def unstage(df: DataFrame) -> None:
    """Delete the folder behind a table that ``stage`` returned, once nothing reads it any more."""
    for path in [p for p, staged in _staged.items() if staged() is df]:
        _delete(df.sparkSession, path)


def discard_staged(spark: SparkSession) -> None:
    """Delete every folder that ``stage`` has written in this program.

    Call it after the result of a job has been written or shown; a result that is still to be
    computed may read staged tables.
    """
    for path in list(_staged):
        _delete(spark, path)


# Folders that stage() has written in this program, with the table that reads each.
_staged: dict[str, weakref.ref[DataFrame]] = {}
# Those that it has written in the current block of staged_until_done(), if there is one.
_block: ContextVar[list[str] | None] = ContextVar("staged_in_block", default=None)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    del _staged[path]


def _discard_at_exit(spark: SparkSession) -> None:
    # A JVM that has already ended can delete nothing; the folders then stay.
    with contextlib.suppress(Py4JError, OSError):
        discard_staged(spark)
