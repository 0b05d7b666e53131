"""A stored table that takes in changes by key and rewrites only what they touch.

Rows lie in buckets by a hash of their key. A merge writes new files for the buckets that it changes
and then a list that names the version of every bucket; readers follow the newest complete list. A
merge that fails before its list is complete therefore leaves the table as it was, and one that
changes nothing writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class VersionedTable:
    """Rows with one current version for each ``key``, in ``buckets`` parts below ``root``.

    ``buckets`` is fixed when the table is created; a bucket should fit into one task. Files of
    earlier versions stay, for readers that began before a merge.
    """

    root: str
    key: str
    columns: Sequence[str]
    buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _lists(self, spark: SparkSession) -> list[int]:
        """The versions whose list is complete."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/lists")
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [entry.getPath() for entry in files.listStatus(folder)]
        complete = [p for p in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return sorted(int(p.getName()) for p in complete)

    def versions(self, spark: SparkSession) -> dict[int, int]:
        """The current version of every bucket that has rows."""
        lists = self._lists(spark)
        if not lists:
            return {}
        return dict(spark.read.parquet(f"{self.root}/lists/{lists[-1]}").select("bucket", "version").collect())

    def read(self, spark: SparkSession, buckets: set[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        schema = ", ".join(f"`{c}` string" for c in self.columns)
        paths = [f"{self.root}/rows/version={v}/bucket={b}" for b, v in self.versions(spark).items()
                 if buckets is None or b in buckets]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _within(self, rows: DataFrame, buckets: set[int]) -> DataFrame:
        return rows.filter(self._bucket().isin(buckets))

    def _latest(self, rows: DataFrame, latest: Callable[[DataFrame, Sequence[str]], DataFrame]) -> DataFrame:
        """One row for each key, with its ``bucket``.

        The rows are dealt out by bucket, which is enough to compare and to write them: whole rows move
        between tasks once.
        """
        dealt = rows.withColumn("bucket", self._bucket()).repartitionById(self.buckets, F.col("bucket"))
        return latest(dealt, ["bucket", self.key])

    def merge(self, incoming: DataFrame, latest: Callable[[DataFrame, Sequence[str]], DataFrame]) -> set[int]:
        """Take in rows; of all with the same key, those stored included, the one that ``latest``
        chooses stays. Returns the buckets that were rewritten.

        ``latest`` gets rows and the columns that tell keys apart, and returns one whole row for each. It
        compares rows by all their columns in the end, so that of equal ones the stored one stays.
        """
        spark = incoming.sparkSession
        incoming = incoming.select(*self.columns)
        touched = {r[0] for r in incoming.select(self._bucket()).distinct().collect()}
        changed = touched - self.versions(spark).keys()
        if open_buckets := touched - changed:
            # A new key changes its bucket, and needs no look at the other columns.
            keys = self.read(spark, open_buckets).select(F.col(self.key).alias("_known"))
            new = incoming.select(self.key).join(keys, F.col(self.key).eqNullSafe(F.col("_known")), "left_anti")
            changed |= {r[0] for r in new.select(self._bucket()).distinct().collect()}
        if open_buckets := touched - changed:
            rows = self.read(spark, open_buckets).withColumn("_stored", F.lit(True)).unionByName(
                self._within(incoming, open_buckets).withColumn("_stored", F.lit(False)))
            new = self._latest(rows, latest).filter("not _stored")
            changed |= {r[0] for r in new.select("bucket").distinct().collect()}
        if changed:
            lists = self._lists(spark)
            version = lists[-1] + 1 if lists else 1
            rows = self.read(spark, changed).unionByName(self._within(incoming, changed))
            self._latest(rows, latest).write.mode("overwrite").partitionBy("bucket") \
                .parquet(f"{self.root}/rows/version={version}")
            known = self.versions(spark) | dict.fromkeys(changed, version)
            spark.createDataFrame(list(known.items()), "bucket int, version int").coalesce(1) \
                .write.mode("overwrite").parquet(f"{self.root}/lists/{version}")
        return changed
