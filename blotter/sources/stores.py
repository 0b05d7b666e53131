"""Result stores and message sinks.

A store holds named result tables. ``ParquetStore`` keeps them as Parquet folders under a root
on shared storage; ``JdbcStore`` writes them to a database through Spark's JDBC source.
Overwrites replace a table's contents. Stream batches are written per batch id, so a replayed
micro-batch replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.json import iso_local_time, json_object


@dataclass
class ParquetStore:
    """Result tables as Parquet folders ``<root>/<name>``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace the table. A partitioned write is rebalanced on its partition columns first:
        adaptive execution then cuts output partitions to the advisory size and splits a
        skewed folder, instead of every task writing a small file into every folder."""
        if partition_by:
            df = df.hint("rebalance", *partition_by)
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        else:
            df.write.mode("overwrite").parquet(self.path(name))

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Idempotent append for a micro-batch: the batch's own folder is replaced."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The table's rows. With ``schema``, a table that was never written (a stream that has
        not run a batch yet) reads as empty instead of failing."""
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(self.path(name))
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        return df.drop("batch_id") if "batch_id" in df.columns else df

    def read_batches(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """The rows of a table of micro-batches, with their ``batch_id``; none if there is no table."""
        try:
            return spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True


# What databases report for a table that does not exist (SQLSTATE): standard SQL and MySQL, H2,
# PostgreSQL, Derby, and DB2.
MISSING_TABLE_STATES = {"42S02", "42S04", "42P01", "42X05", "42704"}


def _is_missing_table(spark: SparkSession, error: Py4JJavaError) -> bool:
    cause, gateway = error.java_exception, spark.sparkContext._gateway
    while cause is not None:
        if is_instance_of(gateway, cause, "java.sql.SQLException") and cause.getSQLState() in MISSING_TABLE_STATES:
            return True
        cause = cause.getCause()
    return False


@dataclass
class JdbcStore:
    """Result tables in a database reached through a JDBC URL.

    ``column_types`` maps a table to ``createTableColumnTypes`` text, used when a write creates
    the table (for example ``"severity VARCHAR(20)"``). ``batch_key`` names the column that
    identifies a row of a stream batch (``alert_id`` for alerts), so that a replayed batch
    appends only rows the table does not hold yet.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    column_types: dict[str, str] = field(default_factory=dict)
    batch_key: str | None = "alert_id"

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.format("jdbc").mode("overwrite").option("url", self.url) \
                   .option("dbtable", name).options(**self.properties)
        if name in self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types[name])
        writer.save()

    def append(self, df: DataFrame, name: str) -> None:
        writer = df.write.format("jdbc").mode("append").option("url", self.url) \
                   .option("dbtable", name).options(**self.properties)
        if name in self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types[name])
        writer.save()

    def append_new(self, spark: SparkSession, df: DataFrame, name: str, key: str) -> None:
        """Append the rows whose ``key`` the table does not hold yet (replays add nothing)."""
        try:
            existing = self.read(spark, name).select(key)
        except Py4JJavaError as error:
            if not _is_missing_table(spark, error):
                raise
            self.append(df, name)  # this batch creates the table
            return
        self.append(df.join(existing, key, "left_anti"), name)

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Append a stream batch; with ``batch_key`` set, rows already stored are skipped."""
        if self.batch_key and self.batch_key in df.columns:
            self.append_new(df.sparkSession, df, name, self.batch_key)
        else:
            self.append(df, name)

    def read(self, spark: SparkSession, name: str, schema: StructType | str | None = None) -> DataFrame:
        return spark.read.format("jdbc").option("url", self.url).option("dbtable", name) \
                    .options(**self.properties).load()


@dataclass
class MessageSink:
    """Where JSON messages go: a Kafka topic, or text files standing in for one.

    With ``fmt='kafka'`` the options name the brokers; messages are unkeyed. With ``fmt='text'``
    each batch becomes text files under ``<path>/<topic>``.
    """

    topic: str
    fmt: str = "text"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        values = messages.select(F.col("value").cast("string").alias("value"))
        if self.fmt == "kafka":
            values.write.format("kafka").option("topic", self.topic).options(**self.options).save()
            return
        target = f"{self.path.rstrip('/')}/{self.topic}"
        if batch_id is not None:
            target = f"{target}/batch_id={batch_id}"
        values.write.mode("overwrite").format(self.fmt).options(**self.options).save(target)


@dataclass
class DocumentLog:
    """An append-only log of JSON documents: JSON-lines files by default, or any document
    store's Spark connector given as ``fmt`` with its options."""

    path: str | None = None
    fmt: str = "json"
    options: dict[str, str] = field(default_factory=dict)

    def write_batch(self, documents: DataFrame, batch_id: int) -> None:
        """Files: the batch's own folder is replaced. A document store: each document carries
        ``_id`` = its alert id, so the connector replaces a replayed document instead of adding
        a second one."""
        if self.fmt in ("json", "parquet", "text"):
            documents.write.format(self.fmt).options(**self.options).mode("overwrite") \
                     .save(f"{self.path.rstrip('/')}/batch_id={batch_id}")
        else:
            keyed = documents.withColumn("_id", F.col("alert_id")) if "alert_id" in documents.columns else documents
            keyed.write.format(self.fmt).options(**self.options).mode("append").save()


def alert_documents(alerts: DataFrame) -> DataFrame:
    """Alerts as JSON documents with their deterministic ``alert_id``."""
    return alerts.select(
        "alert_id",
        json_object({
            "alert_id": F.col("alert_id"),
            "district": F.col("district"),
            "timestamp": iso_local_time("timestamp"),
            "event_count": F.col("event_count"),
            "threshold": F.col("threshold"),
            "severity": F.col("severity"),
        }).alias("value"),
    )
