"""The incident topic: records as a stream source delivers them, decoded and classified.

Records carry ``key, value, topic, partition, offset, timestamp, timestampType`` as Kafka
delivers them; ``value`` is UTF-8 JSON with eight string fields. A copy of a record (same topic,
partition and offset) is a redelivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from blotter.functions.json import EVENT_FIELDS, has_field, is_json_object, parse_event, utf8_text
from blotter.functions.values import key_or_default

# The record layout of a Kafka source.
TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

RECORD_ID = ["topic", "partition", "offset"]

OK, MALFORMED, PARSE_ERROR = "ok", "malformed", "parse_error"


def topic_stream(spark: SparkSession, path: str | None = None, fmt: str = "kafka",
                 options: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """The incident topic as a streaming DataFrame.

    With ``fmt='kafka'`` the options name the brokers and topic (``subscribe``) and reading
    starts at the latest offset unless told otherwise. With a file format (e.g. ``parquet``) the
    records are read from ``path`` in the Kafka record layout, which is how replays and tests
    drive the same jobs.
    """
    reader = spark.readStream.format(fmt)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "latest")
    else:
        reader = reader.schema(TOPIC_SCHEMA)
        if max_files_per_trigger:
            opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
        if glob:
            opts["pathGlobFilter"] = glob
    reader = reader.options(**opts)
    df = reader.load(path) if path else reader.load()
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: redelivered copies (same topic, partition, offset) count once."""
    return records.dropDuplicates(RECORD_ID)


def once(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project ``columns`` (which must include the record id) and keep one row per record.

    Copies of a record are identical rows, so a plain distinct over the projection keeps one
    per record; unlike a first-value aggregate over the raw bytes it is a hash aggregation with
    map-side combining, and it shuffles only the projected columns.
    """
    missing = [c for c in RECORD_ID if c not in columns]
    return df.select(*columns, *missing).distinct()


def with_message(records: DataFrame) -> DataFrame:
    """Adds ``_text`` (valid UTF-8 or NULL), ``_is_object`` and ``_event`` (the parsed fields)."""
    text = utf8_text("value")
    return (records.withColumn("_text", text)
                   .withColumn("_is_object", is_json_object("_text"))
                   .withColumn("_event", F.when(F.col("_is_object"), parse_event("_text"))))


def _present(field: str) -> Column:
    value = F.col(f"_event.{field}")
    return value.isNotNull() & (value != F.lit(""))


def status() -> Column:
    """'parse_error' unless the value is a UTF-8 JSON object; 'malformed' when case_number or
    district is absent, null or empty; else 'ok'. Needs ``with_message`` columns."""
    return (F.when(~F.col("_is_object"), F.lit(PARSE_ERROR))
             .when(~(_present("case_number") & _present("district")), F.lit(MALFORMED))
             .otherwise(F.lit(OK)))


def decode_messages(records: DataFrame) -> DataFrame:
    """Every record with its eight event fields as strings and a ``corrupt`` flag.

    A value that is not a JSON object (invalid UTF-8, empty, truncated, an array, a scalar or
    null) is corrupt and gives NULL fields; absent or null fields are NULL.
    """
    m = with_message(records)
    return m.select("partition", "offset", "timestamp",
                    *[F.col(f"_event.{f}").alias(f) for f in EVENT_FIELDS],
                    (~F.col("_is_object")).alias("corrupt"))


def classify_messages(records: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, status`` for every record."""
    return with_message(records).select("partition", "offset", "timestamp",
                                        status().alias("status"))


def keyed_messages(records: DataFrame, default: str = "000") -> DataFrame:
    """JSON-object records with ``district_key``: the district as sent, or ``default`` when the
    field is absent or null. Keeps the parsed fields as ``_event``."""
    m = with_message(records).filter(F.col("_is_object"))
    return m.withColumn("district_key", key_or_default(F.col("_event.district"), default))


def valid_messages(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object with a non-empty case_number and district, keyed by
    the district as sent."""
    m = with_message(records)
    return m.filter(status() == F.lit(OK)).withColumn("district_key", F.col("_event.district"))


def event_line(records: DataFrame) -> DataFrame:
    """``partition, offset, line``: '[district] primary_type - case_number' for every JSON-object
    record. An absent district or type prints 'unknown', an absent case number and any JSON
    null print 'None'."""
    m = with_message(records).filter(F.col("_is_object"))

    def shown(field: str, absent: str) -> Column:
        return (F.when(~has_field("_text", field), F.lit(absent))
                 .when(F.col(f"_event.{field}").isNull(), F.lit("None"))
                 .otherwise(F.col(f"_event.{field}")))

    line = F.concat(F.lit("["), shown("district", "unknown"), F.lit("] "),
                    shown("primary_type", "unknown"), F.lit(" - "), shown("case_number", "None"))
    return m.select("partition", "offset", line.alias("line"))
