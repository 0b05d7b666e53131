"""Jobs over raw export lines: NUL removal, decoding, header names, parsing and replay to the
incident topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.session import job_dir
from blotter.sources import export_lines as ex
from blotter.sources.stores import MessageSink
from blotter.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crime_csv_lines")


def scrub_nul_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line with its NUL bytes removed."""
    return ex.scrub_lines(_lines(spark, base))


def decode_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line decoded as UTF-8 when valid, else as Latin-1, with the encoding used."""
    return ex.decode_lines(_lines(spark, base))


def normalize_column_names(spark: SparkSession, base: str) -> DataFrame:
    """Each file's header cells with their normalised column names."""
    return ex.header_columns(_lines(spark, base))


def parse_export_lines(spark: SparkSession, base: str) -> DataFrame:
    """Data lines as incident rows bound to each file's own header by name."""
    return ex.parse_lines(_lines(spark, base))


def publish_incident_events(spark: SparkSession, base: str,
                            sink: MessageSink | None = None) -> DataFrame:
    """Replay the export files as unkeyed JSON messages on the incident topic.

    Returns ``file_name, line_no, value``; the values are published to ``sink`` (by default
    text files standing in for topic ``crime_events`` on the shared folder).
    """
    messages = ex.event_messages(_lines(spark, base))
    sink = sink or MessageSink("crime_events", fmt="text",
                               path=job_dir(spark, "published", base))
    sink.publish(messages)
    return messages
