"""Typed views of the incident export: parsed time, flags, district numbers, coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import calendar_parts, parse_time
from blotter.functions.values import (
    arrest_flag,
    district_int,
    finite_double,
    text_double,
)
from blotter.sources.tables import INCIDENT_COLUMNS


def typed_incidents(df: DataFrame) -> DataFrame:
    """The used export columns converted once: time, district number, arrest flag, coordinates."""
    return df.select(
        F.col("ID").alias("id"),
        F.col("Case_Number").alias("case_number"),
        parse_time("Date").alias("ts"),
        F.col("Block").alias("block"),
        F.col("Primary_Type").alias("primary_type"),
        F.col("District").alias("district"),
        district_int("District").alias("district_id"),
        arrest_flag("Arrest").alias("arrest"),
        text_double("Latitude").alias("latitude"),
        text_double("Longitude").alias("longitude"),
    )


def parsed_times(df: DataFrame) -> DataFrame:
    """``id, date, ts``: the incident time text and its strict parse."""
    return df.select(F.col("ID").alias("id"), F.col("Date").alias("date"),
                     parse_time("Date").alias("ts"))


def with_calendar(df: DataFrame) -> DataFrame:
    """``id, ts, year, month, day_of_week, hour`` per incident."""
    timed = df.select(F.col("ID").alias("id"), parse_time("Date").alias("ts"))
    parts = calendar_parts("ts")
    return timed.select("id", "ts", *[c.alias(n) for n, c in parts.items()])


def arrests_only(df: DataFrame) -> DataFrame:
    """Rows whose Arrest flag is exactly 'true', all columns unchanged."""
    return df.filter(F.col("Arrest") == F.lit("true"))


def valid_coordinates(df: DataFrame) -> DataFrame:
    """``id, latitude, longitude`` for rows whose coordinates are both finite doubles."""
    points = df.select(F.col("ID").alias("id"), finite_double("Latitude").alias("latitude"),
                       finite_double("Longitude").alias("longitude"))
    return points.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def point_features(df: DataFrame) -> DataFrame:
    """``id, features``: [latitude, longitude] in plain degrees for every valid point."""
    return valid_coordinates(df).select(
        "id", F.array(F.col("latitude"), F.col("longitude")).alias("features"))


# Incident message fields and the export columns they come from.
EVENT_SOURCES = [("case_number", "Case_Number"), ("date", "Date"), ("block", "Block"),
                 ("primary_type", "Primary_Type"), ("district", "District"), ("arrest", "Arrest"),
                 ("latitude", "Latitude"), ("longitude", "Longitude")]


def to_events(df: DataFrame) -> DataFrame:
    """The eight string fields of an incident message; NULL (or an absent column) becomes ''."""
    present = set(df.columns)
    return df.select(*[
        (F.coalesce(F.col(src), F.lit("")) if src in present else F.lit("")).alias(name)
        for name, src in EVENT_SOURCES
    ])


def trends(df: DataFrame, hourly: bool = False) -> DataFrame:
    """Incidents per year, month and weekday (and hour); unparsable dates form one NULL group."""
    parts = calendar_parts(parse_time("Date"))
    keys = ["year", "month", "day_of_week"] + (["hour"] if hourly else [])
    return df.groupBy(*[parts[k].alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("crime_count"))


def incident_columns(df: DataFrame) -> DataFrame:
    """The 18 export columns in table order."""
    return df.select(*INCIDENT_COLUMNS)
