"""Named input tables and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import ensure_utc

# The incident export's columns, named as in its header with spaces as underscores.
INCIDENT_COLUMNS = [
    "ID", "Case_Number", "Date", "Block", "Offense_Code", "Primary_Type", "Description",
    "Location_Description", "Arrest", "Domestic", "Beat", "District", "Ward", "Community_Area",
    "Updated_On", "Latitude", "Longitude", "Location",
]

# The eight incident columns the analyses use.
DECLARED_COLUMNS = ["Case_Number", "Date", "Block", "Primary_Type", "District", "Arrest",
                    "Latitude", "Longitude"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in folder ``base``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column in one projection: spaces become underscores, case is kept, and
    explicit ``renames`` (keyed by the original name) win."""
    renames = renames or {}
    return df.toDF(*[renames.get(c, c.replace(" ", "_")) for c in df.columns])


def csv_scan(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A header CSV as nullable strings with normalised column names.

    Doubled quotes inside quoted cells are one quote, empty cells are NULL and white space
    around values is kept. ``multiline``
    allows quoted cells with line breaks (each file is then parsed by one task).
    """
    raw = spark.read.csv(path, header=True, escape='"', inferSchema=False, multiLine=multiline,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return normalize_columns(raw)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as a header CSV that ``csv_scan`` reads back unchanged: header names with
    spaces for underscores, doubled quotes inside quoted cells, NULL as an empty cell."""
    named = df.toDF(*[c.replace("_", " ") for c in df.columns])
    # The writer trims cell white space unless told not to; values keep it here.
    named.write.mode("overwrite").csv(path, header=True, escape='"', quoteAll=False,
                                      ignoreLeadingWhiteSpace=False,
                                      ignoreTrailingWhiteSpace=False)


def bind_columns(df: DataFrame, columns: Sequence[str] = DECLARED_COLUMNS) -> DataFrame:
    """Select ``columns`` by name as strings; absent ones become NULL, order does not matter."""
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(lower[c.lower()]).cast("string") if c.lower() in lower
         else F.lit(None).cast("string")).alias(c)
        for c in columns
    ])


def csv_scan_schema(spark: SparkSession, path: str,
                    columns: Sequence[str] = DECLARED_COLUMNS) -> DataFrame:
    """The declared incident columns of a CSV export, bound by header name, not position."""
    return bind_columns(csv_scan(spark, path), columns)
