"""Raw lines of incident export files: decoding, cleaning, header binding and parsing.

Input rows are ``(file_name, line_no, line)`` with the line's bytes. Every file's line 1 is its
header. Each line is decoded on its own (UTF-8, falling back to Latin-1), so one bad line never
changes how the rest of the file is read. Data lines are bound to their own file's header by
name through a join on ``file_name``; the header side is one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.json import EVENT_FIELDS, json_object
from blotter.functions.text import (
    clean_line,
    csv_cells,
    csv_cells_raw,
    decode_fallback,
    detected_encoding,
    scrub_nul,
)
from blotter.sources.tables import INCIDENT_COLUMNS

# Header columns that feed each incident message field.
EVENT_SOURCE_COLUMNS = dict(zip(EVENT_FIELDS, [
    "Case_Number", "Date", "Block", "Primary_Type", "District", "Arrest", "Latitude", "Longitude",
]))


def scrub_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` with every NUL byte removed; nothing else changes."""
    return lines.select("file_name", "line_no", scrub_nul("line").alias("line"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, text, encoding``: UTF-8 when valid, else Latin-1, per line."""
    return lines.select("file_name", "line_no", decode_fallback("line").alias("text"),
                        detected_encoding("line").alias("encoding"))


def _headers(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("line_no") == 1)
                 .select(F.col("file_name").alias("_file"),
                         csv_cells_raw(clean_line("line")).alias("_header")))


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per file and header cell: position, the name as written, the normalised name."""
    cells = _headers(lines).select("_file", F.posexplode("_header").alias("_pos", "source_name"))
    return cells.select(
        F.col("_file").alias("file_name"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        "source_name",
        F.replace(F.col("source_name"), F.lit(" "), F.lit("_")).alias("column_name"),
    )


def _bound_lines(lines: DataFrame) -> DataFrame:
    headers = _headers(lines).select(
        "_file", F.transform("_header", lambda h: F.replace(h, F.lit(" "), F.lit("_"))).alias("_names"))
    data = (lines.filter(F.col("line_no") > 1)
                 .select("file_name", "line_no", clean_line("line").alias("_text"))
                 .filter(F.col("_text") != F.lit("")))
    return data.join(headers, data["file_name"] == headers["_file"], "inner").drop("_file")


def _cell(names: str, cells: str, column: str):
    pos = F.array_position(F.col(names), F.lit(column))
    return pos, F.when(pos > 0, F.try_element_at(F.col(cells), pos.cast("int")))


def parse_lines(lines: DataFrame, columns: Sequence[str] = INCIDENT_COLUMNS) -> DataFrame:
    """Data lines as rows of named string columns, bound to each file's header by name.

    Columns the header lacks are NULL, extra columns are dropped, a short line leaves its last
    columns NULL, an empty cell is NULL and blank lines give no row.
    """
    bound = _bound_lines(lines).withColumn("_cells", csv_cells("_text"))
    return bound.select("file_name", "line_no",
                        *[_cell("_names", "_cells", c)[1].alias(c) for c in columns])


def event_messages(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value``: one incident message per data line.

    A column the header lacks or an empty cell gives '', a cell missing from a short line gives
    null.
    """
    bound = _bound_lines(lines).withColumn("_cells", csv_cells_raw("_text"))
    fields = {}
    for field, column in EVENT_SOURCE_COLUMNS.items():
        pos, cell = _cell("_names", "_cells", column)
        fields[field] = F.when(pos == 0, F.lit("")).otherwise(cell)
    return bound.select("file_name", "line_no", json_object(fields).alias("value"))
