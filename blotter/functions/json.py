"""JSON for incident messages and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.functions.values import as_col

# The eight string fields of an incident message, in message order.
EVENT_FIELDS = ["case_number", "date", "block", "primary_type", "district", "arrest",
                "latitude", "longitude"]

EVENT_SCHEMA = StructType([StructField(name, StringType(), True) for name in EVENT_FIELDS])

# Keep JSON nulls in the output instead of dropping the field.
_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(fields: dict[str, Column]) -> Column:
    """A JSON object text with one field per entry; NULL values are written as null."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), _KEEP_NULLS)


def utf8_text(raw: Column | str) -> Column:
    """Message bytes as text when they are valid UTF-8, else NULL."""
    b = as_col(raw)
    return F.when(F.is_valid_utf8(b.cast("string")), F.decode(b, "UTF-8"))


def is_json_object(text: Column | str) -> Column:
    """True only when the text is one JSON object and nothing else.

    Arrays, scalars, null and bad text are not, nor is an object with text behind it or with a raw
    control character inside a string.
    """
    c = as_col(text)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    parsed = F.from_json(c, "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & parsed["_corrupt"].isNull(),
                      F.lit(False))


def has_field(text: Column | str, name: str) -> Column:
    """True when the JSON object has a field ``name``, whatever its value (null included)."""
    return F.coalesce(F.array_contains(F.json_object_keys(as_col(text)), F.lit(name)), F.lit(False))


def parse_event(text: Column | str, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """The message's string fields as a struct; absent and null fields are NULL."""
    schema = StructType([StructField(n, StringType(), True) for n in fields])
    return F.from_json(as_col(text), schema)


def iso_local_time(ts: Column | str) -> Column:
    """ISO 8601 local time: yyyy-MM-ddTHH:mm:ss, then a six-digit fraction unless it is zero."""
    t = as_col(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(t, "SSSSSS")
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        fraction == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), fraction))
