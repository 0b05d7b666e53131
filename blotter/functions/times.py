"""Incident time text: strict parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.values import as_col

# The export's time layout, as a Spark datetime pattern.
INCIDENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# The same layout as a regular expression: Spark's parser alone also takes lower-case am/pm, so
# the shape is checked first (two-digit fields, a single space, upper-case AM or PM).
INCIDENT_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def parse_time(text: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss a`` strictly into a timestamp, else NULL.

    Unpadded fields, ISO text, hour 13 with PM, impossible dates such as 30 February, and any
    surrounding white space give NULL. The wall-clock time is read in the session time zone,
    which the jobs pin to UTC.
    """
    c = as_col(text)
    return F.when(c.rlike(INCIDENT_TIME_SHAPE), F.try_to_timestamp(c, F.lit(INCIDENT_TIME_FORMAT)))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, full English weekday name and hour of day of a timestamp (NULL for NULL)."""
    t = as_col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day_of_week": F.date_format(t, "EEEE"),
        "hour": F.hour(t),
    }


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch, for exact time arithmetic in window frames."""
    return F.unix_micros(as_col(ts))
