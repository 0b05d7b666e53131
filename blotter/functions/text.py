"""Raw export lines: encoding fallback, NUL removal and CSV cell splitting, all per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.values import as_col

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# One CSV cell, starting at the line start or after a comma: either a quoted cell (doubled
# quotes inside, running to the line end when the closing quote is missing) or plain text. The
# possessive repeats never step back, so a long cell takes no deep recursion.
CSV_CELL = r'(?<=^|,)(?:"(?:[^"]|"")*+(?:"|$)|[^,]*)'
_QUOTED_BODY = r'^"((?:[^"]|"")*+)"?$'


def is_utf8(raw: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (NUL bytes allowed)."""
    return F.is_valid_utf8(as_col(raw).cast("string"))


def decode_fallback(raw: Column | str) -> Column:
    """Bytes as UTF-8 text when valid, otherwise as Latin-1, one code point per byte."""
    b = as_col(raw)
    return F.when(is_utf8(b), F.decode(b, UTF8)).otherwise(F.decode(b, LATIN1))


def detected_encoding(raw: Column | str) -> Column:
    """'UTF-8' or 'ISO-8859-1', the encoding ``decode_fallback`` chose."""
    return F.when(is_utf8(raw), F.lit(UTF8)).otherwise(F.lit(LATIN1))


def scrub_nul(raw: Column | str) -> Column:
    """The same bytes with every 0x00 byte removed.

    Latin-1 maps bytes to code points one to one, so decoding, deleting U+0000 and encoding
    again changes nothing but the NUL bytes, whatever the real encoding is.
    """
    return F.encode(F.translate(F.decode(as_col(raw), LATIN1), "\u0000", ""), LATIN1)


def clean_line(raw: Column | str) -> Column:
    """Decoded text without NUL characters and without a trailing carriage return."""
    text = F.translate(decode_fallback(raw), "\u0000", "")
    return F.regexp_replace(text, "\r$", "")


def csv_cells(text: Column | str) -> Column:
    """Split one CSV line into cells: quotes removed, doubled quotes undone, '' as NULL."""
    cells = F.regexp_extract_all(as_col(text), F.lit(CSV_CELL), 0)

    def unquote(cell: Column) -> Column:
        body = F.regexp_replace(F.regexp_extract(cell, _QUOTED_BODY, 1), '""', '"')
        value = F.when(cell.startswith('"'), body).otherwise(cell)
        return F.when(value != F.lit(""), value)

    return F.transform(cells, unquote)


def csv_cells_raw(text: Column | str) -> Column:
    """Like ``csv_cells`` but keeps empty cells as ''."""
    cells = F.regexp_extract_all(as_col(text), F.lit(CSV_CELL), 0)

    def unquote(cell: Column) -> Column:
        body = F.regexp_replace(F.regexp_extract(cell, _QUOTED_BODY, 1), '""', '"')
        return F.when(cell.startswith('"'), body).otherwise(cell)

    return F.transform(cells, unquote)
