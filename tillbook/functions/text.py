"""Text helpers: white-space stripping and CSV field quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: blanks, tabs, line breaks, vertical tab, form feed.
_EDGE_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space; ``trim`` alone keeps tabs and line breaks."""
    return F.regexp_replace(c, _EDGE_WS, "")


def csv_field(c: Column, sep: str) -> Column:
    """One CSV field as text: null becomes empty; a value holding the separator,
    a double quote or a line break is wrapped in quotes with inner quotes doubled."""
    s = c.cast("string")
    needs_quotes = (
        s.contains(sep) | s.contains('"') | s.contains("\n") | s.contains("\r")
    )
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit(""))


def csv_line(fields: list[Column], sep: str) -> Column:
    """Join already formatted fields with the separator."""
    return F.concat_ws(sep, *fields)
