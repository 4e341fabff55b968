"""Order times and dates read from dirty text.

The job accepts two forms, ``year-month-day hour:minute:second`` and
``year-month-day``, numbers padded or not, valid calendar values only and
nothing before or after. A regular expression gates the shape (Spark's own
patterns would also take three-digit months or a five-digit year) and
``try_to_timestamp`` checks the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import strip_ws

_DATE_TIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
_DATE_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}$"
# Lenient: a year, optional month, optional day, then after a full date a blank
# or 'T' may start text that is ignored, line breaks included.
_LENIENT_SHAPE = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$"
_FILE_DAY = r"orders_(\d{4}-\d{2}-\d{2})"


def order_timestamp(c: Column) -> Column:
    """Timestamp under the two accepted forms; null for anything else."""
    return F.when(
        c.rlike(_DATE_TIME_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-M-d H:m:s"))
    ).when(c.rlike(_DATE_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-M-d")))


def order_date(c: Column) -> Column:
    """Date part of ``order_timestamp``."""
    return F.to_date(order_timestamp(c))


def order_hour(c: Column) -> Column:
    """Hour of day when the text parses with a time; null for date-only or invalid text."""
    valid = c.rlike(_DATE_TIME_SHAPE) & F.try_to_timestamp(
        c, F.lit("yyyy-M-d H:m:s")
    ).isNotNull()
    return F.when(valid, F.regexp_extract(c, r" (\d{1,2}):", 1).cast("int"))


def lenient_date(c: Column) -> Column:
    """Date from any ISO-like prefix: ``2025-03`` is 2025-03-01, ``2025-03-05T10:00`` is
    2025-03-05. Invalid calendar dates and other forms give null."""
    s = strip_ws(c)
    year = F.regexp_extract(s, _LENIENT_SHAPE, 1)
    month = F.regexp_extract(s, _LENIENT_SHAPE, 2)
    day = F.regexp_extract(s, _LENIENT_SHAPE, 3)
    text = F.concat_ws(
        "-",
        year,
        F.when(month == "", F.lit("1")).otherwise(month),
        F.when(day == "", F.lit("1")).otherwise(day),
    )
    return F.when(s.rlike(_LENIENT_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def file_date(path: Column) -> Column:
    """The day in a daily file name such as ``.../orders_2025-03-05.json``."""
    day = F.regexp_extract(path, _FILE_DAY, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def name_date(path: Column) -> Column:
    """The first valid ``yyyy-MM-dd`` date in a file's name, whatever stands around it."""
    name = F.element_at(F.split(path, "/"), -1)
    dates = F.transform(F.regexp_extract_all(name, F.lit(r"(?=(\d{4}-\d{2}-\d{2}))"), 1), lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    return F.get(F.array_compact(dates), 0)


def day_key(c: Column) -> Column:
    """Date as ``YYYYMMDD`` for export names."""
    return F.date_format(c, "yyyyMMdd")
