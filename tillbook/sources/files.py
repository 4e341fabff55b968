"""Raw input files: daily JSON order files, JSON-lines feeds, CSV customer and refund lists.

Daily order files are one multi-line JSON array per day, named
``orders_YYYY-MM-DD.json``. A multi-line document cannot be split, so each file
is read whole by one task (``wholetext``) and parsed with ``from_json`` under
the declared schema; ``posexplode`` gives each record its 0-based position.
Parallelism is therefore one task per file: daily files must fit in a task's
memory. Feeds in JSON-lines form scale further (see ``read_feed_files``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.dates import file_date
from tillbook.schemas import ORDER


# A daily file inside an object; ``unread`` takes the text when any part of it does not fit.
_ORDER_FILE = T.StructType(
    [
        T.StructField("orders", T.ArrayType(ORDER)),
        T.StructField("complete", T.BooleanType()),
        T.StructField("unread", T.StringType()),
    ]
)


def _check_any(df: DataFrame, what: str, path: str) -> None:
    if df.isEmpty():
        raise FileNotFoundError(f"no {what} found at {path}")


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: list[str],
    sep: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> DataFrame:
    """A delimited file with a header, every column as text, selected by header name
    (CSV schemas would bind by position). Fails naming the path when it is missing.

    Files are split across tasks; ``multiline`` allows quoted values that contain line
    breaks, at the price of reading each file in one task."""
    try:
        raw = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("encoding", encoding)
            .option("inferSchema", False)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(f"missing input file {path}") from err
        raise
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_daily_orders(
    spark: SparkSession,
    orders_dir: str,
    first_day: dt.date | str | None = None,
    last_day: dt.date | str | None = None,
    pattern: str = "orders_*.json",
) -> DataFrame:
    """Order records of the daily files in ``orders_dir`` (sub-folders included) whose
    day lies in [first_day, last_day]; missing days are simply absent. Columns of
    ``schemas.ORDER_RECORD``. Fails naming the folder when no file matches, and naming the
    file when it holds anything but one JSON array of orders, or a value that does not fit
    its column. Files of zero bytes count as absent."""
    try:
        files = (
            spark.read.option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", True)
            .text(orders_dir, wholetext=True)
            .select(F.col("value"), F.col("_metadata.file_path").alias("source_file"))
        )
    except Exception as err:
        raise FileNotFoundError(f"no order files at {orders_dir}") from err
    day = file_date(F.col("source_file"))
    if first_day is not None:
        files = files.filter(day >= F.lit(str(first_day)).cast("date"))
    if last_day is not None:
        files = files.filter(day <= F.lit(str(last_day)).cast("date"))
    _check_any(files.select("source_file"), "order files", orders_dir)
    # The parser ignores what follows the first value, so the text is read as a field with another
    # one after it: text after the array then breaks the object.
    whole = F.concat(F.lit('{"orders":'), F.col("value"), F.lit(',"complete":true}'))
    parsed = files.select("source_file", F.from_json(whole, _ORDER_FILE, {"columnNameOfCorruptRecord": "unread"}).alias("file"))
    readable = F.col("file.unread").isNull() & F.col("file.complete") & F.col("file.orders").isNotNull()
    checked = F.when(readable, F.col("file.orders")).otherwise(
        F.raise_error(F.concat(F.lit("unreadable order file "), F.col("source_file")))
    )
    return parsed.select("source_file", F.posexplode(checked).alias("record_pos", "r")).select(
        *[F.col("r")[f.name].alias(f.name) for f in ORDER.fields],
        "source_file",
        F.col("record_pos").cast("bigint").alias("record_pos"),
    )


def read_feed_files(spark: SparkSession, feed_dir: str, pattern: str = "*.jsonl") -> DataFrame:
    """Lines of JSON-lines feed files as ``file_name, line_no, line`` (line numbers from 1).
    Each file is read whole to number its lines; the lines are parsed by
    ``plans.feed`` under the declared schema."""
    try:
        files = (
            spark.read.option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", True)
            .text(feed_dir, wholetext=True)
            .select("value", F.col("_metadata.file_path").alias("file_name"))
        )
    except Exception as err:
        raise FileNotFoundError(f"no feed files at {feed_dir}") from err
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(text, r"\r?\n")).alias("i", "line"))
    return lines.select("file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")
