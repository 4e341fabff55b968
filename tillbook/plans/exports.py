"""CSV exports of the summary and the rejects, as text lines.

The line formats are built with column expressions, so the lines returned here
are exactly the lines the writers put in the files: ``;``-separated summaries
with money at two decimals, and comma-separated rejects with prices unrounded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key
from tillbook.functions.numbers import MONEY, money_text, plain_text
from tillbook.functions.text import csv_field, csv_line
from tillbook.operators.numbering import number_rows
from tillbook.plans.sales import daily_city_sales, rejects_in_order
from tillbook.schemas import REJECT_COLUMNS, SUMMARY_COLUMNS
from tillbook.session import cut_lineage
from tillbook.sinks.named_files import write_named_files
from tillbook.sources.tables import SalesTables

SUMMARY_SEP = ";"
REJECT_SEP = ","
SUMMARY_HEADER = SUMMARY_SEP.join(SUMMARY_COLUMNS)
REJECT_HEADER = REJECT_SEP.join(REJECT_COLUMNS)
ALL_DATES_FILE = "daily_summary_all.csv"
#: Encodings that receivers of the summary files ask for.
ENCODINGS = ("UTF-8", "UTF-16LE")
MONEY_COLUMNS = ("gross_revenue_eur", "refunds_eur", "net_revenue_eur")


def summary_line(sep: str = SUMMARY_SEP, scale: int = 2) -> Column:
    """One summary row as text: ISO date, quoted text when needed, plain integers,
    money with exactly ``scale`` decimals."""
    fields = []
    for c in SUMMARY_COLUMNS:
        col = F.col(c)
        if c in MONEY_COLUMNS:
            fields.append(F.coalesce(money_text(col, scale), F.lit("")))
        elif c == "date":
            fields.append(F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit("")))
        else:
            fields.append(csv_field(col, sep))
    return csv_line(fields, sep)


def reject_line(sep: str = REJECT_SEP) -> Column:
    """One rejected line as text; prices unrounded, in plain digits."""
    text = {"item_unit_price": plain_text(F.col("item_unit_price"))}
    return csv_line([csv_field(text.get(c, F.col(c)), sep) for c in REJECT_COLUMNS], sep)


def _sort_keys() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("date", "city", "channel")]


def daily_file_name() -> Column:
    """The name of a date's file, null without a date."""
    return F.concat(F.lit("daily_summary_"), day_key(F.col("date")), F.lit(".csv"))


def daily_file_lines(summary: DataFrame, sep: str = SUMMARY_SEP, scale: int = 2) -> DataFrame:
    """``date, file_name, line_no, line`` of the per-day files; null dates get no file.
    Each date's first row also emits the header, so the summary is read once. The
    summary is bounded by dates x cities x channels, so a window per date is small."""
    rows = summary.filter(F.col("date").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("city").asc_nulls_last(), F.col("channel").asc_nulls_last())
    numbered = rows.select("date", F.row_number().over(w).alias("rn"), summary_line(sep, scale).alias("line"))
    row_line = F.struct((F.col("rn") + 1).alias("line_no"), F.col("line").alias("line"))
    header = F.struct(F.lit(1).alias("line_no"), F.lit(sep.join(SUMMARY_COLUMNS)).alias("line"))
    lines = numbered.select(
        "date",
        F.explode(F.when(F.col("rn") == 1, F.array(header, row_line)).otherwise(F.array(row_line))).alias("l"),
    )
    return lines.select(
        "date", daily_file_name().alias("file_name"), F.col("l.line_no").cast("int").alias("line_no"), F.col("l.line").alias("line")
    )


def all_file_lines(summary: DataFrame, sep: str = SUMMARY_SEP, scale: int = 2) -> DataFrame:
    """``line_no, line`` of the consolidated file of all dates (bounded, see above)."""
    w = Window.orderBy(*_sort_keys())
    body = summary.select((F.row_number().over(w) + 1).alias("line_no"), summary_line(sep, scale).alias("line"))
    header = summary.sparkSession.createDataFrame([(1, sep.join(SUMMARY_COLUMNS))], "line_no int, line string")
    return header.unionByName(body.select(F.col("line_no").cast("int"), "line"))


def reject_file_lines(rejects: DataFrame) -> DataFrame:
    """``line_no, line`` of the rejects file: the header, then one line per rejected line
    in the order given, numbered in parallel (the rejects grow with the input)."""
    body = number_rows(rejects.select(reject_line().alias("line")), "line_no", start=2)
    header = rejects.sparkSession.createDataFrame([(1, REJECT_HEADER)], "line_no bigint, line string")
    return header.unionByName(body.select("line_no", "line")).select(
        F.col("line_no").cast("int").alias("line_no"), "line"
    )


def daily_summary_files(tables: SalesTables) -> DataFrame:
    return daily_file_lines(daily_city_sales(tables)).select("file_name", "line_no", "line")


def summary_export_all(tables: SalesTables) -> DataFrame:
    return all_file_lines(daily_city_sales(tables))


def rejects_export(tables: SalesTables) -> DataFrame:
    return reject_file_lines(rejects_in_order(tables.orders))


def write_daily_files(
    summary: DataFrame,
    folder: str,
    sep: str = SUMMARY_SEP,
    scale: int = 2,
    encoding: str = "UTF-8",
    dates: Sequence[dt.date | None] = (),
) -> None:
    """One ``daily_summary_YYYYMMDD.csv`` in ``folder`` for each date of ``summary``; files of other
    dates stay. Of ``dates``, those without rows get a file with the header alone, so that a date whose
    sales have all moved elsewhere doesn't keep its old figures."""
    lines = daily_file_lines(summary, sep, scale).drop("date")
    if named := [(d,) for d in dates if d is not None]:
        empty = summary.sparkSession.createDataFrame(named, "date date").join(summary.select("date"), "date", "left_anti")
        header = empty.select(daily_file_name().alias("file_name"), F.lit(1).alias("line_no"), F.lit(sep.join(SUMMARY_COLUMNS)).alias("line"))
        lines = lines.unionByName(header)
    write_named_files(lines, folder, encoding)


def write_all_dates_file(
    summary: DataFrame, folder: str, sep: str = SUMMARY_SEP, scale: int = 2, encoding: str = "UTF-8"
) -> None:
    """``daily_summary_all.csv`` in ``folder``, with all rows of ``summary``."""
    lines = all_file_lines(summary, sep, scale).withColumn("file_name", F.lit(ALL_DATES_FILE))
    write_named_files(lines, folder, encoding)


def export_manifest(tables: SalesTables, folder: str, encodings: tuple[str, ...] = ENCODINGS) -> DataFrame:
    """Write all summary files once in each encoding, under ``<folder>/<encoding>``, and describe them.

    A receiver checks a delivery against its row: ``encoding, file_name, summary_rows, size_bytes,
    sha256, net_revenue_eur``. Size and checksum are those of the files as read back."""
    spark = tables.spark
    summary = cut_lineage(daily_city_sales(tables))
    written = []
    for encoding in encodings:
        write_daily_files(summary, f"{folder}/{encoding}", encoding=encoding)
        write_all_dates_file(summary, f"{folder}/{encoding}", encoding=encoding)
        files = spark.read.format("binaryFile").load(f"{folder}/{encoding}/*.csv")
        written.append(
            files.select(
                F.lit(encoding).alias("encoding"),
                F.element_at(F.split("path", "/"), -1).alias("file_name"),
                F.col("length").alias("size_bytes"),
                F.sha2("content", 256).alias("sha256"),
            )
        )
    names = F.array_compact(F.array(daily_file_name(), F.lit(ALL_DATES_FILE)))
    net = F.bround(F.sum(F.col("net_revenue_eur").try_cast(MONEY)), 2)
    contents = summary.select(F.explode(names).alias("file_name"), "net_revenue_eur").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("summary_rows"), net.cast("double").alias("net_revenue_eur")
    )
    return reduce(DataFrame.unionByName, written).join(F.broadcast(contents), "file_name", "left").select(
        "encoding",
        "file_name",
        F.coalesce("summary_rows", F.lit(0)).alias("summary_rows"),
        "size_bytes",
        "sha256",
        F.coalesce("net_revenue_eur", F.lit(0.0)).alias("net_revenue_eur"),
    )
