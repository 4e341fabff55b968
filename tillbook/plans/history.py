"""A dated history of every customer's city and activity, and orders seen as of their own date.

Customer lists arrive as dated files. The history holds a version of a customer for each span of days
on which nothing changed. It is kept as a table and brought up to date one file day at a time: the
day's listings are stored, and only the customers in them get new versions, worked out from all their
listings so far. So days may arrive in any order, and a day taken in again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import name_date, order_date
from tillbook.functions.flags import normalize_bool
from tillbook.operators.joins import hot_keys, salted_join
from tillbook.operators.orders import deduplicated_orders
from tillbook.schemas import ORDERS_CLEAN_COLUMNS
from tillbook.session import cut_lineage
from tillbook.sources.tables import SalesTables

HISTORY_COLUMNS = ["customer_id", "version", "city", "is_active", "valid_from", "valid_to"]
_LISTED = "customer_id string, city string, is_active boolean, file_day date"
_VERSIONS = (
    "customer_id string, version int, city string, is_active boolean, valid_from date, valid_to date, "
    "revision int, taken_day date, n_listings long"
)
_MARKS = ("revision", "taken_day", "n_listings")
_VERSION = ("version", "valid_from", "city", "is_active")


def last_listings(listings: DataFrame) -> DataFrame:
    """Each customer's last listing of each file day: ``customer_id, city, is_active, file_day``. Files
    without a valid date in their name count as one day, null."""
    numbered = listings.select(
        "customer_id",
        "city",
        normalize_bool(F.col("is_active"), listings.schema["is_active"].dataType).alias("is_active"),
        name_date(F.col("source_file")).alias("file_day"),
        F.struct("source_file", "record_pos").alias("place"),
    )
    last = F.max_by(F.struct("city", "is_active"), "place").alias("last")
    return numbered.groupBy("customer_id", "file_day").agg(last).select("customer_id", "last.*", "file_day")


def versions(listed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The history (``HISTORY_COLUMNS``) that one listing per customer and file day gives, for each value of
    the ``per`` columns, which come last."""
    by_day = Window.partitionBy("customer_id", *per).orderBy(F.col("file_day").asc_nulls_first())
    content = F.struct("city", "is_active")
    changes = listed.withColumn("before", F.lag(content).over(by_day)).where(~content.eqNullSafe(F.col("before")))
    return changes.select(
        "customer_id",
        F.row_number().over(by_day).alias("version"),
        "city",
        "is_active",
        F.col("file_day").alias("valid_from"),
        F.date_sub(F.lead("file_day").over(by_day), 1).alias("valid_to"),
        *per,
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history kept in ``folder``: of each customer the versions written last."""
    parts = spark.read.schema(_VERSIONS).parquet(f"{folder}/versions")
    newest = F.max("revision").over(Window.partitionBy("customer_id"))
    return parts.withColumn("newest", newest).where("revision = newest").select(*HISTORY_COLUMNS)


def add_file_days(listings: DataFrame, folder: str, days: Sequence[tuple[dt.date | None, int, int]]) -> None:
    """Store the ``listings`` of some file days, and for each day new versions of the customers in them, as
    if the days had come one after the other. ``days`` has each day's file day, revision and number of
    listings; revisions rise with the days, and are higher than those of any day added before."""
    spark = listings.sparkSession
    stored = last_listings(listings).write.partitionBy("file_day").mode("overwrite")
    stored.option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/listings")
    numbers = F.broadcast(spark.createDataFrame(list(days), "taken_day date, revision int, n_listings long"))
    every = spark.read.schema(_LISTED).parquet(f"{folder}/listings")
    numbered = every.join(numbers, F.col("file_day").eqNullSafe(F.col("taken_day")), "left")
    touched = numbered.where("revision is not null").select("customer_id", *_MARKS)
    known = numbered.select("customer_id", "city", "is_active", "file_day", F.coalesce("revision", F.lit(0)).alias("listed_in"))
    then = known.join(touched, "customer_id").where("listed_in <= revision")
    versions(then, per=_MARKS).write.mode("append").parquet(f"{folder}/versions")


def last_revision(spark: SparkSession, folder: str) -> int:
    """The highest revision in ``folder``, which is made ready for a first one when it is new."""
    spark.createDataFrame([], _VERSIONS).write.mode("append").parquet(f"{folder}/versions")
    return spark.read.schema(_VERSIONS).parquet(f"{folder}/versions").agg(F.max("revision")).first()[0] or 0


def update_history(listings: DataFrame, folder: str) -> DataFrame:
    """Take the file days of ``listings`` that ``folder`` doesn't hold yet, or holds with another number
    of listings, into the history there, one after the other; return the whole history.

    The versions that a day leads to are written at once, after its listings, and name the day. So a
    stop in between only repeats that day."""
    spark = listings.sparkSession
    day = name_date(F.col("source_file"))
    spark.createDataFrame([], _VERSIONS).write.mode("append").parquet(f"{folder}/versions")
    taken = spark.read.schema(_VERSIONS).parquet(f"{folder}/versions").select("taken_day", "n_listings", "revision").distinct().collect()
    revision = max((r.revision for r in taken), default=0)
    done = {(r.taken_day, r.n_listings) for r in taken}
    # one entry per calendar day: a short list, fetched to drive the loop
    counts = listings.groupBy(day.alias("day")).agg(F.count("*").alias("n")).collect()
    for file_day, n_listings in sorted(((r.day, r.n) for r in counts), key=lambda x: (x[0] is not None, x[0])):
        if (file_day, n_listings) in done:
            continue
        revision += 1
        add_file_days(listings.where(day.eqNullSafe(F.lit(file_day))), folder, [(file_day, revision, n_listings)])
    return read_history(spark, folder)


def customer_history(tables: SalesTables, folder: str) -> DataFrame:
    return update_history(tables.customer_listings, folder)


def version_changes(spark: SparkSession, folder: str, since: int) -> DataFrame:
    """What each revision after ``since`` made of a customer: ``customer_id, revision``, and all versions in
    order ``before`` it (null for customers new then) and ``after`` it. Revisions are compared with what was
    kept at ``since``, so one that was left open and is done again still shows its changes."""
    parts = spark.read.schema(_VERSIONS).parquet(f"{folder}/versions")
    after = parts.groupBy("customer_id", "revision").agg(F.sort_array(F.collect_list(F.struct(*_VERSION))).alias("after"))
    by_revision = Window.partitionBy("customer_id").orderBy("revision")
    return after.withColumn("before", F.lag("after").over(by_revision)).where(F.col("revision") > since)


def customer_versions(history: DataFrame) -> DataFrame:
    """One row per customer, with all versions in order as ``versions``."""
    return history.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(*_VERSION))).alias("versions"))


def version_on(day: Column, versions: str = "versions") -> Column:
    """Of the column ``versions``, the one valid on ``day``: the first one when that is earlier than all, the latest
    without a day."""
    begun = F.filter(versions, lambda v: v["valid_from"].isNull() | (v["valid_from"] <= day))
    return F.when(day.isNull(), F.element_at(versions, -1)).otherwise(
        F.coalesce(F.try_element_at(begun, F.lit(-1)), F.element_at(versions, 1))
    )


def orders_asof_customer(orders: DataFrame, history: DataFrame) -> DataFrame:
    """``orders_clean`` with the city and activity that each customer had on the order date.

    An order takes the version valid on its date; the first one when it is older than all, and the
    latest when it has no date. Orders of customers who weren't active then, or were never listed, are
    left out. The versions of a customer are joined as one row, so no order appears twice; customers
    with very many orders are spread over several tasks."""
    deduped = cut_lineage(deduplicated_orders(orders).withColumn("order_date", order_date(F.col("created_at"))))
    joined = salted_join(deduped, customer_versions(history), "customer_id", hot_keys(deduped, "customer_id"), ["order_id"])
    seen = joined.withColumn("valid", version_on(F.col("order_date"))).where("valid.is_active")
    return seen.withColumns({"city": F.col("valid.city"), "customer_version": F.col("valid.version")}).select(
        *ORDERS_CLEAN_COLUMNS, "customer_version"
    )
