"""Exact unique customers over rolling periods, from sets kept per day.

Every customer gets a number, and each day's buyers of a city are stored as a bitmap of these numbers.
Sets of days are merged by combining bitmaps, so longer periods are counted without reading orders
again, and exactly, which adding up daily counts can't do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.numbering import number_rows
from tillbook.plans.sales import orders_clean
from tillbook.sources.tables import SalesTables

#: Days before a date that a period reaches back.
PERIODS = {"customers_1d": 0, "customers_7d": 6, "customers_28d": 27}


def store_daily_sets(orders: DataFrame, folder: str) -> None:
    """Write each date's buyers per city to ``folder``, as bitmaps of 32,768 numbered customers each.

    ``orders`` has ``order_date, city, customer_id``. Dates in ``orders`` replace stored ones; others
    stay. Customers keep the numbers that ``folder`` already gives them; new ones get the next."""
    spark = orders.sparkSession
    spark.createDataFrame([], "customer_id string, number long").write.mode("append").parquet(f"{folder}/customers")
    known = spark.read.parquet(f"{folder}/customers")
    dated = orders.where(F.col("order_date").isNotNull()).select("order_date", "city", "customer_id").distinct()
    new = dated.select("customer_id").dropna().distinct().join(known, "customer_id", "left_anti")
    last = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    number_rows(new, "number", start=last + 1).select("customer_id", "number").write.mode("append").parquet(f"{folder}/customers")
    numbers = spark.read.parquet(f"{folder}/customers")
    sets = dated.join(numbers, "customer_id", "left").groupBy(
        F.col("order_date").alias("date"), "city", F.bitmap_bucket_number("number").alias("bucket")
    )
    # without a known customer the bucket is null, and the set empty
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(F.coalesce("number", F.lit(1))))
    bitmaps = sets.agg(bitmap.alias("customers"))
    stored = bitmaps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
    stored.parquet(f"{folder}/days")


def count_periods(spark: SparkSession, folder: str) -> DataFrame:
    """``date``, ``city`` and the exact number of customers on that date, in the 7 and 28 days up to it, and
    since the first of its month, for every date and city with orders."""
    schema = "city string, bucket long, customers binary, date date"
    days = spark.read.schema(schema).parquet(f"{folder}/days")
    present = days.select("date", "city").distinct()
    month_end = F.last_day("date")
    spans = [F.struct(F.lit(name).alias("period"), F.date_add("date", back).alias("until")) for name, back in PERIODS.items()]
    spans.append(F.struct(F.lit("customers_month").alias("period"), month_end.alias("until")))
    reaching = (
        days.where(F.col("bucket").isNotNull())
        .select("*", F.inline(F.array(*spans)))
        .withColumn("date", F.explode(F.sequence("date", "until")))  # the dates whose period holds this day
        .withColumn("city_key", F.struct("city"))
    )
    wanted = present.select("date", F.struct("city").alias("city_key"))
    merged = (
        reaching.join(F.broadcast(wanted), ["date", "city_key"], "left_semi")
        .groupBy("date", "city", "period", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    )
    counts = merged.groupBy("date", "city").pivot("period", [*PERIODS, "customers_month"]).agg(F.sum("n"))
    empty = present.select("date", "city", *[F.lit(0).cast("long").alias(c) for c in (*PERIODS, "customers_month")])
    return counts.unionByName(empty).groupBy("date", "city").agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in (*PERIODS, "customers_month")])


def rolling_unique_customers(tables: SalesTables, folder: str) -> DataFrame:
    store_daily_sets(orders_clean(tables), folder)
    return count_periods(tables.spark, folder)
