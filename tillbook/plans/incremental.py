"""Incremental runs: merge order files day by day into ``orders_clean``, and rerun the
summary for a range of file days only.

The line-grain winner of an order (its first valid line by time, file and
position) is associative: the winner over all records equals the winner among
earlier winners and new records. So a day's records are reduced to candidates
and merged with the current winners by the same aggregate; the result does not
depend on the order in which days arrive, and merging a day twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import file_date, order_date
from tillbook.operators.customers import active_customers
from tillbook.operators.joins import join_customers
from tillbook.operators.orders import line_candidates, line_winners, winners_as_orders
from tillbook.plans.exports import write_daily_files
from tillbook.plans.sales import daily_city_sales
from tillbook.schemas import ORDERS_CLEAN_COLUMNS
from tillbook.session import cut_lineage
from tillbook.sinks.levels import LevelledTable
from tillbook.sources.tables import SalesTables

def orders_clean_from_winners(winners: DataFrame, customers: DataFrame) -> DataFrame:
    orders = winners_as_orders(winners)
    return (
        join_customers(orders, active_customers(customers))
        .withColumn("order_date", order_date(F.col("created_at")))
        .select(*ORDERS_CLEAN_COLUMNS)
    )


def merge_orders_by_day(tables: SalesTables, target_dir: str) -> DataFrame:
    """Merge the order records into the winners kept at ``target_dir``, one file day at a time,
    and return ``orders_clean`` over all records merged so far.

    Which files are merged, and with how many records, is kept in a list beside the winners. So
    late days, further files of an earlier day, grown files and files without a day all get
    merged, in any order. The new files are read once, and each day's winners stored as a part of
    their own; parts are merged level by level, so that few are read (see ``sinks.levels``). A stop
    between a part and its entry in the list only repeats that part, which changes nothing."""
    spark = tables.spark
    merged = f"{target_dir}/merged_files"
    winners = LevelledTable(spark, f"{target_dir}/winners", line_winners)
    files = tables.orders.groupBy("source_file").agg(F.count("*").alias("n_records"))
    files.limit(0).write.mode("append").parquet(merged)  # an empty list on the first run
    known = spark.read.parquet(merged)
    new_files = files.join(known, ["source_file", "n_records"], "left_anti")
    pending = cut_lineage(new_files.withColumn("file_day", file_date(F.col("source_file"))))
    # one value per calendar day with new files: a short list, fetched to drive the loop
    days = sorted((r["file_day"] for r in pending.select("file_day").distinct().collect()), key=lambda d: (d is None, d))
    if days:
        numbers = spark.createDataFrame([(d, n) for n, d in enumerate(days)], "day date, step int")
        steps = pending.join(F.broadcast(numbers), F.col("file_day").eqNullSafe(F.col("day"))).select("source_file", "step")
        stepped = tables.orders.join(F.broadcast(steps), "source_file")
        parts = winners.write_each(line_winners(line_candidates(stepped, carried=["step"]), per=["step"]), "step")
    for step, d in enumerate(days):
        if step in parts:
            winners.add_part(parts[step])
        pending.where(F.col("file_day").eqNullSafe(F.lit(d))).drop("file_day").write.mode("append").parquet(merged)
    if not winners.parts:
        raise ValueError("no order records to merge")
    return orders_clean_from_winners(winners.read(), tables.customers)


def records_of_days(orders: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Order records whose file name carries a day in [first_day, last_day]. When the
    records are stored partitioned by ``file_day`` (see ``write_records_by_day``), the
    same range on that column lets Spark skip the other days' files entirely."""
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    if "file_day" in orders.columns:
        orders = orders.filter(F.col("file_day").between(lo, hi))
    return orders.filter(file_date(F.col("source_file")).between(lo, hi))


def write_records_by_day(orders: DataFrame, path: str) -> None:
    """Store order records partitioned by the day in their file name (``file_day``), the
    layout that makes day-range reruns and day-by-day merges read only their days.
    Only the days present in ``orders`` are replaced."""
    (
        orders.withColumn("file_day", file_date(F.col("source_file")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_day")
        .parquet(path)
    )


def daily_sales_day_range(tables: SalesTables, first_day: str, last_day: str) -> DataFrame:
    """The daily summary over the records of the given file days only, with all customers
    and refunds; it holds every date those records produce, late ones included."""
    subset = SalesTables.of(
        tables.spark,
        orders=records_of_days(tables.orders, first_day, last_day),
        customers=tables.customers,
        refunds=tables.refunds,
    )
    return daily_city_sales(subset)


def replace_summary_dates(summary: DataFrame, table_path: str, daily_files_dir: str) -> None:
    """Write a partial summary, replacing only the dates it holds: in the summary table
    (partitioned by ``date``, dynamic overwrite) and in the per-day CSV files."""
    (
        summary.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(table_path)
    )
    write_daily_files(summary, daily_files_dir)
