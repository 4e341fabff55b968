"""Reports derived from the daily summary: top groups, negative groups, rankings,
running and moving figures, grain comparison, monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.customers import active_customers, listing_counts
from tillbook.operators.compare import diff_tables
from tillbook.operators.ordering import top_rows
from tillbook.operators.summary import city_channel_totals, finish_money
from tillbook.plans.sales import daily_city_sales, orders_with_refunds
from tillbook.schemas import SUMMARY_COLUMNS
from tillbook.sources.tables import SalesTables

CENTS = "decimal(38,2)"


def top_summary_rows(tables: SalesTables, n: int = 20) -> DataFrame:
    """The ``n`` groups with the highest net revenue; ties by date, city, channel."""
    order = [
        F.col("net_revenue_eur").desc(),
        F.col("date").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("channel").asc_nulls_last(),
    ]
    top = top_rows(daily_city_sales(tables), n, order)
    return top.withColumn("rank", F.col("rank").cast("int"))


def net_negative_groups(tables: SalesTables) -> DataFrame:
    """Groups whose refunds exceed their gross sales."""
    return daily_city_sales(tables).filter(F.col("net_revenue_eur") < 0)


def summary_grain_diff(tables: SalesTables) -> DataFrame:
    """Groups where the line-grain and order-grain summaries disagree: present on one
    side only, a count differing at all, or money differing by more than a cent."""
    diff = diff_tables(
        daily_city_sales(tables, "line"), daily_city_sales(tables, "order"), ["date", "city", "channel"]
    )
    return diff.select(
        "date",
        "city",
        "channel",
        F.col("in_left").alias("in_line"),
        F.col("in_right").alias("in_order"),
        "differing",
    )


def city_daily_net(tables: SalesTables) -> DataFrame:
    """Net revenue per (date, city) over both channels, summing the rounded nets."""
    return (
        daily_city_sales(tables)
        .filter(F.col("date").isNotNull())
        .groupBy("date", "city")
        .agg(F.sum(F.col("net_revenue_eur").cast(CENTS)).alias("net"))
    )


def city_daily_rank(tables: SalesTables) -> DataFrame:
    """Each day's cities ranked by net revenue; ties share a rank. The summary is bounded
    by dates x cities x channels, so the per-date window stays small."""
    nets = city_daily_net(tables)
    w = Window.partitionBy("date").orderBy(F.col("net").desc())
    return nets.select(
        "date",
        "city",
        F.col("net").cast("double").alias("net_revenue_eur"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def running_net_by_city(tables: SalesTables) -> DataFrame:
    """Month-to-date cumulative net revenue per city, day by day."""
    nets = city_daily_net(tables)
    w = (
        Window.partitionBy("city", F.trunc("date", "month"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return nets.select(
        "date",
        "city",
        F.col("net").cast("double").alias("net_revenue_eur"),
        F.sum("net").over(w).cast("double").alias("cumulative_net_eur"),
    )


def seven_day_net_average(tables: SalesTables) -> DataFrame:
    """Seven-day moving average of net revenue per city and channel; missing days count 0."""
    daily = daily_city_sales(tables).filter(F.col("date").isNotNull())
    w = (
        Window.partitionBy("city", "channel")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    total = F.sum(F.col("net_revenue_eur").cast(CENTS)).over(w)
    return daily.select(
        "date",
        "city",
        "channel",
        (total.cast("double") / 7).alias("avg_7d_net_eur"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def city_channel_month_totals(tables: SalesTables) -> DataFrame:
    """Monthly sales per city and channel at order grain; distinct counts over the month."""
    orders = orders_with_refunds(tables, "order").withColumn(
        "month", F.date_format("order_date", "yyyy-MM")
    )
    listings = listing_counts(active_customers(tables.customers))
    totals = finish_money(city_channel_totals(orders, listings, ["month"]))
    cols = ["month"] + SUMMARY_COLUMNS[1:]
    return totals.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in cols[:3]])
