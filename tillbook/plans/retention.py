"""How many of the customers who first ordered in a given week come back later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import order_date
from tillbook.functions.numbers import fill_zero, round_money
from tillbook.operators.customers import active_customers
from tillbook.operators.orders import order_grain_orders
from tillbook.sources.tables import SalesTables


def customer_retention(tables: SalesTables) -> DataFrame:
    """Per week of first orders (``cohort_week``, its Monday) and number of weeks since: the customers who
    ordered in that week, their share of the cohort, their orders and revenue.

    Orders count once, however often their customer is listed, and only with a readable date and a known,
    active customer. They are summed per customer and week first, so that a customer with very many orders
    takes as little room as any other."""
    week = F.date_trunc("week", order_date(F.col("created_at"))).cast("date")
    per_week = (
        order_grain_orders(tables.orders)
        .select("customer_id", week.alias("week"), "gross_exact")
        .where("customer_id is not null and week is not null")
        .groupBy("customer_id", "week")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("gross_exact").alias("gross"))
        .join(active_customers(tables.customers), "customer_id", "left_semi")
    )
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    cohorts = (
        per_week.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("gross").alias("gross"))
    )
    # everybody in a cohort ordered in its first week
    everybody = F.max(F.when(F.col("weeks_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_customers", everybody).select(
        "cohort_week",
        "weeks_after",
        "cohort_customers",
        "customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"),
        "orders",
        round_money(fill_zero(F.col("gross"))).cast("double").alias("gross_revenue_eur"),
    )
