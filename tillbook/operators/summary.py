"""Sales totals by (period, city, channel), net of refunds.

Exact distinct counts without ``count(DISTINCT ...)``: every order belongs to one
customer, so orders are first reduced per (customer, period, channel), which
collapses even a customer holding a third of all orders to a handful of rows.
That small result is joined to the active listings counted per (customer, city):
counts add up per customer, while sums are weighted by how often the customer is
listed, as a join on the raw listings would multiply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY, round_money, times


def city_channel_totals(
    orders: DataFrame, listings: DataFrame, period: Sequence[str], keep_unlisted: bool = False
) -> DataFrame:
    """Unrounded totals.

    ``orders`` has ``order_id, customer_id, channel, items_sold, gross_exact,
    refunds_exact`` and the ``period`` columns; ``listings`` is
    ``customer_id, city, listings``; with ``keep_unlisted``, orders of customers missing there
    count once, under a null city. Returns the period columns, ``city, channel,
    orders_count, unique_customers, items_sold, gross_exact, refunds_exact``.
    """
    period = list(period)
    per_customer = (
        (orders if keep_unlisted else orders.filter(F.col("customer_id").isNotNull()))
        .groupBy("customer_id", *period, "channel")
        .agg(
            F.count("order_id").alias("n_orders"),
            F.sum("items_sold").alias("items"),
            F.sum("gross_exact").alias("gross"),
            F.sum("refunds_exact").alias("refunds"),
        )
    )
    weight = F.coalesce(F.col("listings"), F.lit(1))
    return (
        per_customer.join(listings, "customer_id", "left" if keep_unlisted else "inner")
        .groupBy(*period, "city", "channel")
        .agg(
            F.sum("n_orders").alias("orders_count"),
            F.count("customer_id").alias("unique_customers"),
            F.sum(F.col("items") * weight).alias("items_sold"),
            F.sum(times(F.col("gross"), weight)).alias("gross_exact"),
            F.sum(times(F.col("refunds"), weight)).alias("refunds_exact"),
        )
    )


def finish_money(totals: DataFrame) -> DataFrame:
    """Gross and refunds rounded half-even to cents; net = rounded gross + rounded refunds,
    added exactly before conversion to double."""
    gross = round_money(F.col("gross_exact"))
    refunds = round_money(F.coalesce(F.col("refunds_exact"), F.lit(0).cast(MONEY)))
    return (
        totals.withColumn("gross_revenue_eur", gross.cast("double"))
        .withColumn("refunds_eur", refunds.cast("double"))
        .withColumn("net_revenue_eur", (gross + refunds).cast("double"))
        .drop("gross_exact", "refunds_exact")
    )
