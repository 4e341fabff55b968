"""Products: what each city buys, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import order_date
from tillbook.functions.numbers import exact_line_gross, round_money, times
from tillbook.operators.customers import active_customers, listing_counts
from tillbook.operators.orders import first_paid_records
from tillbook.sources.tables import SalesTables


def summary_by_sku_city(tables: SalesTables) -> DataFrame:
    """Daily orders, units and revenue per product and city, for assortment planning.

    Counts every valid line of each order's first paid record, once per active listing of its
    customer. Lines are reduced per customer before the join, so a customer with a large share
    of the orders is a few rows there.

    Columns: ``date, city, sku, orders_count, units, gross_revenue_eur``."""
    lines = first_paid_records(tables.orders).filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", order_date(F.col("created_at")).alias("date"), F.explode("lines").alias("l")
    )
    per_customer = lines.groupBy("customer_id", "date", F.col("l.sku").alias("sku")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("l.qty").alias("units"),
        F.sum(exact_line_gross(F.col("l.qty"), F.col("l.unit_price"))).alias("gross"),
    )
    listed = listing_counts(active_customers(tables.customers))
    return (
        per_customer.join(listed, "customer_id")
        .groupBy("date", "city", "sku")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.sum(F.col("units") * F.col("listings")).alias("units"),
            round_money(F.sum(times(F.col("gross"), F.col("listings")))).cast("double").alias("gross_revenue_eur"),
        )
    )


def product_pairs(tables: SalesTables) -> DataFrame:
    """Pairs of products found in the same order, with ``lift``: how many times more orders hold
    both than if each were bought regardless of the other.

    An order's pairs are made from its own distinct products, so rows grow with the lengths of
    orders; they are counted before the shuffle.

    Columns: ``sku_a, sku_b`` (in that order by code point), ``orders_both, orders_a, orders_b,
    lift``."""
    baskets = (
        first_paid_records(tables.orders.filter(F.col("order_id").isNotNull()))
        .select(F.array_sort(F.array_distinct(F.filter(F.col("lines.sku"), lambda s: s.isNotNull()))).alias("skus"))
        .filter(F.size("skus") > 0)
    )
    n_orders = baskets.select(F.count(F.lit(1))).scalar()
    firsts = baskets.select("skus", F.posexplode("skus").alias("i", "sku_a"))
    later = F.slice(F.col("skus"), F.col("i") + 2, F.size("skus"))
    pairs = firsts.select("sku_a", F.explode(later).alias("sku_b")).groupBy("sku_a", "sku_b")
    singles = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.agg(F.count(F.lit(1)).alias("orders_both"))
        .join(singles.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
        .join(singles.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
        .select(
            "sku_a", "sku_b", "orders_both", "orders_a", "orders_b",
            (F.col("orders_both").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )
