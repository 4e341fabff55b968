"""Approximate reports for very large or streaming inputs.

Distinct customers use mergeable HLL sketches (``hll_sketch_agg``): a sketch per
group can be stored and later unioned across days or micro-batches without
rereading rows. Quantiles use ``percentile_approx``, whose rank error is
1/accuracy of the group size and which returns observed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import order_date
from tillbook.operators.customers import active_customers
from tillbook.operators.heavy_hitters import heavy_hitters
from tillbook.operators.joins import hot_keys, join_customers
from tillbook.operators.orders import deduplicated_orders
from tillbook.operators.ordering import top_rows
from tillbook.plans.analytics import counted_lines
from tillbook.sources.tables import SalesTables

# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_customer_sketches(tables: SalesTables) -> DataFrame:
    """One HLL sketch of buying customers per (date, city, channel), line grain.

    Orders are reduced to distinct (customer, date, channel) first, so the join to
    the customer list sees each customer a few times only."""
    buyers = (
        deduplicated_orders(tables.orders, "line")
        .select("customer_id", "channel", order_date(F.col("created_at")).alias("date"))
        .filter(F.col("customer_id").isNotNull())
        .distinct()
    )
    cities = active_customers(tables.customers).select("customer_id", "city").distinct()
    return (
        buyers.join(cities, "customer_id")
        .groupBy("date", "city", "channel")
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("customers_sketch"))
    )


def approx_daily_unique_customers(tables: SalesTables) -> DataFrame:
    """Estimated distinct buying customers per date, city and channel."""
    return daily_customer_sketches(tables).select(
        "date",
        "city",
        "channel",
        F.hll_sketch_estimate("customers_sketch").alias("unique_customers_est"),
    )


def approx_order_value_quantiles(tables: SalesTables) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per city (order
    grain; an order counts once per city it is listed under)."""
    orders = deduplicated_orders(tables.orders, "order").filter(
        F.col("gross_revenue_eur").isNotNull()
    )
    cities = active_customers(tables.customers).select("customer_id", "city").distinct()
    hot = hot_keys(tables.orders.select("customer_id"), "customer_id")
    per_city = join_customers(orders, cities, hot).select("city", "order_id", "gross_revenue_eur")
    q = F.percentile_approx("gross_revenue_eur", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_city.groupBy("city").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "city",
        "orders",
        F.col("q")[0].alias("p50_eur"),
        F.col("q")[1].alias("p90_eur"),
        F.col("q")[2].alias("p99_eur"),
    )


def approx_top_skus(tables: SalesTables, n: int = 20) -> DataFrame:
    """Best-selling products by estimated units, from summaries of fixed size: no memory grows with the
    number of products. Estimates are within a ten-thousandth of all units."""
    lines = counted_lines(tables).select("sku", F.col("qty").alias("units_est"))
    units = heavy_hitters(lines, "sku", "units_est")
    top = top_rows(units, n, [F.col("units_est").desc(), F.col("sku").asc()])
    return top.select(F.col("rank").cast("int").alias("rank"), "sku", "units_est")
