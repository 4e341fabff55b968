"""The period's sales under every setting of the job's business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import fill_zero, times
from tillbook.operators.customers import normalize_customers
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import join_refunds
from tillbook.operators.lines import valid_items
from tillbook.operators.orders import RECORD_ORDER, WINNER_ORDER, winners_as_orders
from tillbook.operators.refunds import refund_totals
from tillbook.operators.summary import finish_money
from tillbook.sources.tables import SalesTables

RULES = ["payment_status", "exclude_inactive_customers", "exclude_negative_prices"]


def business_rule_scenarios(tables: SalesTables) -> DataFrame:
    """Orders, customers, items and money of the whole period for each payment status in place of
    the paid one, with inactive customers and negative prices left out or counted
    (``rules.BusinessRules``). A combination that keeps nothing has zeros.

    All combinations come from one pass over the orders: each record gives its first valid line
    under either price rule, one line is kept per order, status and price rule, and customers are
    joined after their orders are summed, weighted by their listings under either customer rule."""
    records = tables.orders.filter(F.col("payment_status").isNotNull())
    price_rules = F.array(
        *[
            F.struct(F.lit(exclude).alias("exclude"), F.get(valid_items(F.col("items"), not exclude), 0).alias("line"))
            for exclude in (True, False)
        ]
    )
    candidates = records.select(
        "payment_status", "order_id", "customer_id", "channel", *RECORD_ORDER, F.explode(price_rules).alias("p")
    ).select(
        "*",
        F.col("p.exclude").alias("exclude_negative_prices"),
        F.col("p.line").isNull().alias("no_line"),
        *[F.col("p.line")[c].alias(c) for c in ("pos", "qty", "unit_price")],
    )
    # orders without a valid line stay, at zero, so that every status has its rows
    first = keep_first(
        candidates,
        ["payment_status", "exclude_negative_prices", "order_id"],
        WINNER_ORDER,
        ["customer_id", "channel", "created_at", "no_line", "qty", "unit_price"],
    )
    carried = ["payment_status", "exclude_negative_prices", "no_line"]
    orders = join_refunds(winners_as_orders(first, carried), refund_totals(tables.refunds))
    per_customer = orders.groupBy("customer_id", *carried).agg(
        F.count("order_id").alias("orders"),
        F.sum("items_sold").alias("items"),
        F.sum("gross_exact").alias("gross"),
        F.sum("refunds_exact").alias("refunds"),
    )
    listings = normalize_customers(tables.customers).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("is_active").alias("active")
    )
    customer_rules = F.array(
        F.struct(F.lit(True).alias("exclude"), F.coalesce("active", F.lit(0)).alias("weight")),
        F.struct(F.lit(False).alias("exclude"), F.coalesce("listed", F.lit(1)).alias("weight")),
    )
    weighted = (
        per_customer.join(listings, "customer_id", "left")
        .withColumn("c", F.explode(customer_rules))
        .withColumn("exclude_inactive_customers", F.col("c.exclude"))
        .withColumn("weight", F.when(F.col("no_line"), F.lit(0)).otherwise(F.col("c.weight")))
    )
    counts = F.col("weight") > 0
    totals = weighted.groupBy(*RULES).agg(
        F.coalesce(F.sum(F.when(counts, F.col("orders"))), F.lit(0)).alias("orders_count"),
        F.count_distinct(F.when(counts, F.col("customer_id"))).alias("unique_customers"),
        F.coalesce(F.sum(F.col("items") * F.col("weight")), F.lit(0)).alias("items_sold"),
        fill_zero(F.sum(F.when(counts, times(F.col("gross"), F.col("weight"))))).alias("gross_exact"),
        fill_zero(F.sum(F.when(counts, times(F.col("refunds"), F.col("weight"))))).alias("refunds_exact"),
    )
    return finish_money(totals)
