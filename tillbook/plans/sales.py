"""The sales job's datasets: paid lines, rejects, the clean order table and the
daily summary by date, city and channel, net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import order_date
from tillbook.operators.customers import counted_customers, first_listings, listing_counts
from tillbook.operators.joins import hot_keys, join_customers, join_refunds
from tillbook.operators.lines import (
    add_line_gross,
    filter_paid,
    item_lines,
    null_price_lines,
    split_by_price,
)
from tillbook.operators.orders import deduplicated_orders
from tillbook.operators.ordering import sort_rows
from tillbook.operators.refunds import refund_totals
from tillbook.operators.summary import city_channel_totals, finish_money
from tillbook.rules import DEFAULT_RULES, BusinessRules
from tillbook.schemas import ORDERS_CLEAN_COLUMNS, REJECT_COLUMNS, SUMMARY_COLUMNS
from tillbook.sources.tables import SalesTables


def paid_lines(orders: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Every item line of every paid record, copies and replays included."""
    return item_lines(filter_paid(orders, rules.payment_status))


def paid_line_revenue(tables: SalesTables) -> DataFrame:
    """Valid lines of paid records with ``line_gross``, before any deduplication."""
    valid, _ = split_by_price(paid_lines(tables.orders))
    return add_line_gross(valid).select("order_id", "item_qty", "item_unit_price", "line_gross")


def rejected_items(tables: SalesTables) -> DataFrame:
    """Negative-price lines of paid records, set aside before dedup and the customer
    filter; repeats kept, values as given."""
    _, rejected = split_by_price(paid_lines(tables.orders))
    return rejected.select(*REJECT_COLUMNS)


def rejects_in_order(orders: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """The lines of ``rejected_items`` in the order of the input: by file, record and line. None
    when the rules let negative prices count."""
    _, rejected = split_by_price(paid_lines(orders, rules))
    if not rules.exclude_negative_prices:
        rejected = rejected.limit(0)
    return rejected.orderBy("source_file", "record_pos", "item_pos").select(*REJECT_COLUMNS)


def null_price_items(tables: SalesTables) -> DataFrame:
    """Lines of paid records dropped for a null or NaN price, reported instead of lost."""
    return null_price_lines(paid_lines(tables.orders)).select(*REJECT_COLUMNS)


def orders_clean(
    tables: SalesTables, grain: str = "line", rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """One row per paid order of an active customer and per matching listing, with the
    customer's city and the order date (null when ``created_at`` cannot be read). ``rules``
    sets what counts as paid, as an active customer and as a valid line."""
    orders = deduplicated_orders(tables.orders, grain, rules)
    hot = hot_keys(tables.orders.select("customer_id"), "customer_id")
    listings = counted_customers(tables.customers, rules)
    joined = join_customers(orders, listings, hot, keep_unlisted=not rules.exclude_inactive_customers)
    return joined.withColumn("order_date", order_date(F.col("created_at"))).select(
        *ORDERS_CLEAN_COLUMNS
    )


def orders_clean_first_listing(tables: SalesTables) -> DataFrame:
    """``orders_clean`` with each customer's first listing as the only one, so that no order
    appears twice. A customer inactive there stays out, whatever later listings say."""
    first = first_listings(tables.customer_listings)
    return orders_clean(SalesTables.of(tables.spark, orders=tables.orders, customers=first))


def orders_with_refunds(
    tables: SalesTables, grain: str = "line", rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicated orders with ``order_date`` and their exact refund total."""
    orders = deduplicated_orders(tables.orders, grain, rules)
    return join_refunds(orders, refund_totals(tables.refunds)).withColumn(
        "order_date", order_date(F.col("created_at"))
    )


def daily_totals(
    tables: SalesTables,
    grain: str = "line",
    period: str = "order_date",
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Unrounded totals per (period, city, channel) over the rows of ``orders_clean``."""
    listings = listing_counts(counted_customers(tables.customers, rules))
    orders = orders_with_refunds(tables, grain, rules)
    return city_channel_totals(orders, listings, [period], not rules.exclude_inactive_customers)


def daily_city_sales(
    tables: SalesTables, grain: str = "line", rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Daily sales by order date, city and channel, net of refunds, sorted by date, city,
    channel (nulls last). Null keys form their own groups; distinct counts are exact."""
    summary = finish_money(daily_totals(tables, grain, rules=rules)).withColumnRenamed("order_date", "date")
    return sort_rows(summary.select(*SUMMARY_COLUMNS), ["date", "city", "channel"])
