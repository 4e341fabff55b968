"""Every report as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet
(``order_records``, ``order_feed``, ``customer_records``, ``refund_records``).
Each function returns a lazy DataFrame; nothing runs until it is written or
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (
    analytics,
    approx,
    bridge,
    exports,
    feed,
    history,
    incremental,
    job,
    legacy,
    models,
    nightly,
    products,
    quality,
    records,
    retention,
    revisions,
    rolling,
    sales,
    scenarios,
    summaries,
)
from tillbook.session import work_dir
from tillbook.sources.tables import SalesTables


def _tables(spark: SparkSession, tables_dir: str) -> SalesTables:
    return SalesTables(spark, tables_dir)


# The job's datasets.


def paid_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every valid item line of paid records, before deduplication."""
    return sales.paid_line_revenue(_tables(spark, tables_dir))


def rejected_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-price lines of paid records, set aside for review."""
    return sales.rejected_items(_tables(spark, tables_dir))


def null_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of paid records dropped because their price is missing."""
    return sales.null_price_items(_tables(spark, tables_dir))


def orders_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per paid order of an active customer, line grain."""
    return sales.orders_clean(_tables(spark, tables_dir), grain="line")


def orders_clean_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per paid order of an active customer, all valid lines of its first record."""
    return sales.orders_clean(_tables(spark, tables_dir), grain="order")


def daily_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales by date, city and channel, net of refunds, line grain."""
    return sales.daily_city_sales(_tables(spark, tables_dir), grain="line")


def daily_city_sales_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales by date, city and channel, net of refunds, order grain."""
    return sales.daily_city_sales(_tables(spark, tables_dir), grain="order")


# Record-level views.


def first_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order register: first record per order id, its item count and how many rows carry the id."""
    return records.first_order_records(_tables(spark, tables_dir))


def order_dates_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order date of every record under the two accepted time forms, failures marked."""
    return records.order_dates_parsed(_tables(spark, tables_dir))


def order_dates_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order date of every record from any ISO-like date prefix."""
    return records.order_dates_lenient(_tables(spark, tables_dir))


def order_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item line of every distinct record, every status, with its position."""
    return records.order_item_lines(_tables(spark, tables_dir))


def empty_item_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid records whose item list is null or empty."""
    return records.empty_item_orders(_tables(spark, tables_dir))


def customers_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer list with the activity flag as a boolean."""
    return records.customers_normalized(_tables(spark, tables_dir))


def refunds_coerced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows with the amount read as a number, null when unreadable."""
    return records.refunds_coerced(_tables(spark, tables_dir))


def refund_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows and refunded amount per order id."""
    return records.refund_totals_per_order(_tables(spark, tables_dir))


# Reports on the daily summary.


def top_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty daily groups with the highest net revenue."""
    return summaries.top_summary_rows(_tables(spark, tables_dir))


def net_negative_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily groups whose refunds exceed their gross sales."""
    return summaries.net_negative_groups(_tables(spark, tables_dir))


def summary_grain_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups where the line-grain and order-grain summaries disagree."""
    return summaries.summary_grain_diff(_tables(spark, tables_dir))


def city_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's cities ranked by net revenue over both channels."""
    return summaries.city_daily_rank(_tables(spark, tables_dir))


def running_net_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date cumulative net revenue per city."""
    return summaries.running_net_by_city(_tables(spark, tables_dir))


def seven_day_net_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of net revenue per city and channel."""
    return summaries.seven_day_net_average(_tables(spark, tables_dir))


def city_channel_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per city and channel with exact monthly distinct counts."""
    return summaries.city_channel_month_totals(_tables(spark, tables_dir))


# Data quality.


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each input table."""
    return quality.table_shape(_tables(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and blank counts for every column of every input table."""
    return quality.column_null_profile(_tables(spark, tables_dir))


def duplicate_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids sent more than once, with their files and differing versions."""
    return quality.duplicate_order_records(_tables(spark, tables_dir))


def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids listed more than once, and whether their listings disagree."""
    return quality.duplicate_customers(_tables(spark, tables_dir))


def refund_amount_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows with unreadable, zero or positive amounts."""
    return quality.refund_amount_issues(_tables(spark, tables_dir))


def orphan_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows that match no order record."""
    return quality.orphan_refunds(_tables(spark, tables_dir))


def unknown_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids used by orders but missing from the customer list."""
    return quality.unknown_customer_orders(_tables(spark, tables_dir))


def line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file, paid item lines split into valid, rejected and null-priced."""
    return quality.line_reconciliation(_tables(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived in a later day's file than their order date."""
    return quality.late_arrivals(_tables(spark, tables_dir))


def invalid_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order time texts that cannot be read as a date, with counts."""
    return quality.invalid_created_at(_tables(spark, tables_dir))


def status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per raw payment status and whether the paid filter keeps it."""
    return quality.status_profile(_tables(spark, tables_dir))


# Analytics.


def sku_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and orders per product and order date."""
    return analytics.sku_daily_sales(_tables(spark, tables_dir))


def top_skus_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty products with the highest revenue."""
    return analytics.top_skus_by_revenue(_tables(spark, tables_dir))


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active customer: orders, items, revenue, first and last order date."""
    return analytics.customer_revenue(_tables(spark, tables_dir))


def refund_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each city's orders with a refund, and the refunded amount."""
    return analytics.refund_rate_by_city(_tables(spark, tables_dir))


def basket_stats_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and largest basket per channel."""
    return analytics.basket_stats_by_channel(_tables(spark, tables_dir))


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order date, first-time and returning buying customers."""
    return analytics.new_vs_returning_customers(_tables(spark, tables_dir))


def refund_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days between order date and refund booking."""
    return analytics.refund_lag(_tables(spark, tables_dir))


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated paid orders per channel and hour of day."""
    return analytics.hourly_order_profile(_tables(spark, tables_dir))


def top_customers_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most paid orders and their share."""
    return analytics.top_customers_by_orders(_tables(spark, tables_dir))


def approx_daily_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per date, city and channel."""
    return approx.approx_daily_unique_customers(_tables(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per city."""
    return approx.approx_order_value_quantiles(_tables(spark, tables_dir))


def approx_top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling products by units."""
    return approx.approx_top_skus(_tables(spark, tables_dir))


# Exports and the whole job.


def daily_summary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the per-day summary CSV files."""
    return exports.daily_summary_files(_tables(spark, tables_dir))


def summary_export_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the consolidated summary CSV file."""
    return exports.summary_export_all(_tables(spark, tables_dir))


def rejects_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the rejects CSV file."""
    return exports.rejects_export(_tables(spark, tables_dir))


def run_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job on the tables, writing every output into a new folder under the
    session's checkpoint folder; returns the stage counts."""
    outputs = job.JobOutputs(work_dir(spark, "sales_job"))
    return job.run_sales_job(_tables(spark, tables_dir), outputs).stages


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary files in every encoding that receivers ask for into a new folder under the
    session's checkpoint folder; returns what to check each delivery against."""
    return exports.export_manifest(_tables(spark, tables_dir), work_dir(spark, "summary_files"))


# The JSON-lines order feed.


def order_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines parsed into order records."""
    return feed.order_feed_ingest(_tables(spark, tables_dir))


def order_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that do not parse under the declared order schema."""
    return feed.order_feed_quarantine(_tables(spark, tables_dir))


# Products, repeated listings and what-if runs.


def summary_by_sku_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units and revenue per product and city."""
    return products.summary_by_sku_city(_tables(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together, and how much more often than by chance."""
    return products.product_pairs(_tables(spark, tables_dir))


def orders_clean_customer_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """orders_clean with each customer taken from their first listing only."""
    return sales.orders_clean_first_listing(_tables(spark, tables_dir))


def business_rule_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period's sales under every setting of the business rules."""
    return scenarios.business_rule_scenarios(_tables(spark, tables_dir))


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the revenue of all valid lines becomes the summary's net revenue, in eight steps."""
    return bridge.revenue_bridge(_tables(spark, tables_dir))


# Incremental runs.

DAY_RANGE = ("2025-03-10", "2025-03-16")


def orders_clean_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """orders_clean built by merging the order files one day at a time into a new target
    under the session's checkpoint folder."""
    return incremental.merge_orders_by_day(_tables(spark, tables_dir), work_dir(spark, "orders_clean_merge"))


def daily_sales_day_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary over the records of file days 2025-03-10 to 2025-03-16 only."""
    return incremental.daily_sales_day_range(_tables(spark, tables_dir), *DAY_RANGE)


def summary_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's run changed the daily sales published before."""
    return revisions.update_revisions(_tables(spark, tables_dir), work_dir(spark, "summary_revisions"))


def nightly_sales_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales after taking in the order, feed and customer list files night by night, with each
    customer's city and activity as of the order date."""
    return nightly.nightly_sales_update(_tables(spark, tables_dir), work_dir(spark, "nightly_sales"))


# Customers over time.


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of every customer's city and activity, with the days on which each was valid."""
    return history.customer_history(_tables(spark, tables_dir), work_dir(spark, "customer_history"))


def orders_asof_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """orders_clean with the city and activity that the customer had on the order date."""
    tables = _tables(spark, tables_dir)
    versions = history.versions(history.last_listings(tables.customer_listings))
    return history.orders_asof_customer(tables.orders, versions)


def rolling_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact unique buyers per city over the last 7 and 28 days and the month so far."""
    return rolling.rolling_unique_customers(_tables(spark, tables_dir), work_dir(spark, "customer_sets"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first ordered in a week, how many come back in each later week."""
    return retention.customer_retention(_tables(spark, tables_dir))


# The switch from the older script.


def legacy_summary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the daily summary in which the older script's rules give other figures."""
    return legacy.legacy_summary_check(_tables(spark, tables_dir))


def legacy_orders_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows that the job and the older script don't have in common, repeats counted."""
    return legacy.legacy_orders_check(_tables(spark, tables_dir))


# Models.


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers clustered by recency, frequency and spend."""
    return models.customer_segments(_tables(spark, tables_dir))


def refund_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a refund for every paid order, from a model trained on most of them."""
    return models.refund_propensity_model(_tables(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next seven days of net revenue per city and channel."""
    return models.daily_revenue_forecast(_tables(spark, tables_dir))
