"""Every report with a plain-SQL statement matches it, on the smallest tables and on
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from tests.oracle import assert_same_rows
from tillbook import reports
from tillbook.plans import (
    analytics_sql,
    bridge_sql,
    exports_sql,
    feed_sql,
    history_sql,
    legacy_sql,
    products_sql,
    quality_sql,
    records_sql,
    retention_sql,
    rolling_sql,
    summaries_sql,
)

CASES = {
    "first_order_records": records_sql.FIRST_ORDER_RECORDS_SQL,
    "order_dates_parsed": records_sql.ORDER_DATES_PARSED_SQL,
    "order_dates_lenient": records_sql.ORDER_DATES_LENIENT_SQL,
    "order_item_lines": records_sql.ORDER_ITEM_LINES_SQL,
    "empty_item_orders": records_sql.EMPTY_ITEM_ORDERS_SQL,
    "customers_normalized": records_sql.CUSTOMERS_NORMALIZED_SQL,
    "refunds_coerced": records_sql.REFUNDS_COERCED_SQL,
    "refund_totals": records_sql.REFUND_TOTALS_SQL,
    "top_summary_rows": summaries_sql.TOP_SUMMARY_ROWS_SQL,
    "net_negative_groups": summaries_sql.NET_NEGATIVE_GROUPS_SQL,
    "summary_grain_diff": summaries_sql.SUMMARY_GRAIN_DIFF_SQL,
    "city_daily_rank": summaries_sql.CITY_DAILY_RANK_SQL,
    "running_net_by_city": summaries_sql.RUNNING_NET_BY_CITY_SQL,
    "seven_day_net_average": summaries_sql.SEVEN_DAY_NET_AVERAGE_SQL,
    "city_channel_month_totals": summaries_sql.CITY_CHANNEL_MONTH_TOTALS_SQL,
    "table_shape": quality_sql.TABLE_SHAPE_SQL,
    "column_null_profile": quality_sql.COLUMN_NULL_PROFILE_SQL,
    "duplicate_order_records": quality_sql.DUPLICATE_ORDER_RECORDS_SQL,
    "duplicate_customers": quality_sql.DUPLICATE_CUSTOMERS_SQL,
    "orphan_refunds": quality_sql.ORPHAN_REFUNDS_SQL,
    "refund_amount_issues": quality_sql.REFUND_AMOUNT_ISSUES_SQL,
    "unknown_customer_orders": quality_sql.UNKNOWN_CUSTOMER_ORDERS_SQL,
    "line_reconciliation": quality_sql.LINE_RECONCILIATION_SQL,
    "late_arrivals": quality_sql.LATE_ARRIVALS_SQL,
    "invalid_created_at": quality_sql.INVALID_CREATED_AT_SQL,
    "status_profile": quality_sql.STATUS_PROFILE_SQL,
    "sku_daily_sales": analytics_sql.SKU_DAILY_SALES_SQL,
    "top_skus_by_revenue": analytics_sql.TOP_SKUS_BY_REVENUE_SQL,
    "customer_revenue": analytics_sql.CUSTOMER_REVENUE_SQL,
    "refund_rate_by_city": analytics_sql.REFUND_RATE_BY_CITY_SQL,
    "basket_stats_by_channel": analytics_sql.BASKET_STATS_BY_CHANNEL_SQL,
    "new_vs_returning_customers": analytics_sql.NEW_VS_RETURNING_CUSTOMERS_SQL,
    "refund_lag": analytics_sql.REFUND_LAG_SQL,
    "hourly_order_profile": analytics_sql.HOURLY_ORDER_PROFILE_SQL,
    "top_customers_by_orders": analytics_sql.TOP_CUSTOMERS_BY_ORDERS_SQL,
    "daily_summary_files": exports_sql.DAILY_SUMMARY_FILES_SQL,
    "summary_export_all": exports_sql.SUMMARY_EXPORT_ALL_SQL,
    "run_sales_job": exports_sql.RUN_SALES_JOB_SQL,
    "summary_by_sku_city": products_sql.SUMMARY_BY_SKU_CITY_SQL,
    "product_pairs": products_sql.PRODUCT_PAIRS_SQL,
    "orders_clean_customer_dedup": products_sql.ORDERS_CLEAN_FIRST_LISTING_SQL,
    "rolling_unique_customers": rolling_sql.ROLLING_UNIQUE_CUSTOMERS_SQL,
    "orders_asof_customer": history_sql.ORDERS_ASOF_CUSTOMER_SQL,
    "legacy_summary_check": legacy_sql.LEGACY_SUMMARY_CHECK_SQL,
    "legacy_orders_check": legacy_sql.LEGACY_ORDERS_CHECK_SQL,
    "revenue_bridge": bridge_sql.REVENUE_BRIDGE_SQL,
    "customer_retention": retention_sql.CUSTOMER_RETENTION_SQL,
    "order_feed_ingest": feed_sql.ORDER_FEED_INGEST_SQL,
    "order_feed_quarantine": feed_sql.ORDER_FEED_QUARANTINE_SQL,
}
ORDERED = {"top_summary_rows", "top_skus_by_revenue", "top_customers_by_orders", "city_channel_month_totals"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, CASES[name], ordered=name in ORDERED)
