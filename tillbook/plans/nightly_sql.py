"""Daily sales over order and feed records with dated customers, stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.feed_sql import ORDER_FEED_INGEST_SQL
from tillbook.plans.history_sql import ORDERS_ASOF_CUSTOMER_SQL
from tillbook.plans.sales_sql import REFUND_TOTALS_CTE

_ALL_RECORDS = (
    "all_records AS (SELECT order_id, customer_id, channel, created_at, payment_status, items, source_file, record_pos "
    "FROM order_records UNION ALL (" + ORDER_FEED_INGEST_SQL + "))"
)
_ORDERS = ORDERS_ASOF_CUSTOMER_SQL.replace("FROM order_records", "FROM all_records").replace(
    "SELECT order_id, customer_id, city, channel, order_date, items_sold,",
    "SELECT order_id, customer_id, city, channel, order_date, items_sold, gross_exact,",
)
NIGHTLY_SALES_SQL = (
    "WITH "
    + _ALL_RECORDS
    + ",\norders AS ("
    + _ORDERS
    + "),"
    + REFUND_TOTALS_CTE
    + """
SELECT order_date AS date, city, channel, count(DISTINCT o.order_id) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers, CAST(sum(items_sold) AS BIGINT) AS items_sold,
       CAST(round_even(sum(gross_exact), 2) AS DOUBLE) AS gross_revenue_eur,
       CAST(round_even(sum(coalesce(refunds_exact, 0)), 2) AS DOUBLE) AS refunds_eur,
       CAST(round_even(sum(gross_exact), 2) + round_even(sum(coalesce(refunds_exact, 0)), 2) AS DOUBLE) AS net_revenue_eur
FROM orders o LEFT JOIN refund_sums r ON o.order_id = r.order_id
GROUP BY ALL ORDER BY date NULLS LAST, city NULLS LAST, channel NULLS LAST
"""
)
