"""Sales analytics stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import (
    CUSTOMERS_CTE,
    ORDER_ORDERS_CTE,
    amount,
    exact_gross,
    order_date,
    orders_clean_cte,
)

COUNTED_LINES_CTE = (
    ORDER_ORDERS_CTE
    + """,
counted AS (
    SELECT order_id, """
    + order_date("created_at")
    + """ AS order_date, sku, qty, price,
           """
    + exact_gross("qty", "price")
    + """ AS gross_exact
    FROM first_valid WHERE order_id IS NOT NULL
)"""
)

ACTIVE_ORDERS_CTE = (
    ORDER_ORDERS_CTE
    + ","
    + CUSTOMERS_CTE
    + """,
active_orders AS (
    SELECT *, """
    + order_date("created_at")
    + """ AS order_date FROM order_orders o
    WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id AND c.is_active)
)"""
)

SKU_DAILY_SALES_SQL = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT order_date, sku, CAST(sum(qty) AS BIGINT) AS units,
       CAST(round_even(sum(gross_exact), 2) AS DOUBLE) AS gross_eur,
       count(DISTINCT order_id) AS orders
FROM counted GROUP BY order_date, sku
"""
)

TOP_SKUS_BY_REVENUE_SQL = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
per_sku AS (
    SELECT sku, CAST(round_even(sum(gross_exact), 2) AS DOUBLE) AS gross_eur,
           CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
    FROM counted WHERE sku IS NOT NULL GROUP BY sku
)
SELECT CAST(row_number() OVER (ORDER BY gross_eur DESC, sku) AS INTEGER) AS rank, *
FROM per_sku ORDER BY gross_eur DESC, sku LIMIT 20
"""
)

CUSTOMER_REVENUE_SQL = (
    "WITH "
    + ACTIVE_ORDERS_CTE
    + """
SELECT customer_id, count(order_id) AS orders, CAST(sum(items_sold) AS BIGINT) AS items,
       CAST(round_even(sum(gross_exact), 2) AS DOUBLE) AS gross_eur,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM active_orders GROUP BY customer_id
"""
)

BASKET_STATS_BY_CHANNEL_SQL = (
    "WITH "
    + ACTIVE_ORDERS_CTE
    + """
SELECT channel, count(DISTINCT order_id) AS orders, avg(items_sold) AS avg_items,
       avg(gross_revenue_eur) AS avg_gross_eur, max(items_sold) AS max_items
FROM active_orders GROUP BY channel
"""
)

NEW_VS_RETURNING_CUSTOMERS_SQL = (
    "WITH "
    + ACTIVE_ORDERS_CTE
    + """,
days AS (
    SELECT DISTINCT customer_id, order_date FROM active_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(order_date) AS first_date FROM days GROUP BY customer_id)
SELECT order_date, count(*) AS customers,
       count(*) FILTER (WHERE order_date = first_date) AS new_customers,
       count(*) - count(*) FILTER (WHERE order_date = first_date) AS returning_customers
FROM days JOIN firsts USING (customer_id) GROUP BY order_date
"""
)

REFUND_LAG_SQL = (
    "WITH "
    + ACTIVE_ORDERS_CTE
    + """,
lags AS (
    SELECT CAST(("""
    + order_date("r.created_at")
    + """) - o.order_date AS INTEGER) AS lag_days,
           coalesce("""
    + amount("r.amount")
    + """, 0) AS amt
    FROM refund_records r JOIN active_orders o ON r.order_id = o.order_id
    WHERE o.order_date IS NOT NULL AND ("""
    + order_date("r.created_at")
    + """) IS NOT NULL
)
SELECT lag_days, count(*) AS refunds, CAST(round_even(sum(amt), 2) AS DOUBLE) AS amount_eur
FROM lags GROUP BY lag_days
"""
)

_HOUR = (
    "CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}') "
    "THEN CAST(hour(try_strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS INTEGER) END"
)

HOURLY_ORDER_PROFILE_SQL = (
    """
WITH first_paid AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                   ORDER BY created_at ASC NULLS LAST, source_file, record_pos) AS rn
        FROM order_records WHERE payment_status = 'paid' AND order_id IS NOT NULL)
    WHERE rn = 1
)
SELECT channel, hour, count(*) AS orders
FROM (SELECT channel, """
    + _HOUR
    + """ AS hour FROM first_paid)
WHERE hour IS NOT NULL GROUP BY channel, hour
"""
)

TOP_CUSTOMERS_BY_ORDERS_SQL = """
WITH per_customer AS (
    SELECT customer_id,
           count(DISTINCT CASE WHEN payment_status = 'paid' THEN order_id END) AS orders,
           count(*) AS records
    FROM order_records WHERE customer_id IS NOT NULL GROUP BY customer_id
),
total AS (SELECT count(DISTINCT order_id) AS n FROM order_records WHERE payment_status = 'paid')
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank,
       customer_id, orders, records, orders / (SELECT n FROM total) AS share
FROM per_customer ORDER BY orders DESC, customer_id LIMIT 10
"""

REFUND_RATE_BY_CITY_SQL = (
    "WITH "
    + orders_clean_cte("line")
    + """,
per_order AS (
    SELECT order_id, sum(coalesce("""
    + amount("amount")
    + """, 0)) AS refunds, count(*) AS n
    FROM refund_records GROUP BY order_id
),
city_orders AS (SELECT DISTINCT city, order_id FROM orders_clean)
SELECT city, count(c.order_id) AS orders, count(p.order_id) AS refunded_orders,
       count(p.order_id) / count(c.order_id) AS refund_rate,
       CAST(round_even(coalesce(sum(p.refunds), 0), 2) AS DOUBLE) AS refunds_eur
FROM city_orders c LEFT JOIN per_order p ON c.order_id = p.order_id
GROUP BY city
"""
)
