"""Product reports and the orders of first listings in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import CUSTOMERS_CTE, LINE_ORDERS_CTE, ORDER_ORDERS_CTE, exact_gross, is_active, order_date

SUMMARY_BY_SKU_CITY_SQL = (
    "WITH "
    + ORDER_ORDERS_CTE
    + ","
    + CUSTOMERS_CTE
    + "\nSELECT "
    + order_date("created_at")
    + """ AS date, city, sku, count(DISTINCT order_id) AS orders_count,
       CAST(sum(qty) AS BIGINT) AS units, CAST(round_even(sum("""
    + exact_gross("qty", "price")
    + """), 2) AS DOUBLE) AS gross_revenue_eur
FROM first_valid v JOIN customers c ON v.customer_id = c.customer_id AND c.is_active
GROUP BY ALL
"""
)

PRODUCT_PAIRS_SQL = (
    "WITH "
    + ORDER_ORDERS_CTE
    + """,
contents AS (
    SELECT DISTINCT order_id, sku FROM first_valid WHERE order_id IS NOT NULL AND sku IS NOT NULL
),
singles AS (SELECT sku, count(*) AS n FROM contents GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both, any_value(x.n) AS orders_a,
       any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents)
           / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN singles x ON x.sku = a.sku
JOIN singles y ON y.sku = b.sku
GROUP BY a.sku, b.sku
"""
)

ORDERS_CLEAN_FIRST_LISTING_SQL = (
    "WITH "
    + LINE_ORDERS_CTE
    + """,
listings AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, record_pos) AS rn
    FROM customer_listings
)
SELECT order_id, o.customer_id, city, channel, """
    + order_date("created_at")
    + """ AS order_date, items_sold, gross_revenue_eur
FROM line_orders o JOIN listings l ON o.customer_id = l.customer_id
WHERE rn = 1 AND """
    + is_active("is_active")
    + "\n"
)
