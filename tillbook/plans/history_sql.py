"""Customer history and the orders joined to it, stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import LINE_ORDERS_CTE, is_active, order_date

FILE_DAY = "TRY_CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE)"

HISTORY_CTE = (
    """
listed AS (
    SELECT customer_id, city, """
    + is_active("is_active")
    + " AS is_active, "
    + FILE_DAY
    + """ AS day FROM customer_listings
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY source_file DESC, record_pos DESC) = 1
),
changed AS (
    SELECT * FROM listed
    WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w OR is_active != lag(is_active) OVER w
),
history AS (
    SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, city, is_active, day AS valid_from,
           CAST(lead(day) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to
    FROM changed WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
)"""
)

CUSTOMER_HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM history\n"

ORDERS_ASOF_CUSTOMER_SQL = (
    "WITH "
    + LINE_ORDERS_CTE
    + ","
    + HISTORY_CTE
    + """,
dated AS (SELECT *, """
    + order_date("created_at")
    + """ AS order_date FROM line_orders),
matched AS (
    SELECT o.*, h.city, h.is_active, h.version
    FROM dated o JOIN history h ON o.customer_id = h.customer_id
    QUALIFY row_number() OVER (
        PARTITION BY o.order_id
        ORDER BY (h.valid_from IS NULL OR o.order_date IS NULL OR h.valid_from <= o.order_date) DESC,
                 CASE WHEN h.valid_from IS NULL OR o.order_date IS NULL OR h.valid_from <= o.order_date
                      THEN -h.version ELSE h.version END) = 1
)
SELECT order_id, customer_id, city, channel, order_date, items_sold, gross_revenue_eur, version AS customer_version
FROM matched WHERE is_active
"""
)
