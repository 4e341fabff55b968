"""The sales job's datasets stated in plain SQL (DuckDB dialect) over the input
tables registered as views under their names.

These are the naive formulations (explode, window dedup, join, count distinct)
that the Spark plans in ``sales`` optimise; tests compare the two.
Fragments are common table expressions shared by the statements.
"""

# Expression fragments, applied to a column named in the placeholder.
STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
ORDER_DATE = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) "
    "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)
AMOUNT = (
    "CASE WHEN regexp_full_match(" + STRIP + ", '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
    "THEN TRY_CAST(" + STRIP + " AS DECIMAL(38,8)) END"
)
IS_ACTIVE = (
    "coalesce(lower(" + STRIP + ") IN ('1', 'true', 'yes', 'y', 't'), false)"
)
EXACT_GROSS = "(CAST({q} AS DECIMAL(18,0)) * CAST({p} AS DECIMAL(18,8)))"


def order_date(c: str) -> str:
    return ORDER_DATE.format(c=c)


def amount(c: str) -> str:
    return AMOUNT.format(c=c)


def is_active(c: str) -> str:
    return IS_ACTIVE.format(c=c)


def exact_gross(q: str, p: str) -> str:
    return EXACT_GROSS.format(q=q, p=p)


# Every item line of every paid record, with its position and NaN prices as null.
PAID_LINES_CTE = """
paid_lines AS (
    SELECT channel, created_at, customer_id, order_id, payment_status, source_file, record_pos,
           item_pos, items[item_pos + 1].qty AS item_qty, items[item_pos + 1].sku AS item_sku,
           CASE WHEN isnan(items[item_pos + 1].unit_price) THEN NULL
                ELSE items[item_pos + 1].unit_price END AS item_unit_price
    FROM (SELECT *, unnest(generate_series(0, len(items) - 1)) AS item_pos
          FROM order_records WHERE payment_status = 'paid')
)"""

VALID_LINES_CTE = (
    PAID_LINES_CTE
    + """,
valid_lines AS (
    SELECT * FROM paid_lines WHERE item_unit_price IS NOT NULL AND item_unit_price >= 0
)"""
)

CUSTOMERS_CTE = (
    """
customers AS (
    SELECT customer_id, city, """
    + is_active("is_active")
    + """ AS is_active FROM customer_records
)"""
)

REFUND_TOTALS_CTE = (
    """
refund_sums AS (
    SELECT order_id, sum(coalesce("""
    + amount("amount")
    + """, 0)) AS refunds_exact
    FROM refund_records GROUP BY order_id
)"""
)

# Line grain: the first valid line per order id.
LINE_ORDERS_CTE = (
    VALID_LINES_CTE
    + """,
line_orders AS (
    SELECT order_id, customer_id, channel, created_at,
           item_qty AS items_sold, item_qty * item_unit_price AS gross_revenue_eur,
           """
    + exact_gross("item_qty", "item_unit_price")
    + """ AS gross_exact
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id
              ORDER BY created_at ASC NULLS LAST, source_file, record_pos, item_pos) AS rn
          FROM valid_lines)
    WHERE rn = 1
)"""
)

# Order grain: all valid lines of the first paid record per order id.
ORDER_ORDERS_CTE = (
    """
first_paid AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                   ORDER BY created_at ASC NULLS LAST, source_file, record_pos) AS rn
        FROM order_records WHERE payment_status = 'paid')
    WHERE rn = 1
),
first_lines AS (
    SELECT order_id, customer_id, channel, created_at, source_file, record_pos,
           item_pos, items[item_pos + 1].qty AS qty, items[item_pos + 1].sku AS sku,
           CASE WHEN isnan(items[item_pos + 1].unit_price) THEN NULL
                ELSE items[item_pos + 1].unit_price END AS price
    FROM (SELECT *, unnest(generate_series(0, len(items) - 1)) AS item_pos FROM first_paid)
),
first_valid AS (SELECT * FROM first_lines WHERE price IS NOT NULL AND price >= 0),
order_orders AS (
    SELECT order_id, customer_id, channel, created_at,
           CAST(sum(qty) AS BIGINT) AS items_sold, sum(qty * price) AS gross_revenue_eur,
           sum("""
    + exact_gross("qty", "price")
    + """) AS gross_exact
    FROM first_valid GROUP BY order_id, customer_id, channel, created_at
)"""
)


def orders_clean_cte(grain: str) -> str:
    source = "line_orders" if grain == "line" else "order_orders"
    head = LINE_ORDERS_CTE if grain == "line" else ORDER_ORDERS_CTE
    return (
        head
        + ","
        + CUSTOMERS_CTE
        + """,
orders_clean AS (
    SELECT o.order_id, o.customer_id, c.city, o.channel, """
        + order_date("o.created_at")
        + """ AS order_date,
           o.items_sold, o.gross_revenue_eur, o.gross_exact
    FROM """
        + source
        + """ o JOIN customers c ON o.customer_id = c.customer_id AND c.is_active
)"""
    )


def daily_city_sales_sql(grain: str) -> str:
    return (
        "WITH "
        + orders_clean_cte(grain)
        + ","
        + REFUND_TOTALS_CTE
        + """
SELECT order_date AS date, city, channel,
       count(DISTINCT o.order_id) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(items_sold) AS BIGINT) AS items_sold,
       CAST(round_even(sum(gross_exact), 2) AS DOUBLE) AS gross_revenue_eur,
       CAST(round_even(sum(coalesce(r.refunds_exact, 0)), 2) AS DOUBLE) AS refunds_eur,
       CAST(round_even(sum(gross_exact), 2) + round_even(sum(coalesce(r.refunds_exact, 0)), 2)
            AS DOUBLE) AS net_revenue_eur
FROM orders_clean o LEFT JOIN refund_sums r ON o.order_id = r.order_id
GROUP BY order_date, city, channel
ORDER BY date ASC NULLS LAST, city ASC NULLS LAST, channel ASC NULLS LAST
"""
    )


PAID_LINE_REVENUE_SQL = (
    "WITH "
    + VALID_LINES_CTE
    + """
SELECT order_id, item_qty, item_unit_price, item_qty * item_unit_price AS line_gross
FROM valid_lines
"""
)

REJECTED_ITEMS_SQL = (
    "WITH "
    + PAID_LINES_CTE
    + """
SELECT channel, created_at, customer_id, order_id, payment_status, item_qty, item_sku, item_unit_price
FROM paid_lines WHERE item_unit_price < 0
"""
)

NULL_PRICE_LINES_SQL = (
    "WITH "
    + PAID_LINES_CTE
    + """
SELECT channel, created_at, customer_id, order_id, payment_status, item_qty, item_sku, item_unit_price
FROM paid_lines WHERE item_unit_price IS NULL
"""
)

ORDERS_CLEAN_SQL = (
    "WITH "
    + orders_clean_cte("line")
    + """
SELECT order_id, customer_id, city, channel, order_date, items_sold, gross_revenue_eur
FROM orders_clean
"""
)

ORDERS_CLEAN_ORDER_GRAIN_SQL = (
    "WITH "
    + orders_clean_cte("order")
    + """
SELECT order_id, customer_id, city, channel, order_date, items_sold, gross_revenue_eur
FROM orders_clean
"""
)

DAILY_CITY_SALES_SQL = daily_city_sales_sql("line")
DAILY_CITY_SALES_ORDER_GRAIN_SQL = daily_city_sales_sql("order")
