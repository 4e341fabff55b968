"""Record-level views stated in plain SQL (DuckDB dialect) over the input tables."""

from tillbook.plans.sales_sql import amount, is_active, order_date

STRIP_S = "regexp_replace(created_at, '^\\s+|\\s+$', '', 'g')"
LENIENT_SHAPE = "'(\\d{4})(?:-(\\d{1,2})(?:-(\\d{1,2})(?:[ T].*)?)?)?'"
LENIENT_DATE = (
    "CASE WHEN regexp_full_match(s, " + LENIENT_SHAPE + ") THEN CAST(try_strptime("
    "regexp_extract(s, " + LENIENT_SHAPE + ", 1) || '-' || "
    "coalesce(nullif(regexp_extract(s, " + LENIENT_SHAPE + ", 2), ''), '1') || '-' || "
    "coalesce(nullif(regexp_extract(s, " + LENIENT_SHAPE + ", 3), ''), '1'), '%Y-%m-%d') AS DATE) END"
)

DISTINCT_RECORDS_CTE = """
records AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn FROM order_records)
    WHERE rn = 1
)"""

FIRST_ORDER_RECORDS_SQL = """
SELECT order_id, customer_id, channel, created_at, payment_status, source_file, record_pos,
       CAST(len(items) AS INTEGER) AS n_items, records
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
               ORDER BY created_at ASC NULLS LAST, source_file, record_pos) AS rn,
           count(*) OVER (PARTITION BY order_id) AS records
    FROM order_records)
WHERE rn = 1
"""

ORDER_DATES_PARSED_SQL = (
    "WITH "
    + DISTINCT_RECORDS_CTE
    + """
SELECT source_file, record_pos, order_id, created_at, """
    + order_date("created_at")
    + """ AS order_date,
       created_at IS NOT NULL AND ("""
    + order_date("created_at")
    + """) IS NULL AS parse_failed
FROM records
"""
)

ORDER_DATES_LENIENT_SQL = (
    "WITH "
    + DISTINCT_RECORDS_CTE
    + """
SELECT source_file, record_pos, created_at, """
    + LENIENT_DATE
    + """ AS order_date
FROM (SELECT *, """
    + STRIP_S
    + """ AS s FROM records)
"""
)

ORDER_ITEM_LINES_SQL = (
    "WITH "
    + DISTINCT_RECORDS_CTE
    + """
SELECT order_id, customer_id, channel, created_at, payment_status, source_file, record_pos,
       CAST(item_pos AS INTEGER) AS item_pos, items[item_pos + 1].qty AS item_qty,
       items[item_pos + 1].sku AS item_sku, items[item_pos + 1].unit_price AS item_unit_price
FROM (SELECT *, unnest(generate_series(0, len(items) - 1)) AS item_pos FROM records)
"""
)

EMPTY_ITEM_ORDERS_SQL = (
    "WITH "
    + DISTINCT_RECORDS_CTE
    + """
SELECT order_id, source_file, record_pos,
       CASE WHEN items IS NULL THEN 'null' ELSE 'empty' END AS items_state
FROM records
WHERE payment_status = 'paid' AND (items IS NULL OR len(items) = 0)
"""
)

CUSTOMERS_NORMALIZED_SQL = (
    "SELECT customer_id, city, " + is_active("is_active") + " AS is_active FROM customer_records"
)

REFUNDS_COERCED_SQL = (
    "SELECT order_id, created_at, CAST("
    + amount("amount")
    + " AS DOUBLE) AS amount_eur, ("
    + amount("amount")
    + ") IS NOT NULL AS amount_ok FROM refund_records"
)

REFUND_TOTALS_SQL = (
    "SELECT order_id, count(*) AS refund_rows, CAST(round_even(sum(coalesce("
    + amount("amount")
    + ", 0)), 4) AS DOUBLE) AS refunds_eur FROM refund_records GROUP BY order_id"
)
