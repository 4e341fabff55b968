"""The revenue bridge stated in plain SQL (DuckDB dialect), line by line."""

from tillbook.plans.sales_sql import CUSTOMERS_CTE, REFUND_TOTALS_CTE, VALID_LINES_CTE, exact_gross

REVENUE_BRIDGE_SQL = (
    "WITH "
    + VALID_LINES_CTE
    + ","
    + CUSTOMERS_CTE
    + ","
    + REFUND_TOTALS_CTE
    + """,
lines AS (SELECT *, coalesce("""
    + exact_gross("item_qty", "item_unit_price")
    + """, 0) AS eur FROM valid_lines),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, record_pos, item_pos) AS copy FROM lines
),
placed AS (
    SELECT *, row_number() OVER by_time AS place,
           first_value(source_file) OVER by_time = source_file
               AND first_value(record_pos) OVER by_time = record_pos AS in_kept_record
    FROM numbered WHERE copy = 1
    WINDOW by_time AS (PARTITION BY order_id ORDER BY created_at ASC NULLS LAST, source_file, record_pos, item_pos)
),
listings AS (
    SELECT customer_id, count(*) FILTER (WHERE is_active) AS active FROM customers GROUP BY customer_id
),
kept AS (
    SELECT p.eur, l.active, coalesce(r.refunds_exact, 0) AS refunds
    FROM placed p LEFT JOIN listings l ON p.customer_id = l.customer_id
    LEFT JOIN refund_sums r ON p.order_id = r.order_id
    WHERE place = 1
),
steps AS (
    SELECT 1 AS step, 'valid_lines' AS cause, count(*) AS n, sum(eur) AS eur FROM lines
    UNION ALL SELECT 2, 'replays', -count(*), -sum(eur) FROM numbered WHERE copy > 1
    UNION ALL SELECT 3, 'resends', -count(*), -sum(eur) FROM placed WHERE NOT in_kept_record
    UNION ALL SELECT 4, 'other_lines', -count(*), -sum(eur) FROM placed WHERE in_kept_record AND place > 1
    UNION ALL SELECT 5, 'unknown_customers', -count(*), -sum(eur) FROM kept WHERE active IS NULL
    UNION ALL SELECT 6, 'inactive_customers', -count(*), -sum(eur) FROM kept WHERE active = 0
    UNION ALL SELECT 7, 'repeated_listings', sum(active - 1), sum(eur * (active - 1)) FROM kept WHERE active > 1
    UNION ALL SELECT 8, 'refunds', 0, sum(refunds * active) FROM kept WHERE active > 0
)
SELECT step, cause, CAST(coalesce(n, 0) AS BIGINT) AS lines_change,
       CAST(round_even(coalesce(eur, 0), 2) AS DOUBLE) AS amount_eur,
       CAST(round_even(sum(coalesce(eur, 0)) OVER (ORDER BY step), 2) AS DOUBLE) AS revenue_after_eur
FROM steps
"""
)
