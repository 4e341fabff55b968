"""The comparisons with the older script stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import DAILY_CITY_SALES_SQL, REFUND_TOTALS_CTE, is_active, order_date, orders_clean_cte

LEGACY_ORDERS_CTE = (
    """
old_lines AS (
    SELECT order_id, customer_id, channel, created_at, source_file, record_pos, pos,
           items[pos + 1].qty AS qty,
           CASE WHEN isnan(items[pos + 1].unit_price) THEN NULL ELSE items[pos + 1].unit_price END AS price
    FROM (SELECT *, unnest(generate_series(0, greatest(len(coalesce(items, [])) - 1, 0))) AS pos
          FROM order_records WHERE payment_status = 'paid')
),
old_winners AS (
    SELECT * FROM old_lines WHERE price IS NULL OR price >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at NULLS LAST, source_file, record_pos, pos) = 1
),
old_customers AS (
    SELECT customer_id, city FROM customer_records WHERE is_active IS NULL OR is_active = '' OR """
    + is_active("is_active")
    + """
),
old_rows AS (
    SELECT o.order_id, o.customer_id, c.city, o.channel, """
    + order_date("o.created_at")
    + """ AS order_date, coalesce(qty, 0) AS items_sold,
           coalesce(CAST(qty AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,8)), 0) AS gross_exact
    FROM old_winners o JOIN old_customers c ON o.customer_id = c.customer_id
    WHERE o.order_id IS NOT NULL AND o.channel IS NOT NULL AND o.created_at IS NOT NULL
)"""
)

LEGACY_ORDERS_CHECK_SQL = (
    "WITH "
    + orders_clean_cte("line")
    + ","
    + LEGACY_ORDERS_CTE
    + """,
both_sides AS (
    SELECT order_id, customer_id, city, channel, order_date, items_sold,
           CAST(round_even(gross_exact, 2) AS DOUBLE) AS gross_revenue_eur, 1 AS old, 0 AS new FROM old_rows
    UNION ALL
    SELECT order_id, customer_id, city, channel, order_date, items_sold,
           CAST(round_even(gross_exact, 2) AS DOUBLE), 0, 1 FROM orders_clean
)
SELECT order_id, customer_id, city, channel, order_date, items_sold, gross_revenue_eur,
       CAST(sum(old) AS BIGINT) AS old_copies, CAST(sum(new) AS BIGINT) AS new_copies
FROM both_sides GROUP BY ALL HAVING sum(old) != sum(new)
"""
)

LEGACY_SUMMARY_CHECK_SQL = (
    "WITH "
    + LEGACY_ORDERS_CTE
    + ","
    + REFUND_TOTALS_CTE
    + """,
old AS (
    SELECT order_date AS date, city, channel, count(DISTINCT o.order_id) AS orders_count,
           count(DISTINCT customer_id) AS unique_customers, CAST(sum(items_sold) AS BIGINT) AS items_sold,
           round_even(sum(gross_exact), 2) AS gross, round_even(sum(coalesce(r.refunds_exact, 0)), 2) AS refunds
    FROM old_rows o LEFT JOIN refund_sums r ON o.order_id = r.order_id
    WHERE order_date IS NOT NULL AND city IS NOT NULL GROUP BY ALL
),
new AS ("""
    + DAILY_CITY_SALES_SQL
    + """),
compared AS (
    SELECT coalesce(n.date, o.date) AS date, coalesce(n.city, o.city) AS city, coalesce(n.channel, o.channel) AS channel,
           o.orders_count IS NOT NULL AS in_old, n.orders_count IS NOT NULL AS in_new,
           coalesce(n.orders_count, 0) - coalesce(o.orders_count, 0) AS orders_count_diff,
           coalesce(n.unique_customers, 0) - coalesce(o.unique_customers, 0) AS unique_customers_diff,
           coalesce(n.items_sold, 0) - coalesce(o.items_sold, 0) AS items_sold_diff,
           round(coalesce(n.gross_revenue_eur, 0) - coalesce(CAST(o.gross AS DOUBLE), 0), 2) AS gross_revenue_eur_diff,
           round(coalesce(n.refunds_eur, 0) - coalesce(CAST(o.refunds AS DOUBLE), 0), 2) AS refunds_eur_diff,
           round(coalesce(n.net_revenue_eur, 0) - coalesce(CAST(o.gross + o.refunds AS DOUBLE), 0), 2) AS net_revenue_eur_diff
    FROM new n FULL JOIN old o ON n.date IS NOT DISTINCT FROM o.date AND n.city IS NOT DISTINCT FROM o.city
                              AND n.channel IS NOT DISTINCT FROM o.channel
)
SELECT * FROM compared
WHERE NOT (in_old AND in_new) OR orders_count_diff != 0 OR unique_customers_diff != 0 OR items_sold_diff != 0
   OR abs(gross_revenue_eur_diff) > 0.011 OR abs(refunds_eur_diff) > 0.011 OR abs(net_revenue_eur_diff) > 0.011
"""
)
