"""The summary exports and the job's stage counts stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import DAILY_CITY_SALES_SQL, orders_clean_cte

HEADER = "date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur"


def _text(c: str) -> str:
    return (
        f"coalesce(CASE WHEN contains({c}, ';') OR contains({c}, '\"') OR contains({c}, chr(10)) "
        f"OR contains({c}, chr(13)) THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END, '')"
    )


def _money(c: str) -> str:
    return f"coalesce(CAST(CAST(round_even(CAST({c} AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS VARCHAR), '')"


LINE = (
    "concat_ws(';', coalesce(strftime(date, '%Y-%m-%d'), ''), "
    + _text("city")
    + ", "
    + _text("channel")
    + ", CAST(orders_count AS VARCHAR), CAST(unique_customers AS VARCHAR), coalesce(CAST(items_sold AS VARCHAR), ''), "
    + ", ".join(_money(c) for c in ("gross_revenue_eur", "refunds_eur", "net_revenue_eur"))
    + ")"
)

SUMMARY_CTE = "summary AS (" + DAILY_CITY_SALES_SQL + ")"

DAILY_SUMMARY_FILES_SQL = (
    "WITH "
    + SUMMARY_CTE
    + """
SELECT 'daily_summary_' || strftime(date, '%Y%m%d') || '.csv' AS file_name, CAST(1 AS INTEGER) AS line_no,
       '"""
    + HEADER
    + """' AS line
FROM (SELECT DISTINCT date FROM summary WHERE date IS NOT NULL)
UNION ALL
SELECT 'daily_summary_' || strftime(date, '%Y%m%d') || '.csv',
       CAST(1 + row_number() OVER (PARTITION BY date ORDER BY city ASC NULLS LAST, channel ASC NULLS LAST) AS INTEGER),
       """
    + LINE
    + """
FROM summary WHERE date IS NOT NULL
"""
)

SUMMARY_EXPORT_ALL_SQL = (
    "WITH "
    + SUMMARY_CTE
    + """
SELECT CAST(1 AS INTEGER) AS line_no, '"""
    + HEADER
    + """' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY date ASC NULLS LAST, city ASC NULLS LAST, channel ASC NULLS LAST) AS INTEGER),
       """
    + LINE
    + """
FROM summary
"""
)

RUN_SALES_JOB_SQL = (
    "WITH "
    + orders_clean_cte("line")
    + ", "
    + SUMMARY_CTE
    + """,
rec AS (SELECT count(*) AS n, count(*) FILTER (WHERE payment_status = 'paid') AS paid FROM order_records),
lin AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE item_unit_price >= 0) AS valid,
           count(*) FILTER (WHERE item_unit_price < 0) AS rejected,
           count(*) FILTER (WHERE item_unit_price IS NULL) AS null_price
    FROM paid_lines
),
listed AS (SELECT customer_id, count(*) AS n FROM customer_records GROUP BY customer_id),
matched AS (SELECT sum(coalesce(l.n, 1)) AS n FROM line_orders o LEFT JOIN listed l ON o.customer_id = l.customer_id)
SELECT * FROM (
    SELECT 'paid_filter' AS stage, (SELECT n FROM rec) AS rows_in, (SELECT paid FROM rec) AS rows_out
    UNION ALL SELECT 'explode', (SELECT paid FROM rec), (SELECT n FROM lin)
    UNION ALL SELECT 'price_split', (SELECT n FROM lin), (SELECT valid FROM lin)
    UNION ALL SELECT 'rejected', (SELECT n FROM lin), (SELECT rejected FROM lin)
    UNION ALL SELECT 'null_price', (SELECT n FROM lin), (SELECT null_price FROM lin)
    UNION ALL SELECT 'dedup', (SELECT valid FROM lin), (SELECT count(*) FROM line_orders)
    UNION ALL SELECT 'active_filter', (SELECT CAST(n AS BIGINT) FROM matched), (SELECT count(*) FROM orders_clean)
    UNION ALL SELECT 'summary', (SELECT count(*) FROM orders_clean), (SELECT count(*) FROM summary)
)
"""
)
