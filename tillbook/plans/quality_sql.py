"""Data-quality reports stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.records_sql import DISTINCT_RECORDS_CTE
from tillbook.plans.sales_sql import amount, is_active, order_date

PRICE = "CASE WHEN isnan(x.unit_price) THEN NULL ELSE x.unit_price END"

DUPLICATE_ORDER_RECORDS_SQL = (
    "WITH "
    + DISTINCT_RECORDS_CTE
    + """
SELECT order_id, count(*) AS records, count(DISTINCT source_file) AS files,
       count(DISTINCT {'c': customer_id, 'ch': channel, 't': created_at, 's': payment_status, 'i': items}) AS versions,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM records WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""
)

DUPLICATE_CUSTOMERS_SQL = (
    """
SELECT customer_id, count(*) AS listings, count(DISTINCT city) AS cities,
       min(f) <> max(f) AS flag_conflict,
       count(DISTINCT {'c': customer_id, 'city': city, 'a': is_active}) = 1 AS same_rows
FROM (SELECT *, """
    + is_active("is_active")
    + """ AS f FROM customer_records)
GROUP BY customer_id HAVING count(*) >= 2
"""
)

ORPHAN_REFUNDS_SQL = """
SELECT order_id, amount, created_at FROM refund_records r
WHERE r.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = r.order_id)
"""

UNKNOWN_CUSTOMER_ORDERS_SQL = """
SELECT customer_id, count(*) AS records,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_records,
       count(DISTINCT order_id) AS orders
FROM order_records o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
"""


def _count_lines(cond: str) -> str:
    return (
        "CASE WHEN payment_status = 'paid' THEN coalesce(len(list_filter(items, lambda x: "
        + cond
        + ")), 0) ELSE 0 END"
    )


LINE_RECONCILIATION_SQL = (
    """
SELECT source_file, count(*) AS records,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_records,
       count(*) FILTER (WHERE payment_status = 'paid' AND (items IS NULL OR len(items) = 0)) AS paid_empty,
       CAST(sum(CASE WHEN payment_status = 'paid' THEN coalesce(len(items), 0) ELSE 0 END) AS BIGINT) AS lines,
       CAST(sum("""
    + _count_lines(f"coalesce(({PRICE}) >= 0, false)")
    + """) AS BIGINT) AS valid_lines,
       CAST(sum("""
    + _count_lines(f"coalesce(({PRICE}) < 0, false)")
    + """) AS BIGINT) AS rejected_lines,
       CAST(sum("""
    + _count_lines(f"({PRICE}) IS NULL")
    + """) AS BIGINT) AS null_price_lines
FROM order_records GROUP BY source_file
"""
)

LATE_ARRIVALS_SQL = (
    "WITH "
    + DISTINCT_RECORDS_CTE
    + """,
dated AS (
    SELECT order_id, source_file, record_pos, """
    + order_date("created_at")
    + """ AS order_date,
           CAST(try_strptime(nullif(regexp_extract(source_file, 'orders_(\\d{4}-\\d{2}-\\d{2})', 1), ''),
                '%Y-%m-%d') AS DATE) AS file_date
    FROM records
)
SELECT *, CAST(file_date - order_date AS INTEGER) AS days_late FROM dated WHERE order_date < file_date
"""
)

INVALID_CREATED_AT_SQL = (
    """
SELECT created_at, count(*) AS records, count(*) FILTER (WHERE payment_status = 'paid') AS paid_records
FROM order_records
WHERE created_at IS NOT NULL AND ("""
    + order_date("created_at")
    + """) IS NULL
GROUP BY created_at
"""
)

STATUS_PROFILE_SQL = """
SELECT payment_status, count(*) AS records, count(DISTINCT order_id) AS orders,
       coalesce(payment_status = 'paid', false) AS counted
FROM order_records GROUP BY payment_status
"""

TABLE_SHAPE_SQL = """
SELECT 'order_records' AS table_name, count(*) AS n_rows, 8 AS n_cols FROM order_records
UNION ALL SELECT 'order_feed', count(*), 3 FROM order_feed
UNION ALL SELECT 'customer_records', count(*), 3 FROM customer_records
UNION ALL SELECT 'refund_records', count(*), 3 FROM refund_records
"""

_COLUMNS = {
    "order_records": [
        ("order_id", True),
        ("customer_id", True),
        ("channel", True),
        ("created_at", True),
        ("payment_status", True),
        ("items", False),
        ("source_file", True),
        ("record_pos", False),
    ],
    "order_feed": [("file_name", True), ("line_no", False), ("line", True)],
    "customer_records": [("customer_id", True), ("city", True), ("is_active", True)],
    "refund_records": [("order_id", True), ("amount", True), ("created_at", True)],
}


def _profile() -> str:
    parts = []
    for table, cols in _COLUMNS.items():
        for col, text in cols:
            blanks = (
                f"count(*) FILTER (WHERE regexp_full_match({col}, '\\s*'))" if text else "0"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS nulls, CAST({blanks} AS BIGINT) AS blanks "
                f"FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile()

REFUND_AMOUNT_ISSUES_SQL = (
    """
SELECT order_id, amount, created_at,
       CASE WHEN a IS NULL THEN 'unreadable' WHEN a = 0 THEN 'zero' ELSE 'positive' END AS issue
FROM (SELECT *, """
    + amount("amount")
    + """ AS a FROM refund_records)
WHERE a IS NULL OR a >= 0
"""
)
