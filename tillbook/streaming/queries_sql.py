"""First arrival per order id stated in plain SQL (DuckDB dialect); the other streams end
equal to their batch reports and share their statements."""

STREAM_ORDER_DEDUP_SQL = """
SELECT order_id, customer_id, channel, created_at, payment_status, source_file, record_pos
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        CAST(try_strptime(nullif(regexp_extract(source_file, 'orders_(\\d{4}-\\d{2}-\\d{2})', 1), ''), '%Y-%m-%d') AS DATE)
            ASC NULLS LAST, source_file, record_pos) AS rn
    FROM order_records WHERE order_id IS NOT NULL)
WHERE rn = 1
"""
