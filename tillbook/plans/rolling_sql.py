"""Unique customers over rolling periods stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import orders_clean_cte


def _customers(since: str) -> str:
    return f"count(DISTINCT o.customer_id) FILTER (WHERE o.order_date >= {since})"


ROLLING_UNIQUE_CUSTOMERS_SQL = (
    "WITH "
    + orders_clean_cte("line")
    + f""",
present AS (SELECT DISTINCT order_date AS date, city FROM orders_clean WHERE order_date IS NOT NULL)
SELECT p.date, p.city,
       {_customers("p.date")} AS customers_1d,
       {_customers("p.date - 6")} AS customers_7d,
       {_customers("p.date - 27")} AS customers_28d,
       {_customers("date_trunc('month', p.date)")} AS customers_month
FROM present p JOIN orders_clean o
  ON o.city IS NOT DISTINCT FROM p.city AND o.order_date BETWEEN p.date - 31 AND p.date
GROUP BY p.date, p.city
"""
)
