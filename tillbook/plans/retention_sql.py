"""Customer retention stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import CUSTOMERS_CTE, ORDER_ORDERS_CTE, order_date

CUSTOMER_RETENTION_SQL = (
    "WITH "
    + ORDER_ORDERS_CTE
    + ","
    + CUSTOMERS_CTE
    + """,
dated AS (
    SELECT customer_id, gross_exact, CAST(date_trunc('week', """
    + order_date("created_at")
    + """) AS DATE) AS week
    FROM order_orders WHERE customer_id IN (SELECT customer_id FROM customers WHERE is_active)
),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, cohort_customers,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / cohort_customers AS retention,
       count(*) AS orders, CAST(round_even(coalesce(sum(gross_exact), 0), 2) AS DOUBLE) AS gross_revenue_eur
FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
WHERE week IS NOT NULL
GROUP BY cohort_week, weeks_after, cohort_customers
"""
)
