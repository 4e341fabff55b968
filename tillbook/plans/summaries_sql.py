"""Reports on the daily summary stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import DAILY_CITY_SALES_SQL, DAILY_CITY_SALES_ORDER_GRAIN_SQL, daily_city_sales_sql

SUMMARY_CTE = "summary AS (" + DAILY_CITY_SALES_SQL + ")"
ORDER_SUMMARY_CTE = "order_summary AS (" + DAILY_CITY_SALES_ORDER_GRAIN_SQL + ")"
CITY_NETS_CTE = """
city_nets AS (
    SELECT date, city, sum(CAST(net_revenue_eur AS DECIMAL(38,2))) AS net
    FROM summary WHERE date IS NOT NULL GROUP BY date, city
)"""

TOP_SUMMARY_ROWS_SQL = (
    "WITH "
    + SUMMARY_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY net_revenue_eur DESC, date ASC NULLS LAST,
           city ASC NULLS LAST, channel ASC NULLS LAST) AS INTEGER) AS rank, *
FROM summary
ORDER BY net_revenue_eur DESC, date ASC NULLS LAST, city ASC NULLS LAST, channel ASC NULLS LAST
LIMIT 20
"""
)

NET_NEGATIVE_GROUPS_SQL = "WITH " + SUMMARY_CTE + " SELECT * FROM summary WHERE net_revenue_eur < 0"

_COUNTS = ["orders_count", "unique_customers", "items_sold"]
_MONEY = ["gross_revenue_eur", "refunds_eur", "net_revenue_eur"]


def _differs(c: str) -> str:
    if c in _COUNTS:
        return f"l.{c} IS DISTINCT FROM o.{c}"
    return (
        f"CASE WHEN l.{c} IS NULL AND o.{c} IS NULL THEN false "
        f"WHEN l.{c} IS NULL OR o.{c} IS NULL THEN true "
        f"ELSE abs(CAST(l.{c} AS DECIMAL(38,2)) - CAST(o.{c} AS DECIMAL(38,2))) > 0.01 END"
    )


SUMMARY_GRAIN_DIFF_SQL = (
    "WITH "
    + SUMMARY_CTE
    + ", "
    + ORDER_SUMMARY_CTE
    + """,
joined AS (
    SELECT coalesce(l.date, o.date) AS date, coalesce(l.city, o.city) AS city,
           coalesce(l.channel, o.channel) AS channel,
           l.orders_count IS NOT NULL AS in_line, o.orders_count IS NOT NULL AS in_order,
           CASE WHEN l.orders_count IS NOT NULL AND o.orders_count IS NOT NULL THEN
               list_filter(["""
    + ", ".join(f"CASE WHEN {_differs(c)} THEN '{c}' END" for c in _COUNTS + _MONEY)
    + """], lambda x: x IS NOT NULL)
           ELSE [] END AS differing
    FROM summary l FULL OUTER JOIN order_summary o
      ON l.date IS NOT DISTINCT FROM o.date AND l.city IS NOT DISTINCT FROM o.city
     AND l.channel IS NOT DISTINCT FROM o.channel
)
SELECT * FROM joined WHERE NOT (in_line AND in_order) OR len(differing) > 0
"""
)

CITY_DAILY_RANK_SQL = (
    "WITH "
    + SUMMARY_CTE
    + ","
    + CITY_NETS_CTE
    + """
SELECT date, city, CAST(net AS DOUBLE) AS net_revenue_eur,
       CAST(rank() OVER (PARTITION BY date ORDER BY net DESC) AS INTEGER) AS rank
FROM city_nets
"""
)

RUNNING_NET_BY_CITY_SQL = (
    "WITH "
    + SUMMARY_CTE
    + ","
    + CITY_NETS_CTE
    + """
SELECT date, city, CAST(net AS DOUBLE) AS net_revenue_eur,
       CAST(sum(net) OVER (PARTITION BY city, date_trunc('month', date) ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_net_eur
FROM city_nets
"""
)

SEVEN_DAY_NET_AVERAGE_SQL = (
    "WITH "
    + SUMMARY_CTE
    + """
SELECT s.date, s.city, s.channel,
       CAST(sum(CAST(p.net_revenue_eur AS DECIMAL(38,2))) AS DOUBLE) / 7 AS avg_7d_net_eur,
       CAST(count(*) AS INTEGER) AS days_present
FROM summary s JOIN summary p
  ON s.city IS NOT DISTINCT FROM p.city AND s.channel IS NOT DISTINCT FROM p.channel
 AND p.date BETWEEN s.date - 6 AND s.date
WHERE s.date IS NOT NULL
GROUP BY s.date, s.city, s.channel
"""
)


def _month_totals() -> str:
    body = daily_city_sales_sql("order")
    body = body.replace(
        "SELECT order_date AS date, city, channel,",
        "SELECT strftime(order_date, '%Y-%m') AS month, city, channel,",
    )
    body = body.replace("GROUP BY order_date, city, channel", "GROUP BY strftime(order_date, '%Y-%m'), city, channel")
    body = body.replace("ORDER BY date ASC NULLS LAST", "ORDER BY month ASC NULLS LAST")
    return body


CITY_CHANNEL_MONTH_TOTALS_SQL = _month_totals()
