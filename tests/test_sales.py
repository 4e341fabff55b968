"""The job's core datasets against their plain-SQL statements, on two table sets."""

import pytest

from tests.oracle import assert_same_rows
from tillbook import reports
from tillbook.plans import sales_sql

CASES = [
    ("paid_line_revenue", sales_sql.PAID_LINE_REVENUE_SQL, False),
    ("rejected_items", sales_sql.REJECTED_ITEMS_SQL, False),
    ("null_price_lines", sales_sql.NULL_PRICE_LINES_SQL, False),
    ("orders_clean", sales_sql.ORDERS_CLEAN_SQL, False),
    ("orders_clean_order_grain", sales_sql.ORDERS_CLEAN_ORDER_GRAIN_SQL, False),
    ("daily_city_sales", sales_sql.DAILY_CITY_SALES_SQL, True),
    ("daily_city_sales_order_grain", sales_sql.DAILY_CITY_SALES_ORDER_GRAIN_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, sql, ordered=ordered)
