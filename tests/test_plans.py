"""Physical plans: native expressions only, filters and columns pushed into the scan,
and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tillbook import reports
from tillbook.plans import sales
from tillbook.sources.tables import SalesTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["daily_city_sales", "orders_clean", "rejected_items", "first_order_records", "order_feed_ingest",
     "line_reconciliation", "summary_grain_diff", "sku_daily_sales"],
)
def test_no_python_in_plan(spark, tiny_dir, name):
    plan = _plan(getattr(reports, name)(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_paid_filter_and_columns_reach_the_scan(spark, tiny_dir):
    # a small single-file scan is spread on its row identity (source_file, record_pos),
    # so those columns may be read too; the columns the report does not use are not
    plan = _plan(reports.paid_line_revenue(spark, tiny_dir))
    assert "EqualTo(payment_status,paid)" in plan, plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "items:" in schema and "payment_status:" in schema
    assert "channel:" not in schema and "customer_id:" not in schema and "created_at:" not in schema


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    base = SalesTables(spark, odd_dir)
    expected = sorted(map(repr, sales.daily_city_sales(base).collect()))
    for n in (1, 7, 32):
        shuffled = SalesTables.of(
            spark,
            orders=base.orders.repartition(n, F.rand(seed=n)),
            customers=base.customers.repartition(n),
            refunds=base.refunds.repartition(n, F.rand(seed=n + 1)),
        )
        assert sorted(map(repr, sales.daily_city_sales(shuffled).collect())) == expected
        got = sorted(map(repr, sales.orders_clean(shuffled).collect()))
        assert got == sorted(map(repr, sales.orders_clean(base).collect()))
