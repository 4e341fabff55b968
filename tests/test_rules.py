"""The job's business rules as arguments, and the order and number format of the rejects file."""

import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import order, tables
from tillbook.functions.numbers import plain_text
from tillbook.plans import exports, job, sales, scenarios
from tillbook.rules import BusinessRules
from tillbook.sources.tables import SalesTables

ORDERS = [
    order("A", "C1", "2025-03-01", [(1, "S", -5.0), (2, "T", 10.0)]),
    order("B", "C2", "2025-03-01", [(3, "S", 1.0)], pos=1),
    order("C", "C9", "2025-03-01", [(4, "S", 1.0)], pos=2),
    order("D", None, "2025-03-01", [(5, "S", 1.0)], pos=3),
    order("E", "C1", "2025-03-01", [(1, "S", 7.0)], status="pending", pos=4),
    order("F", "C1", "2025-03-01", None, status="failed", pos=5),
]
# C2 is inactive and listed twice; C9 is not listed
CUSTOMERS = [("C1", "Lyon", "1"), ("C2", "Nice", "0"), ("C2", "Brest", "no")]


def test_rules_change_what_orders_clean_keeps(spark):
    t = tables(spark, ORDERS, CUSTOMERS)

    def kept(**rules):
        rows = sales.orders_clean(t, rules=BusinessRules(**rules)).collect()
        return sorted((r.order_id, r.city, r.gross_revenue_eur) for r in rows)

    assert kept() == [("A", "Lyon", 20.0)]
    assert kept(exclude_negative_prices=False) == [("A", "Lyon", -5.0)]
    assert kept(payment_status="pending") == [("E", "Lyon", 7.0)]
    everyone = sales.orders_clean(t, rules=BusinessRules(exclude_inactive_customers=False)).collect()
    assert sorted((r.order_id, r.city or "") for r in everyone) == [
        ("A", "Lyon"), ("B", "Brest"), ("B", "Nice"), ("C", ""), ("D", ""),
    ]


def test_scenarios_by_hand(spark):
    t = tables(spark, ORDERS, CUSTOMERS, [("A", "-2.50", None), ("B", "-1", None)])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in scenarios.business_rule_scenarios(t).collect()}
    assert len(got) == 12
    assert got["paid", True, True] == (1, 1, 2, 20.0, -2.5, 17.5)
    assert got["paid", True, False] == (1, 1, 1, -5.0, -2.5, -7.5)
    assert got["paid", False, True] == (4, 3, 17, 35.0, -4.5, 30.5)
    assert got["failed", False, False] == (0, 0, 0, 0.0, 0.0, 0.0)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_scenarios_equal_the_summary_under_each_rule(spark, request, which):
    t = SalesTables(spark, request.getfixturevalue(which))
    got = {tuple(r)[:3]: r for r in scenarios.business_rule_scenarios(t).collect()}
    for inactive, negative in itertools.product((True, False), repeat=2):
        rows = sales.daily_city_sales(t, rules=BusinessRules("paid", inactive, negative)).collect()
        row = got["paid", inactive, negative]
        assert row.items_sold == sum(r.items_sold or 0 for r in rows)
        assert row.net_revenue_eur == pytest.approx(sum(r.net_revenue_eur or 0 for r in rows), abs=0.01 * len(rows))


def test_job_under_other_rules(spark, scratch):
    rules = BusinessRules(exclude_inactive_customers=False, exclude_negative_prices=False)
    result = job.run_sales_job(tables(spark, ORDERS, CUSTOMERS), job.JobOutputs(f"{scratch}/out"), rules=rules)
    stages = {r.stage: (r.rows_in, r.rows_out) for r in result.stages.collect()}
    assert stages["price_split"] == (5, 5) and stages["rejected"] == (5, 0)
    assert stages["dedup"] == (5, 4) and stages["active_filter"] == (5, 5)


def test_plain_text_has_the_fewest_digits(spark):
    values = [-7.5, -5.0, -12345678.0, 1e-7, -1.25e-5, 2e-3, 1e23, 0.1 + 0.2, 123456789012345680.0, 0.0, 2.2250738585072014e-308]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_text(F.col("v")).alias("t"))
    for r in rows.collect():
        want = format(Decimal(repr(r.v)), "f")
        assert r.t == (want if "." in want else want + ".0")
    assert spark.range(1).select(plain_text(F.lit(None).cast("double"))).first()[0] is None


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_rejects_file_keeps_the_order_of_the_input(spark, request, which):
    t = SalesTables(spark, request.getfixturevalue(which))
    records = t.orders.filter("payment_status = 'paid' AND items IS NOT NULL").collect()
    want = sorted(
        (r.source_file, r.record_pos, i, r.order_id or "", format(Decimal(repr(x.unit_price)), "f"))
        for r in records
        for i, x in enumerate(r["items"])
        if x is not None and x.unit_price is not None and x.unit_price < 0
    )
    lines = [r.line for r in exports.rejects_export(t).orderBy("line_no").collect()]
    assert lines[0] == exports.REJECT_HEADER
    assert [(x.split(",")[3], x.rsplit(",", 1)[1]) for x in lines[1:]] == [(w[3], w[4]) for w in want]
