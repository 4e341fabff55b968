"""The revenue bridge and customer retention on small made-up orders worked out by hand."""

import datetime as dt

import pytest

from tests.builders import order, rows, tables
from tillbook.plans.bridge import CAUSES, revenue_bridge
from tillbook.plans.retention import customer_retention
from tillbook.plans.sales import daily_city_sales, orders_clean
from tillbook.sources.tables import SalesTables


def _customer(customer_id, active="yes", city="Lyon"):
    return {"customer_id": customer_id, "city": city, "is_active": active}


def _refund(order_id, amount):
    return {"order_id": order_id, "amount": amount, "created_at": "2025-03-09"}


def test_each_step_of_the_bridge(spark):
    day = "2025-03-03 10:00:00"
    two_lines = order("o1", "twice", day, [(1, "a", 10.0), (2, "b", 3.0), (1, "c", -5.0)], pos=0)
    orders = [
        two_lines,
        two_lines,  # delivered again: 16 off
        order("o1", "twice", "2025-03-04 10:00:00", [(1, "a", 9.0)], pos=1),  # sent again: 9 off
        order("o2", "nobody", day, [(1, "a", 4.0)], pos=2),
        order("o3", "asleep", day, [(1, "a", 2.5)], pos=3),
        order("o4", "once", day, [(None, "a", 7.0)], pos=4),  # no quantity: a line worth nothing
        order("o5", "once", day, None, pos=5),
        order("o6", "once", day, [(1, "a", 50.0)], status="open", pos=6),
    ]
    customers = [_customer("twice"), _customer("twice", city="Nice"), _customer("asleep", "no"), _customer("once")]
    made = tables(spark, orders, customers, [_refund("o1", "-1.5"), _refund("o2", "-4")])
    found = sorted(rows(revenue_bridge(made)))
    assert found == [
        (1, "valid_lines", 8, 47.5, 47.5),
        (2, "replays", -2, -16.0, 31.5),
        (3, "resends", -1, -9.0, 22.5),
        (4, "other_lines", -1, -6.0, 16.5),
        (5, "unknown_customers", -1, -4.0, 12.5),
        (6, "inactive_customers", -1, -2.5, 10.0),
        (7, "repeated_listings", 1, 10.0, 20.0),
        (8, "refunds", 0, -3.0, 17.0),
    ]


def test_bridge_without_orders_has_all_steps(spark):
    assert sorted(rows(revenue_bridge(tables(spark, [])))) == [(k + 1, c, 0, 0.0, 0.0) for k, c in enumerate(CAUSES)]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_bridge_ends_at_the_summary(spark, request, which):
    sales = SalesTables(spark, request.getfixturevalue(which))
    steps = sorted(rows(revenue_bridge(sales)))
    assert sum(s[2] for s in steps) == orders_clean(sales).count()
    summary = daily_city_sales(sales).collect()
    net = sum(r.net_revenue_eur or 0 for r in summary)
    assert abs(steps[-1][4] - net) <= 0.01 * len(summary) + 0.01


def test_retention_by_hand(spark):
    def sold(order_id, customer, day, price, pos):
        return order(order_id, customer, day, [(1, "a", price)], pos=pos)

    orders = [
        sold("o1", "a", "2025-03-09", 5.0, 0),  # a Sunday: the week of March 3
        sold("o2", "a", "2025-03-10", 6.0, 1),  # the Monday after
        sold(None, "a", "2025-03-11", 1.0, 2),
        sold("o3", "b", "2025-03-03", 2.0, 3),
        sold("o4", "b", "2025-03-24", 3.0, 4),
        sold("o5", "c", "2025-03-12", 4.0, 5),
        sold("o6", "c", "not a date", 4.0, 6),
        sold("o7", None, "2025-03-12", 4.0, 7),
        sold("o8", "asleep", "2025-03-12", 4.0, 8),
    ]
    customers = [_customer("a"), _customer("a"), _customer("b"), _customer("c"), _customer("asleep", "no")]
    first, second = dt.date(2025, 3, 3), dt.date(2025, 3, 10)
    assert sorted(rows(customer_retention(tables(spark, orders, customers)))) == [
        (first, 0, 2, 2, 1.0, 2, 7.0),
        (first, 1, 2, 1, 0.5, 2, 7.0),
        (first, 3, 2, 1, 0.5, 1, 3.0),
        (second, 0, 1, 1, 1.0, 1, 4.0),
    ]
