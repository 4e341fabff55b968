"""Customer history, orders as of their date, the log of revisions and the older rules, on small made-up tables."""

import datetime as dt
import random

import pytest

from tests.builders import order, tables
from tests.oracle import assert_same_rows
from tillbook.operators.compare import count_differences
from tillbook.plans import history, history_sql, legacy, revisions, sales

LISTING = "customer_id string, city string, is_active string, source_file string, record_pos long"


def day(n):
    return dt.date(2025, 3, n)


def _listings(spark, *rows):
    """Rows of (file day or None, position, customer, city, flag)."""
    name = "in/customers_{}.csv"
    return spark.createDataFrame(
        [(c, city, flag, name.format(f"2025-03-{d:02d}" if d else "old"), pos) for d, pos, c, city, flag in rows], LISTING
    )


LISTED = [
    (None, 0, "A", "Lyon", "yes"),
    (2, 0, "A", "Lyon", "TRUE"),  # the same flag in another spelling: no new version
    (3, 1, "A", "Nice", "1"),
    (3, 9, "A", None, "1"),  # the last listing of a day counts
    (5, 0, "A", None, "no"),
    (3, 0, "B", "Lille", None),
]
VERSIONS = {
    ("A", 1, "Lyon", True, None, day(2)),
    ("A", 2, None, True, day(3), day(4)),
    ("A", 3, None, False, day(5), None),
    ("B", 1, "Lille", False, day(3), None),
}


def test_history_in_any_order_and_again(spark, scratch):
    for days in ((5,), (None, 3), (3, 5), (2, 5)):  # files that come late, and again
        history.update_history(_listings(spark, *[r for r in LISTED if r[0] in days]), scratch)
    got = history.update_history(_listings(spark, *LISTED), scratch)
    assert {tuple(r) for r in got.collect()} == VERSIONS and got.count() == len(VERSIONS)


def test_history_equals_sql(spark, tiny_dir):
    listed = spark.read.parquet(f"{tiny_dir}/customer_listings.parquet")
    assert_same_rows(history.versions(history.last_listings(listed)), tiny_dir, history_sql.CUSTOMER_HISTORY_SQL)


def test_orders_take_the_version_of_their_date(spark):
    rng = random.Random(1)
    dates = [None, "2025-02-01", *[f"2025-03-{d:02d}" for d in range(1, 8)]]
    orders = [order(f"O{i}", rng.choice(["A", "B", "X", None]), rng.choice(dates), [(1, "S", 2.0)], pos=i) for i in range(60)]
    listed = _listings(spark, *LISTED)
    got = history.orders_asof_customer(tables(spark, orders).orders, history.versions(history.last_listings(listed)))
    want = {}
    for o in orders:
        own = sorted(v[1:] for v in VERSIONS if v[0] == o["customer_id"])
        at = dt.date.fromisoformat(o["created_at"]) if o["created_at"] else dt.date.max
        begun = [v for v in own if v[3] is None or v[3] <= at] or own[:1]
        if begun and begun[-1][2]:
            want[o["order_id"]] = begun[-1][1], begun[-1][0]
    assert {r.order_id: (r.city, r.customer_version) for r in got.collect()} == want and got.count() == len(want)


# resends change the channel, the date and the amount of orders already published
ORDERS = [
    order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0)], file_day=1),
    order("B", "C2", "2025-03-01 11:00:00", [(1, "S3", 4.0)], channel="app", file_day=1, pos=1),
    order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0)], file_day=2),
    order("E", "C1", "2025-03-02", [(None, "S4", 2.5)], file_day=2, pos=1),
    order("B", "C2", "2025-02-27 09:00:00", [(5, "S3", 4.0)], channel="web", file_day=4),
    order(None, "C1", "2025-03-02 08:00:00", [(1, "S7", 1.0)], file_day=4, pos=1),
    {**order("U", "C3", None, [(1, "S7", 3.0)]), "source_file": "in/extra.json"},
]
CUSTOMERS = [("C1", "Lyon", "yes"), ("C2", "Nice", "1"), ("C2", "Nice", "true"), ("C3", None, "t")]
REFUNDS = [("A", "-2.00", None), ("B", "-0.50", None)]


def _revised(spark, days):
    """The log as plain runs over all records up to each day give it."""
    log, before = set(), {}
    for d in days:
        known = [o for o in ORDERS if not o["source_file"][-7:-5].isdigit() or int(o["source_file"][-7:-5]) <= d]
        rows = sales.daily_city_sales(tables(spark, known, CUSTOMERS, REFUNDS)).collect()
        now = {(r.date, r.city, r.channel): (r.orders_count, r.items_sold, r.gross_revenue_eur, r.net_revenue_eur) for r in rows}
        for key in before.keys() | now.keys():
            old, new = before.get(key, (None,) * 4), now.get(key, (None,) * 4)
            if old != new or (key in before) != (key in now):
                log.add((day(d), *key, *[x for pair in zip(old, new, strict=True) for x in pair]))
        before = now
    return log


def test_revisions_of_single_runs_and_of_all_days_at_once(spark, scratch):
    want = _revised(spark, (1, 2, 4))
    every = tables(spark, ORDERS, CUSTOMERS, REFUNDS)
    assert {tuple(r) for r in revisions.update_revisions(every, f"{scratch}/once").collect()} == want
    for last in (1, 2, 2, 4, 4):
        some = [o for o in ORDERS if o["source_file"] <= f"in/orders_2025-03-{last:02d}.json"]
        got = revisions.update_revisions(tables(spark, some, CUSTOMERS, REFUNDS), f"{scratch}/daily")
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert revisions.update_revisions(tables(spark, [], CUSTOMERS, REFUNDS), f"{scratch}/none").count() == 0


# each order tells one of the older rules from today's
RULES = {
    "no price": order("O1", "C1", "2025-03-01", [(2, "S", None), (1, "S", 3.0)]),
    "no items": order("O2", "C1", "2025-03-02", []),
    "no quantity": order("O3", "C1", "2025-03-03", [(None, "S", 3.0)]),
    "no flag": order("O4", "C2", "2025-03-04", [(1, "S", 3.0)]),
    "no channel": order("O5", "C1", "2025-03-05", [(1, "S", 3.0)], channel=None),
    "no date": order("O6", "C1", "2025-02-30", [(1, "S", 3.0)]),
    "no city": order("O7", "C3", "2025-03-07", [(1, "S", 3.0)]),
    "same": order("O8", "C1", "2025-03-08", [(1, "S", 3.0), (1, "S", -1.0)]),
}


@pytest.mark.parametrize(
    ("rule", "summary", "rows"),
    [
        ("no price", (True, True, 0, 0, -1, 3.0), [(2, 0.0, 1, 0), (1, 3.0, 0, 1)]),
        ("no items", (True, False, -1, -1, 0, 0.0), [(0, 0.0, 1, 0)]),
        ("no quantity", None, [(0, 0.0, 1, 0), (None, None, 0, 1)]),
        ("no flag", (True, False, -1, -1, -1, -3.0), [(1, 3.0, 1, 0)]),
        ("no channel", (False, True, 1, 1, 1, 3.0), [(1, 3.0, 0, 1)]),
        ("no date", (False, True, 1, 1, 1, 3.0), []),
        ("no city", (False, True, 1, 1, 1, 3.0), []),
        ("same", None, []),
    ],
)
def test_each_older_rule(spark, rule, summary, rows):
    t = tables(spark, [RULES[rule]], [("C1", "Lyon", "yes"), ("C2", "Nice", ""), ("C3", None, "1")])
    got = [tuple(r)[3:8] + (r.gross_revenue_eur_diff,) for r in legacy.legacy_summary_check(t).collect()]
    assert got == ([summary] if summary else [])
    assert sorted(map(repr, (tuple(r)[5:] for r in legacy.legacy_orders_check(t).collect()))) == sorted(map(repr, rows))


def test_differences_without_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, None), (3, "c")], "x int, y string")
    right = spark.createDataFrame([(1, "a"), (None, None), (2, ""), (3, "c")], "x int, y string")
    got = {tuple(r) for r in count_differences(left, right).collect()}
    assert got == {(1, "a", 2, 1), (2, None, 1, 0), (2, "", 0, 1)}
    with pytest.raises(ValueError, match="schemas differ"):
        count_differences(left, right.withColumn("x", right.x.cast("long")))
