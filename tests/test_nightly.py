"""The nightly update against one run over all files, with days late, repeated and cut short."""

import datetime as dt
import pathlib

import pyarrow.parquet as pq
import pytest

from tests.builders import order, rows, tables
from tests.oracle import assert_same_rows
from tillbook.plans import nightly
from tillbook.plans.nightly_sql import NIGHTLY_SALES_SQL

# made-up files: a resend moves order B to another date, and C3 is listed after its order
ORDERS = [
    order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0)], file_day=1),
    order("B", "C2", "2025-03-01 11:00:00", [(1, "S3", 4.0)], channel="app", file_day=1, pos=1),
    order("D", "C3", "2025-02-28", [(3, "S4", 2.5)], file_day=1, pos=2),
    order("B", "C2", "2025-02-27 09:00:00", [(5, "S3", 4.0)], channel="web", file_day=2),
    order(None, "C1", None, [(1, "S7", 1.0)], file_day=3),
    order("E", None, "2025-03-03", [(1, "S7", 1.0)], file_day=3, pos=1),
]
FEED = [
    ("in/feed_2025-03-02.jsonl", 1, '{"order_id":"F","customer_id":"C1","created_at":"2025-03-02","payment_status":"paid",'
     '"items":[{"qty":2,"sku":"S","unit_price":1.5}]}'),
    ("in/feed_2025-03-02.jsonl", 2, '{"order_id": 7}'),
]
LISTINGS = [
    ("C1", "Lyon", "yes", "in/customers_2025-03-01.csv", 0),
    ("C2", "Nice", "1", "in/customers_2025-03-01.csv", 1),
    ("C1", "Brest", "yes", "in/customers_2025-03-03.csv", 0),
    ("C3", None, "t", "in/customers_2025-03-03.csv", 1),
]
REFUNDS = [("A", "-2.00", None), ("B", "-0.50", None), ("B", "-0.25", None)]
# worked out by hand: date, city, channel, orders, customers, items, gross, refunds, net
WANT = [
    (dt.date(2025, 2, 27), "Nice", "web", 1, 1, 5, 20.0, -0.75, 19.25),
    (dt.date(2025, 2, 28), None, "web", 1, 1, 3, 7.5, 0.0, 7.5),
    (dt.date(2025, 3, 1), "Lyon", "web", 1, 1, 2, 10.0, -2.0, 8.0),
    (dt.date(2025, 3, 2), "Lyon", None, 1, 1, 2, 3.0, 0.0, 3.0),
    (None, "Brest", "web", 0, 1, 1, 1.0, 0.0, 1.0),
]


def _files(spark, *days):
    """The files of some days of March."""
    names = tuple(f"2025-03-{d:02d}" for d in days)
    some = tables(spark, [o for o in ORDERS if o["source_file"][-15:-5] in names], refunds=REFUNDS)
    some.feed = spark.createDataFrame([f for f in FEED if f[0][-16:-6] in names], "file_name string, line_no long, line string")
    listed = "customer_id string, city string, is_active string, source_file string, record_pos long"
    some.customer_listings = spark.createDataFrame([x for x in LISTINGS if x[3][-14:-4] in names], listed)
    return some


def test_nights_in_order_with_a_stop(spark, scratch, monkeypatch):
    nightly.nightly_sales_update(_files(spark, 1), scratch)
    with monkeypatch.context() as stop, pytest.raises(InterruptedError):
        stop.setattr(nightly, "write_daily_files", lambda *a, **k: (_ for _ in ()).throw(InterruptedError()))
        nightly.nightly_sales_update(_files(spark, 2), scratch)
    assert rows(nightly.nightly_sales_update(_files(spark, 1, 2, 3), scratch)) == WANT
    sales = nightly.NightlySales(spark, scratch)
    assert [n.file_day.day for n in sales.nights] == [1, 2, 3]
    assert set(sales.nights[-1].dates) == {None, dt.date(2025, 2, 28), dt.date(2025, 3, 3)}
    quarantined = spark.read.parquet(f"{scratch}/quarantine").select("line_no", "reason")
    assert rows(quarantined) == [(2, "wrong type")]
    first = pathlib.Path(f"{scratch}/daily_summary/daily_summary_20250227.csv").read_text().splitlines()
    assert first[1:] == ["2025-02-27;Nice;web;1;1;5;20.00;-0.75;19.25"]


def test_days_in_any_order(spark, scratch):
    for days in ((3,), (1,), (2,)):
        got = nightly.nightly_sales_update(_files(spark, *days), scratch)
    assert rows(got) == WANT


def test_nights_leave_earlier_orders_as_written(spark, scratch):
    for days in ((1,), (2,), (3,)):
        nightly.nightly_sales_update(_files(spark, *days), scratch)
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/orders")
    assert sorted(r.order_id or "" for r in written.collect()) == ["", "A", "B", "B", "D", "E", "F"]


def test_night_left_open_is_taken_in_again(spark, scratch, monkeypatch):
    nightly.nightly_sales_update(_files(spark, 1, 2), scratch)
    with monkeypatch.context() as stop, pytest.raises(InterruptedError):
        stop.setattr(nightly.NightlySales, "_enter", lambda *a: (_ for _ in ()).throw(InterruptedError()))
        nightly.nightly_sales_update(_files(spark, 3), scratch)
    assert rows(nightly.nightly_sales_update(_files(spark, 3), scratch)) == WANT


def test_date_left_empty_keeps_a_file_without_rows(spark, scratch):
    only_b = _files(spark, 1)
    only_b.orders = only_b.orders.where("order_id = 'B'")
    nightly.nightly_sales_update(only_b, scratch)
    assert [r.date.day for r in nightly.nightly_sales_update(_files(spark, 2), scratch).where("channel = 'web'").collect()] == [27]
    left = pathlib.Path(f"{scratch}/daily_summary/daily_summary_20250301.csv").read_text().splitlines()
    assert len(left) == 1 and left[0].startswith("date;city")


def test_no_files(spark, scratch):
    assert rows(nightly.nightly_sales_update(_files(spark), scratch)) == []


def test_equals_sql_over_all_files(spark, scratch):
    files = _files(spark, 1, 2, 3)
    named = {
        "order_records": files.orders,
        "order_feed": files.feed,
        "customer_listings": files.customer_listings,
        "refund_records": files.refunds,
    }
    for name, df in named.items():
        pq.write_table(df.toArrow(), f"{scratch}/{name}.parquet")
    got = nightly.nightly_sales_update(files, f"{scratch}/sales")
    assert_same_rows(got, scratch, NIGHTLY_SALES_SQL, ordered=True)
