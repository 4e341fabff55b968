"""The job's rules on small, hand-built inputs, one test per rule."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import order, rows, tables
from tillbook.functions.dates import lenient_date, order_date
from tillbook.functions.flags import normalize_bool
from tillbook.functions.numbers import parse_amount
from tillbook.plans import quality, sales

D = dt.date


def test_paid_lines_and_rejects(spark):
    t = tables(
        spark,
        [
            order("K7", "C9", "2025-03-11 08:15:00", [(3, "TEA", 4.25), (1, "CUP", -7.5)], pos=0),
            order("K8", "C4", "2025-03-12 19:40:00", [(2, "POT", 31.2)], status="Paid", pos=1),
            order("K9", None, "2025-03-12 20:05:00", [(4, "TEA", 0.0), (1, "JUG", None)], pos=2),
        ],
    )
    assert sorted(rows(sales.paid_line_revenue(t))) == [("K7", 3, 4.25, 12.75), ("K9", 4, 0.0, 0.0)]
    assert [(r.order_id, r.item_sku) for r in sales.rejected_items(t).collect()] == [("K7", "CUP")]


def test_lenient_date_ignores_text_with_line_breaks(spark):
    df = spark.createDataFrame([("2025-03-05 late\nentry",)], "s string")
    assert df.select(lenient_date(df.s)).first()[0] == D(2025, 3, 5)


def test_dedup_grain(spark):
    # one order with lines 2 x 5.00 and 1 x 8.00, sent twice
    o = [
        order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0), (1, "S2", 8.0)], pos=0),
        order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0), (1, "S2", 8.0)], file_day=2, pos=0),
    ]
    t = tables(spark, o, [("C1", "Paris", "yes")])
    line = sales.orders_clean(t, "line").collect()
    assert [(r.items_sold, r.gross_revenue_eur) for r in line] == [(2, 10.0)]
    whole = sales.orders_clean(t, "order").collect()
    assert [(r.items_sold, r.gross_revenue_eur) for r in whole] == [(3, 18.0)]


def test_ties_prefer_earlier_file_and_non_null_time(spark):
    o = [
        order("A", "C1", None, [(5, "S", 1.0)], file_day=1, pos=0),
        order("A", "C1", "2025-03-02 09:00:00", [(1, "S", 1.0)], channel="app", file_day=3, pos=0),
        order("A", "C1", "2025-03-02 09:00:00", [(2, "S", 1.0)], channel="web", file_day=2, pos=7),
    ]
    t = tables(spark, o, [("C1", "Lyon", "1")])
    (r,) = sales.orders_clean(t).collect()
    assert (r.channel, r.items_sold) == ("web", 2)


def test_first_line_rejected_falls_to_next_valid(spark):
    o = [order("A", "C1", "2025-03-01", [(1, "S", -1.0), (3, "T", 4.0)])]
    t = tables(spark, o, [("C1", "Lyon", "t")])
    assert len(sales.rejected_items(t).collect()) == 1
    (r,) = sales.orders_clean(t).collect()
    assert (r.items_sold, r.gross_revenue_eur, r.order_date) == (3, 12.0, D(2025, 3, 1))


def test_zero_null_nan_prices(spark):
    o = [order("A", "C1", "2025-03-01", [(1, "Z", 0.0), (1, "N", None), (1, "X", float("nan"))])]
    t = tables(spark, o)
    assert [r.item_unit_price for r in sales.paid_line_revenue(t).collect()] == [0.0]
    assert sales.rejected_items(t).count() == 0
    nulls = sales.null_price_items(t).collect()
    assert sorted(r.item_sku for r in nulls) == ["N", "X"]
    assert all(r.item_unit_price is None for r in nulls)


@pytest.mark.parametrize(
    "text,expected",
    [("TRUE", True), ("1", True), ("yes", True), ("t", True), ("\tY\t", True), ("\tyes\n", True),
     ("false", False), ("0", False), ("maybe", False), ("2", False), ("", False), (None, False)],
)
def test_flags(spark, text, expected):
    df = spark.createDataFrame([(text,)], "f string")
    assert df.select(normalize_bool(F.col("f"))).first()[0] is expected


@pytest.mark.parametrize(
    "text,strict,lenient",
    [
        ("2025-03-01 10:00:00", D(2025, 3, 1), D(2025, 3, 1)),
        ("2025-03-01", D(2025, 3, 1), D(2025, 3, 1)),
        ("2025-3-1", D(2025, 3, 1), D(2025, 3, 1)),
        ("2025-3-5 9:07:0", D(2025, 3, 5), D(2025, 3, 5)),
        ("2025-02-30", None, None),
        ("2025-02-30 10:00:00", None, None),
        ("2025-03", None, D(2025, 3, 1)),
        ("2025-03-01T10:00:00", None, D(2025, 3, 1)),
        (" 2025-03-01 ", None, D(2025, 3, 1)),
        ("2025-003-01", None, None),
        ("31/03/2025", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_dates(spark, text, strict, lenient):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(order_date(F.col("s")), lenient_date(F.col("s"))).first()
    assert tuple(got) == (strict, lenient)


@pytest.mark.parametrize(
    "text,value",
    [("-3.50", -3.5), ("-1e1", -10.0), (" -7.20 ", -7.2), ("error", None), ("n/a", None), ("", None),
     (None, None), ("NaN", None), ("inf", None), ("-3,50", None), ("1_0", None), ("+5", 5.0), (".5", 0.5)],
)
def test_amounts(spark, text, value):
    df = spark.createDataFrame([(text,)], "a string")
    got = df.select(parse_amount(F.col("a")).cast("double")).first()[0]
    assert got == value


def test_refunds_booked_to_order_date(spark):
    o = [order("A", "C1", "2025-03-01 10:00:00", [(1, "S", 10.0)])]
    refunds = [("A", "-3.50", "2025-04-02 00:00:00"), ("A", "-1.25", None), ("A", "error", None), ("Z", "-9", None)]
    t = tables(spark, o, [("C1", "Lyon", "1")], refunds)
    (r,) = sales.daily_city_sales(t).collect()
    assert (r.date, r.gross_revenue_eur, r.refunds_eur, r.net_revenue_eur) == (D(2025, 3, 1), 10.0, -4.75, 5.25)


def test_half_even_rounding(spark):
    o = [
        order("A", "C1", "2025-03-01", [(1, "S", 0.125)]),
        order("B", "C1", "2025-03-02", [(1, "S", 0.135)], pos=1),
    ]
    t = tables(spark, o, [("C1", "Lyon", "1")])
    got = [r.gross_revenue_eur for r in sales.daily_city_sales(t).collect()]
    assert got == [0.12, 0.14]


def test_money_keeps_all_digits_at_any_size(spark):
    prices = [0.0050001, 1e10, 12345678901.25, 1e18, float("inf")]
    o = [order(f"O{k}", "C1", f"2025-03-{k + 1:02d}", [(1, "S", p)], pos=k) for k, p in enumerate(prices)]
    t = tables(spark, o, [("C1", "Lyon", "1"), ("C1", "Lyon", "1")])
    for grain in ("line", "order"):
        got = {r.date.day: r.gross_revenue_eur for r in sales.daily_city_sales(t, grain).collect()}
        assert got == {1: 0.01, 2: 2e10, 3: 24691357802.5, 4: 2e18, 5: None}


def test_orphan_refunds_keep_rows_without_an_id(spark):
    o = [order("A", "C1", "2025-03-01", None, status="open")]
    refunds = [("A", "-1", None), ("B", "-2", None), (None, "-3", None), (None, "-3", None)]
    got = quality.orphan_refunds(tables(spark, o, [], refunds)).collect()
    assert sorted((r.order_id or "", r.amount) for r in got) == [("", "-3"), ("", "-3"), ("B", "-2")]


def test_null_city_group_and_duplicate_listing(spark):
    o = [
        order("A", "C1", "2025-03-01", [(1, "S", 10.0)]),
        order("B", "C2", "2025-03-01", [(1, "S", 5.0)], pos=1),
        order("C", "C9", "2025-03-01", [(1, "S", 7.0)], pos=2),
    ]
    customers = [("C1", None, "1"), ("C2", "Lyon", "1"), ("C2", "Lyon", "yes")]
    t = tables(spark, o, customers)
    got = {r.city: (r.orders_count, r.unique_customers, r.gross_revenue_eur) for r in sales.daily_city_sales(t).collect()}
    assert got == {None: (1, 1, 10.0), "Lyon": (1, 1, 10.0)}


def test_summary_laws(spark, odd_dir):
    from tillbook.sources.tables import SalesTables

    summary = sales.daily_city_sales(SalesTables(spark, odd_dir)).collect()
    assert summary
    for r in summary:
        if r.gross_revenue_eur is None:
            # every line of the group has a null quantity: sums stay null, as in SQL
            assert r.net_revenue_eur is None
        else:
            assert math.isclose(r.net_revenue_eur, r.gross_revenue_eur + r.refunds_eur, abs_tol=1e-6)
        assert r.refunds_eur is not None


def test_flags_of_other_types(spark):
    df = spark.createDataFrame([(True, 2.0), (False, 0.0), (None, float("nan")), (True, None)], "b boolean, n double")
    got = df.select(
        normalize_bool(F.col("b"), df.schema["b"].dataType).alias("b"),
        normalize_bool(F.col("n"), df.schema["n"].dataType).alias("n"),
    ).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, False), (True, False)]
