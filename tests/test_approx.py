"""Approximate reports within their stated error bounds of the exact values."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillbook.operators.heavy_hitters import heavy_hitters
from tillbook.plans import approx, sales
from tillbook.sources.tables import SalesTables


def test_daily_unique_customers_estimate(spark, small_dir):
    t = SalesTables(spark, small_dir)
    exact = {(r.date, r.city, r.channel): r.unique_customers for r in sales.daily_city_sales(t).collect()}
    est = {(r.date, r.city, r.channel): r.unique_customers_est for r in approx.approx_daily_unique_customers(t).collect()}
    assert est.keys() == exact.keys()
    within_5 = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert within_5 >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= max(0.10 * v, 2) for k, v in exact.items())


def test_order_value_quantiles_rank_error(spark, small_dir):
    t = SalesTables(spark, small_dir)
    got = {r.city: r for r in approx.approx_order_value_quantiles(t).collect()}
    orders = sales.orders_clean(t, "order").filter(F.col("gross_revenue_eur").isNotNull())
    values = {}
    for r in orders.select("city", "order_id", "gross_revenue_eur").distinct().collect():
        values.setdefault(r.city, []).append(r.gross_revenue_eur)
    assert got.keys() == values.keys()
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[city].orders == n
        for q, v in ((0.5, got[city].p50_eur), (0.9, got[city].p90_eur), (0.99, got[city].p99_eur)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not an observed value of {city}"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("counters", [40, 10_000])
def test_heavy_hitters_stay_within_their_bound(spark, counters):
    """A few heavy values among very many light ones, some weights negative."""
    rng = random.Random(6)
    rows = [(f"heavy{rng.randrange(5)}" if rng.random() < 0.4 else f"light{k}", rng.choice([1, 2, 3, -1, None])) for k in range(6000)]
    true = Counter()
    for value, weight in rows:
        true[value] += weight or 0
    bound = sum(abs(weight or 0) for _, weight in rows) / counters
    frame = spark.createDataFrame([*rows, (None, 5)], "sku string, n int").repartition(7)
    got = {r.sku: r.n for r in heavy_hitters(frame, "sku", "n", counters).collect()}
    assert all(abs(n - true[value]) <= bound for value, n in got.items()) and len(got) <= 2 * counters
    assert {value for value, n in true.items() if n > bound} <= got.keys()
    assert heavy_hitters(frame.limit(0), "sku", "n").count() == 0
