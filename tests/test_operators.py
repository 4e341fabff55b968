"""Generic operators on small made-up frames."""

import pytest

from tillbook.operators.compare import diff_tables, table_shape, union_batches


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2, 5.0)], "s string, id int, extra double")
    got = sorted(map(tuple, union_batches([a, b]).collect()), key=lambda r: r[0])
    assert got == [(1, "x", None), (2, "y", 5.0)]
    with pytest.raises(ValueError):
        union_batches([])


def test_table_shape(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x")], "id int, s string")
    assert tuple(table_shape(df, "t").first()) == ("t", 2, 2)


def test_diff_tables(spark):
    schema = "k string, n bigint, m double"
    left = spark.createDataFrame([("a", 1, 1.00), ("b", 2, 2.00), (None, 3, 3.00), ("d", 4, 4.0)], schema)
    right = spark.createDataFrame([("a", 1, 1.01), ("b", 5, 2.50), (None, 3, 3.00), ("e", 6, 6.0)], schema)
    got = {r.k: (r.in_left, r.in_right, list(r.differing)) for r in diff_tables(left, right, ["k"]).collect()}
    assert got == {"b": (True, True, ["n", "m"]), "d": (True, False, []), "e": (False, True, [])}
    with pytest.raises(ValueError):
        diff_tables(left, right.selectExpr("k", "n", "cast(m as float) m"), ["k"])


def test_diff_tables_sees_gaps_just_above_the_tolerance(spark):
    left = spark.createDataFrame([("a", 1.005), ("b", 1e30), ("c", 0.07)], "k string, m double")
    right = spark.createDataFrame([("a", 1.0249), ("b", 2e30), ("c", 0.06)], "k string, m double")
    assert {r.k for r in diff_tables(left, right, ["k"]).collect()} == {"a", "b"}


def test_salted_join_equals_plain_join_under_skew(spark):
    from pyspark.sql import functions as F

    from tillbook.operators.joins import SALT_BUCKETS, hot_keys, salted_join

    # made-up orders: customer H holds half of them, C3 is listed twice, C9 is unknown
    orders = spark.range(4000).select(
        F.format_string("O%05d", F.col("id")).alias("order_id"),
        F.when(F.col("id") % 2 == 0, "H").otherwise(F.format_string("C%d", F.col("id") % 10)).alias("customer_id"),
    )
    listings = spark.createDataFrame(
        [("H", "Lyon"), ("C1", "Nice"), ("C3", "Pau"), ("C3", "Pau"), ("C5", None)], "customer_id string, city string"
    )
    hot = hot_keys(orders, "customer_id", share=0.1)
    assert [r.customer_id for r in hot.collect()] == ["H"]
    salted = salted_join(orders, listings, "customer_id", hot, ["order_id"])
    plain = orders.join(listings, "customer_id")
    assert sorted(map(tuple, salted.select(plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    buckets = (
        orders.filter(F.col("customer_id") == "H")
        .select(F.pmod(F.xxhash64("order_id"), F.lit(SALT_BUCKETS)).alias("b"))
        .distinct()
        .count()
    )
    assert buckets > SALT_BUCKETS // 2
