"""The job's two joins: orders to customers, orders to refund totals.

Skew: one customer may hold a large share of all orders (a third, at worst), so
the order-to-customer join can put that share into one task. ``salted_join``
spreads such hot keys: keys above ``HOT_SHARE`` of the rows are found with one
aggregate (there can be at most ``1 / HOT_SHARE`` of them, so that list is safe to
broadcast), their big-side rows are spread over ``SALT_BUCKETS`` buckets by a
deterministic hash, and their few small-side rows are copied into every bucket.
Other keys join as usual. Adaptive execution's skew-join splitting stays on as a
second line of defence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import fill_zero

# A key holding more than this share of the rows is hot: at most 1 / HOT_SHARE keys.
HOT_SHARE = 0.00001
SALT_BUCKETS = 64


def join_refunds(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds ``refunds_exact`` (0 when the order has no refund). Both sides come out of
    aggregates hashed on ``order_id``, so this join adds no shuffle."""
    return orders.join(
        totals.select("order_id", "refunds_exact"), "order_id", "left"
    ).withColumn("refunds_exact", fill_zero(F.col("refunds_exact")))


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Non-null values of ``key`` holding more than ``share`` of ``df``'s rows, one column.
    Computed with a map-side combined count; the total is a scalar subquery."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > total * F.lit(share))
        .select(key)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``big.join(small, key, how)`` with the ``hot`` keys' rows spread over ``buckets``
    tasks. ``spread_by`` are big-side columns that vary within a key (their hash picks
    the bucket, so a recomputed task sees the same buckets)."""
    flagged = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    big_salted = big.join(flagged, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread_by), F.lit(buckets))).otherwise(F.lit(0)),
    )
    small_salted = small.join(flagged, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return (
        big_salted.drop("_hot")
        .join(small_salted.drop("_hot"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_customers(
    orders: DataFrame, listings: DataFrame, hot: DataFrame | None = None, keep_unlisted: bool = False
) -> DataFrame:
    """Orders with the ``city`` of their customer: one row per matching listing. Orders of
    customers without one are dropped, or kept once with ``keep_unlisted``. With ``hot``
    customer ids the join is salted on ``order_id``."""
    how = "left" if keep_unlisted else "inner"
    if hot is None:
        return orders.join(listings, "customer_id", how)
    return salted_join(orders, listings, "customer_id", hot, ["order_id"], how)
