"""Refund rows: amount text coerced to an exact number, totals per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import fill_zero, parse_amount


def coerce_refunds(refunds: DataFrame) -> DataFrame:
    """``order_id, created_at, amount_exact`` (decimal, null when unreadable)."""
    return refunds.select(
        "order_id", "created_at", parse_amount(F.col("amount")).alias("amount_exact")
    )


def refund_totals(refunds: DataFrame) -> DataFrame:
    """``order_id, refund_rows, refunds_exact`` per order id value (null is one group):
    all rows counted, unreadable amounts as 0, no dedup or sign check. Partial
    aggregation runs before the shuffle on ``order_id``."""
    return coerce_refunds(refunds).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refund_rows"),
        F.sum(fill_zero(F.col("amount_exact"))).alias("refunds_exact"),
    )
