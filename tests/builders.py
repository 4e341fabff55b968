"""Small hand-built inputs for tests. All ids, cities and amounts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import CUSTOMER_RECORD, ORDER_RECORD, REFUND_RECORD
from tillbook.sources.tables import SalesTables


def order(order_id, customer_id, created_at, items, status="paid", channel="web", file_day=1, pos=0):
    """One order record; items are (qty, sku, unit_price) triples or None."""
    its = None if items is None else [None if i is None else {"qty": i[0], "sku": i[1], "unit_price": i[2]} for i in items]
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "channel": channel,
        "created_at": created_at,
        "payment_status": status,
        "items": its,
        "source_file": f"in/orders_2025-03-{file_day:02d}.json",
        "record_pos": pos,
    }


def tables(spark: SparkSession, orders, customers=(), refunds=()) -> SalesTables:
    o = spark.createDataFrame(list(orders), ORDER_RECORD)
    c = spark.createDataFrame(list(customers), CUSTOMER_RECORD)
    r = spark.createDataFrame(list(refunds), REFUND_RECORD)
    return SalesTables.of(spark, orders=o, customers=c, refunds=r)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
