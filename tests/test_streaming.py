"""Streaming and incremental runs end equal to the batch reports, also across a stop
and restart. Inputs are small records built here; all values are made up."""

import os

import pytest

from tests.builders import order, tables
from tillbook.plans import incremental, sales
from tillbook.schemas import ORDER_RECORD
from tillbook.streaming import queries
from tillbook.streaming.sources import order_record_stream

ORDERS = [
    order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0), (1, "S2", -1.0)], file_day=1, pos=0),
    order("B", "C2", "2025-03-01 11:00:00", [(1, "S3", 4.0)], channel="app", file_day=1, pos=1),
    order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0)], file_day=2, pos=0),
    order("C", "C1", "2025-03-02", [(3, "S4", 2.5)], file_day=2, pos=1),
    order("B", "C2", "2025-02-27 09:00:00", [(5, "S3", 4.0)], channel="web", file_day=3, pos=0),
    order("D", "C3", None, [(1, "S5", 9.0), (1, "S6", None)], file_day=3, pos=1),
    order(None, "C1", "2025-03-03 08:00:00", [(1, "S7", 1.0)], file_day=3, pos=2),
]
CUSTOMERS = [("C1", "Lyon", "yes"), ("C2", "Nice", "1"), ("C2", "Nice", "true"), ("C3", None, "t")]
REFUNDS = [("A", "-2.00", None), ("B", "-1,00", None), ("B", "-0.50", None), ("X", "-3", None)]


def _stage(spark, rows, schema, folder, days):
    for i, day in enumerate(days):
        part = [r for r in rows if r["source_file"].endswith(f"-{day:02d}.json")]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/{i:05d}")


def _sorted(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def batch(spark):
    return tables(spark, ORDERS, CUSTOMERS, REFUNDS)


def test_daily_sales_stream_survives_restart(spark, scratch, batch):
    src = f"{scratch}/src"
    _stage(spark, ORDERS, ORDER_RECORD, src, [1, 2])
    args = (batch.customers, batch.refunds, f"{scratch}/out", f"{scratch}/ckpt")
    queries.start_daily_city_sales(order_record_stream(spark, f"{src}/*"), *args)
    _stage(spark, ORDERS, ORDER_RECORD, f"{scratch}/late", [3])
    os.rename(f"{scratch}/late/00000", f"{src}/00002")
    queries.start_daily_city_sales(order_record_stream(spark, f"{src}/*"), *args)
    got = queries.latest_summary(spark, f"{scratch}/out")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in sales.daily_city_sales(batch).collect()]


def test_rejects_and_dedup_streams(spark, scratch, batch):
    src = f"{scratch}/src"
    _stage(spark, ORDERS, ORDER_RECORD, src, [1, 2, 3])
    queries.start_rejected_items(order_record_stream(spark, f"{src}/*"), f"{scratch}/rej", f"{scratch}/c1")
    assert _sorted(spark.read.parquet(f"{scratch}/rej")) == _sorted(sales.rejected_items(batch))
    queries.start_order_dedup(order_record_stream(spark, f"{src}/*"), f"{scratch}/dd", f"{scratch}/c2")
    got = {r.order_id: (r.source_file[-7:-5], r.record_pos) for r in spark.read.parquet(f"{scratch}/dd").collect()}
    assert got == {"A": ("01", 0), "B": ("01", 1), "C": ("02", 1), "D": ("03", 1)}


def test_merge_by_day_resumes_and_is_idempotent(spark, scratch, batch):
    target = f"{scratch}/target"
    first_two = tables(spark, [r for r in ORDERS if not r["source_file"].endswith("03.json")], CUSTOMERS)
    incremental.merge_orders_by_day(first_two, target)
    got = incremental.merge_orders_by_day(batch, target)
    assert _sorted(got) == _sorted(sales.orders_clean(batch))
    again = incremental.merge_orders_by_day(batch, target)
    assert _sorted(again) == _sorted(got)


def test_merge_stores_all_new_days_in_one_pass(spark, scratch, batch):
    incremental.merge_orders_by_day(batch, scratch)
    assert len(os.listdir(f"{scratch}/winners/parts")) == 1


def test_merge_takes_late_days_and_files_without_a_day(spark, scratch, batch):
    target = f"{scratch}/target"
    undated = {**ORDERS[0], "order_id": "U", "source_file": "/in/extra.json"}
    every = [*ORDERS, undated]
    for days in (("03.json", "extra.json"), ("01.json", "03.json"), ("02.json", "01.json")):
        some = [r for r in every if r["source_file"].endswith(days)]
        got = incremental.merge_orders_by_day(tables(spark, some, CUSTOMERS), target)
    assert _sorted(got) == _sorted(sales.orders_clean(tables(spark, every, CUSTOMERS)))


def test_day_range_replaces_only_its_dates(spark, scratch, batch):
    full = sales.daily_city_sales(batch)
    part = incremental.daily_sales_day_range(batch, "2025-03-03", "2025-03-03")
    assert {r.date.isoformat() if r.date else None for r in part.collect()} == {"2025-02-27", None, "2025-03-03"}
    table, files = f"{scratch}/summary", f"{scratch}/daily"
    incremental.replace_summary_dates(full, table, files)
    incremental.replace_summary_dates(part, table, files)
    days = sorted(os.listdir(files))
    assert days == [f"daily_summary_{d}.csv" for d in ("20250227", "20250301", "20250302", "20250303")]


def test_day_range_prunes_day_partitions(spark, scratch, batch):
    path = f"{scratch}/records"
    incremental.write_records_by_day(batch.orders, path)
    stored = spark.read.parquet(path)
    subset = incremental.records_of_days(stored, "2025-03-02", "2025-03-02")
    plan = subset._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_day" in plan
    assert sorted(r.order_id or "" for r in subset.collect()) == ["A", "C"]


def test_feed_stream_restart_is_exactly_once(spark, scratch):
    from tillbook.plans.feed import ingest_feed
    from tillbook.schemas import FEED_LINE
    from tillbook.streaming.sources import feed_stream

    # made-up feed lines over two files
    lines = [
        ("f/orders_2025-03-01.jsonl", 1, '{"order_id": "O1", "items": [{"qty": 1, "sku": "S", "unit_price": 2}]}'),
        ("f/orders_2025-03-01.jsonl", 2, "not json"),
        ("f/orders_2025-03-02.jsonl", 1, '{"order_id": "O2"}'),
        ("f/orders_2025-03-02.jsonl", 2, ""),
    ]
    src = f"{scratch}/src"
    spark.createDataFrame(lines[:2], FEED_LINE).coalesce(1).write.parquet(f"{src}/00000")
    args = (f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/ckpt")
    queries.start_feed_ingest(feed_stream(spark, f"{src}/*"), *args)
    spark.createDataFrame(lines[2:], FEED_LINE).coalesce(1).write.parquet(f"{src}/00001")
    queries.start_feed_ingest(feed_stream(spark, f"{src}/*"), *args)
    accepted, quarantined = ingest_feed(spark.createDataFrame(lines, FEED_LINE))
    assert _sorted(spark.read.parquet(f"{scratch}/ok").drop("batch")) == _sorted(accepted)
    assert _sorted(spark.read.parquet(f"{scratch}/bad").drop("batch")) == _sorted(quarantined)


def test_rejects_and_dedup_streams_across_restart(spark, scratch, batch):
    src = f"{scratch}/src"
    _stage(spark, ORDERS, ORDER_RECORD, src, [1])
    rej = (f"{scratch}/rej", f"{scratch}/c1")
    dd = (f"{scratch}/dd", f"{scratch}/c2")
    queries.start_rejected_items(order_record_stream(spark, f"{src}/*"), *rej)
    queries.start_order_dedup(order_record_stream(spark, f"{src}/*"), *dd)
    _stage(spark, ORDERS, ORDER_RECORD, f"{scratch}/late", [2, 3])
    for name in sorted(os.listdir(f"{scratch}/late")):
        os.rename(f"{scratch}/late/{name}", f"{src}/{int(name) + 1:05d}")
    queries.start_rejected_items(order_record_stream(spark, f"{src}/*"), *rej)
    queries.start_order_dedup(order_record_stream(spark, f"{src}/*"), *dd)
    assert _sorted(spark.read.parquet(rej[0])) == _sorted(sales.rejected_items(batch))
    ids = [r.order_id for r in spark.read.parquet(dd[0]).collect()]
    assert sorted(ids) == ["A", "B", "C", "D"]


def test_daily_sales_batch_stores_only_its_own_orders(spark, scratch, batch):
    _stage(spark, ORDERS, ORDER_RECORD, f"{scratch}/src", [1, 2, 3])
    stream = order_record_stream(spark, f"{scratch}/src/*")
    queries.start_daily_city_sales(stream, batch.customers, batch.refunds, f"{scratch}/out", f"{scratch}/ckpt")
    stored = spark.read.parquet(f"{scratch}/out/lines")
    assert sorted((r.batch, r.order_id or "") for r in stored.collect()) == [(0, "A"), (0, "B"), (1, "A"), (1, "C"), (2, ""), (2, "B"), (2, "D")]
    beaten = spark.read.parquet(f"{scratch}/out/beaten")
    assert sorted((r.order_id, r.of_batch) for r in beaten.collect()) == [("A", 1), ("B", 0)]


def test_dedup_keeps_ids_alone_between_batches(spark, scratch, batch):
    _stage(spark, ORDERS, ORDER_RECORD, f"{scratch}/src", [1, 2, 3])
    queries.start_order_dedup(order_record_stream(spark, f"{scratch}/src/*"), f"{scratch}/dd", f"{scratch}/ckpt")
    assert not os.path.exists(f"{scratch}/ckpt/state")
    seen = spark.read.parquet(f"{scratch}/ckpt/seen")
    assert seen.columns == ["order_id", "batch"]
    assert sorted((r.batch, r.order_id) for r in seen.collect()) == [(0, "A"), (0, "B"), (1, "C"), (2, "D")]
