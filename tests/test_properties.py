"""Property test: on generated dirty inputs, the job's main datasets equal their plain-SQL
statements. All generated values are made up."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.oracle import assert_same_rows
from tillbook.plans import sales, sales_sql
from tillbook.sources.tables import SalesTables

TIMES = ["2025-03-01 10:00:00", "2025-03-01 09:00:00", "2025-3-2 8:5:0", "2025-03-02", "2025-02-30",
         "2025-03-03T10:00:00", "", None, "2025-03-31 23:59:59"]
PRICES = [0.0, 2.5, 9.9, 24.9, -7.5, None, float("nan")]
FLAGS = ["yes", "TRUE", " Y ", "1", "0", "maybe", "", None, "\tyes\n"]
AMOUNTS = ["-3.50", "-1e1", " -2.00 ", "error", "", None, "NaN", "5.00", "-3,50"]

item = st.one_of(st.none(), st.tuples(st.sampled_from([1, 2, 0, -1, None]), st.sampled_from(["S1", "S2", None]), st.sampled_from(PRICES)))
record = st.tuples(
    st.sampled_from(["O1", "O2", "O3", "O4", None]),
    st.sampled_from(["C1", "C2", "C3", "c1", None]),
    st.sampled_from(["web", "app", "WEB", None]),
    st.sampled_from(TIMES),
    st.sampled_from(["paid", "paid", "PAID", "pending", None]),
    st.one_of(st.none(), st.lists(item, max_size=3)),
    st.integers(1, 3),
)
customer = st.tuples(st.sampled_from(["C1", "C2", "C3"]), st.sampled_from(["Lyon", "Nice", None, " lyon"]), st.sampled_from(FLAGS))
refund = st.tuples(st.sampled_from(["O1", "O2", "O9", None]), st.sampled_from(AMOUNTS))

ITEM_TYPE = pa.list_(pa.struct([("qty", pa.int64()), ("sku", pa.string()), ("unit_price", pa.float64())]))


def _write(folder, records, customers, refunds):
    rows = []
    for pos, (oid, cid, ch, t, status, items, day) in enumerate(records):
        its = None if items is None else [None if i is None else {"qty": i[0], "sku": i[1], "unit_price": i[2]} for i in items]
        rows.append((oid, cid, ch, t, status, its, f"in/orders_2025-03-{day:02d}.json", pos))
    cols = list(zip(*rows)) if rows else [[]] * 8
    orders = pa.table(
        {
            "order_id": pa.array(cols[0], pa.string()),
            "customer_id": pa.array(cols[1], pa.string()),
            "channel": pa.array(cols[2], pa.string()),
            "created_at": pa.array(cols[3], pa.string()),
            "payment_status": pa.array(cols[4], pa.string()),
            "items": pa.array(cols[5], ITEM_TYPE),
            "source_file": pa.array(cols[6], pa.string()),
            "record_pos": pa.array(cols[7], pa.int64()),
        }
    )
    pq.write_table(orders, f"{folder}/order_records.parquet")
    c = list(zip(*customers)) if customers else [[]] * 3
    pq.write_table(pa.table({n: pa.array(v, pa.string()) for n, v in zip(["customer_id", "city", "is_active"], c)}), f"{folder}/customer_records.parquet")
    r = list(zip(*refunds)) if refunds else [[]] * 2
    pq.write_table(
        pa.table({"order_id": pa.array(r[0], pa.string()), "amount": pa.array(r[1], pa.string()), "created_at": pa.array([None] * len(refunds), pa.string())}),
        f"{folder}/refund_records.parquet",
    )
    feed = pa.table({"file_name": pa.array([], pa.string()), "line_no": pa.array([], pa.int64()), "line": pa.array([], pa.string())})
    pq.write_table(feed, f"{folder}/order_feed.parquet")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    records=st.lists(record, min_size=1, max_size=12),
    customers=st.lists(customer, max_size=5),
    refunds=st.lists(refund, max_size=5),
)
def test_job_datasets_equal_sql(spark, records, customers, refunds):
    folder = tempfile.mkdtemp(prefix="tillbook-prop-")
    _write(folder, records, customers, refunds)
    t = SalesTables(spark, folder)
    for grain, clean_sql, summary_sql in (
        ("line", sales_sql.ORDERS_CLEAN_SQL, sales_sql.DAILY_CITY_SALES_SQL),
        ("order", sales_sql.ORDERS_CLEAN_ORDER_GRAIN_SQL, sales_sql.DAILY_CITY_SALES_ORDER_GRAIN_SQL),
    ):
        assert_same_rows(sales.orders_clean(t, grain), folder, clean_sql)
        assert_same_rows(sales.daily_city_sales(t, grain), folder, summary_sql, ordered=True)
    assert_same_rows(sales.rejected_items(t), folder, sales_sql.REJECTED_ITEMS_SQL)
    assert os.path.isdir(folder)
