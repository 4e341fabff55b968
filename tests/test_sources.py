"""Raw-file readers: declared schemas, positions, missing inputs and unreadable files.
File contents are made up for the test."""

import json
import os

import pytest

from tillbook.sources.files import read_csv_text, read_daily_orders


def test_csv_selected_by_header_name(spark, scratch):
    path = f"{scratch}/customers.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('is_active,extra,customer_id,city\n yes ,x,C1,"Lyon; ""Centre"""\n0,y,C2,\n')
    df = read_csv_text(spark, path, ["customer_id", "city", "is_active"])
    assert df.columns == ["customer_id", "city", "is_active"]
    assert sorted(map(tuple, df.collect()), key=str) == [("C1", 'Lyon; "Centre"', " yes "), ("C2", None, "0")]


def test_csv_missing_column_fails(spark, scratch):
    path = f"{scratch}/refunds.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("order_id,amount\nO1,-1\n")
    with pytest.raises(ValueError, match="created_at"):
        read_csv_text(spark, path, ["order_id", "amount", "created_at"])


def test_daily_orders_positions_and_day_range(spark, scratch):
    os.makedirs(f"{scratch}/orders/a")
    for day in (1, 2, 4):
        recs = [{"order_id": f"O{day}{i}", "items": [{"qty": 1, "sku": "S", "unit_price": 1.0}]} for i in range(3)]
        with open(f"{scratch}/orders/a/orders_2025-03-{day:02d}.json", "w", encoding="utf-8") as f:
            json.dump(recs, f)
    df = read_daily_orders(spark, f"{scratch}/orders", "2025-03-02", "2025-03-31")
    got = sorted((r.source_file.rsplit("/", 1)[1], r.record_pos, r.order_id) for r in df.collect())
    assert got == [
        ("orders_2025-03-02.json", 0, "O20"), ("orders_2025-03-02.json", 1, "O21"), ("orders_2025-03-02.json", 2, "O22"),
        ("orders_2025-03-04.json", 0, "O40"), ("orders_2025-03-04.json", 1, "O41"), ("orders_2025-03-04.json", 2, "O42"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        '[{"order_id": "O1"}',
        '[{"order_id": "O1"}] [{"order_id": "O2"}]',
        '{"order_id": "O1"}',
        '[{"order_id": "O1", "items": [{"qty": "two", "sku": "S", "unit_price": 1.0}]}]',
        " ",
    ],
    ids=["cut off", "second array", "no array", "text quantity", "blank"],
)
def test_unreadable_order_file_fails_naming_it(spark, scratch, text):
    # deliberately broken file contents, made up for the test
    os.makedirs(f"{scratch}/orders")
    with open(f"{scratch}/orders/orders_2025-03-01.json", "w", encoding="utf-8") as f:
        f.write(text)
    with pytest.raises(Exception, match="orders_2025-03-01.json"):
        read_daily_orders(spark, f"{scratch}/orders").collect()
