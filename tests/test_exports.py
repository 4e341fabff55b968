"""Summary files under their own names, in several encodings, against their manifest."""

import hashlib
import os

import pytest

from tests.builders import order, tables
from tillbook.plans import exports, sales
from tillbook.sinks.named_files import write_named_files

# made-up orders; one city has a separator, an accent and a character outside the basic plane
ORDERS = [
    order("A", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0)]),
    order("B", "C2", "2025-03-01 11:00:00", [(1, "S3", 4.25)], channel="app", pos=1),
    order("C", "C2", "2025-03-02", [(None, "S3", 4.0)], pos=2),
    order("D", "C1", None, [(1, "S3", 1.0)], pos=3),
]
CUSTOMERS = [("C1", "Évry; \U0001f600", "yes"), ("C2", None, "1")]
REFUNDS = [("A", "-2.00", None)]


def test_manifest_describes_the_files(spark, scratch):
    found = {(r.encoding, r.file_name): r for r in exports.export_manifest(tables(spark, ORDERS, CUSTOMERS, REFUNDS), scratch).collect()}
    names = ["daily_summary_20250301.csv", "daily_summary_20250302.csv", "daily_summary_all.csv"]
    assert sorted(found) == [(e, n) for e in ("UTF-16LE", "UTF-8") for n in names]
    assert {e: sorted(os.listdir(f"{scratch}/{e}")) for e in exports.ENCODINGS} == dict.fromkeys(exports.ENCODINGS, names)
    for (encoding, name), row in found.items():
        with open(f"{scratch}/{encoding}/{name}", "rb") as file:
            data = file.read()
        assert (row.size_bytes, row.sha256) == (len(data), hashlib.sha256(data).hexdigest())
        lines = data.decode(encoding).split("\n")
        assert lines[0] == exports.SUMMARY_HEADER and lines[-1] == "" and row.summary_rows == len(lines) - 2
        assert row.net_revenue_eur == {"01": 12.25, "02": 0.0}.get(name[-6:-4], 13.25)
    with open(f"{scratch}/UTF-16LE/{names[0]}", encoding="utf-16-le") as file:
        assert file.read().split("\n")[1] == '2025-03-01;"Évry; \U0001f600";web;1;1;2;10.00;-2.00;8.00'


def test_manifest_of_no_orders(spark, scratch):
    rows = exports.export_manifest(tables(spark, [], CUSTOMERS, REFUNDS), scratch).collect()
    assert [(r.file_name, r.summary_rows, r.net_revenue_eur) for r in rows] == [("daily_summary_all.csv", 0, 0.0)] * 2


def test_files_appear_whole_or_not_at_all(spark, scratch):
    lines = spark.createDataFrame([("a", 2, "two"), ("a", 1, "one"), ("b", 1, "é")], "file_name string, line_no int, line string")
    write_named_files(lines, f"{scratch}/out")
    with pytest.raises(Exception, match="encode"):
        write_named_files(lines.replace("one", "new"), f"{scratch}/out", "ascii")
    assert sorted(os.listdir(f"{scratch}/out")) == ["a", "b"]  # as before, and nothing hidden
    with open(f"{scratch}/out/a", "rb") as file:
        assert file.read() == b"one\ntwo\n"


def test_daily_files_of_other_dates_stay(spark, scratch):
    summary = sales.daily_city_sales(tables(spark, ORDERS, CUSTOMERS))
    exports.write_daily_files(summary, scratch)
    exports.write_daily_files(summary.where("date = '2025-03-02'").withColumn("city", summary.channel), scratch, ",", 0)
    texts = []
    for day in (1, 2):
        with open(f"{scratch}/daily_summary_2025030{day}.csv", encoding="utf-8") as file:
            texts.append(file.read())
    assert "Évry" in texts[0] and texts[1].startswith("date,city") and "2025-03-02,web,web,1,1,,," in texts[1]
