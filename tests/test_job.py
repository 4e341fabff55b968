"""The whole job from raw files, its written outputs, and the export line formats."""

import glob
import json
import os

import pytest

from tests.builders import order, tables
from tillbook.plans import exports, incremental, job, sales
from tillbook.sources.tables import SalesTables


def _write_inputs(root):
    """Daily JSON order files (day 2 missing), a customer list and a refund list. All
    values are made up; they include a city with a separator, a quote and an accent."""
    days = {
        1: [
            order("O1", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0), (1, "S2", -1.5)]),
            order("O2", "C2", "2025-03-01 11:00:00", [(1, "S3", 4.0)], channel="app"),
            order("O3", "C3", "2025-03-01 12:00:00", [(1, "S3", 4.0)]),
        ],
        3: [
            order("O1", "C1", "2025-03-01 10:00:00", [(2, "S1", 5.0)]),
            order("O4", "C1", "2025-3-3 8:00:0", [(1, "S9", None), (3, "S4", 2.5)]),
            order("O5", "C2", "2025-03-03", [], status="PAID"),
        ],
    }
    os.makedirs(f"{root}/orders/shard0")
    for day, recs in days.items():
        body = [{k: v for k, v in r.items() if k not in ("source_file", "record_pos")} for r in recs]
        with open(f"{root}/orders/shard0/orders_2025-03-{day:02d}.json", "w", encoding="utf-8") as f:
            json.dump(body, f, indent=2)
    with open(f"{root}/customers.csv", "w", encoding="utf-8") as f:
        f.write('customer_id,city,is_active,segment\n')
        f.write('C1,"Saint-Étienne; ""Centre""",yes,a\n')
        f.write("C2,Lyon,0,b\n")
        f.write("C3,,TRUE,c\n")
    with open(f"{root}/refunds.csv", "w", encoding="utf-8") as f:
        f.write("order_id,amount,created_at\n")
        f.write("O1,-2.50,2025-03-05 10:00:00\nO1,error,\nO9,-1,\n")


def _text_lines(pattern):
    out = []
    for path in sorted(glob.glob(pattern)):
        with open(path, encoding="utf-8") as f:
            out.append(f.read().split("\n")[:-1])
    return out


def test_job_from_files(spark, scratch):
    _write_inputs(scratch)
    t = job.tables_from_files(
        spark, f"{scratch}/orders", f"{scratch}/customers.csv", f"{scratch}/refunds.csv",
        "2025-03-01", "2025-03-31",
    )
    outputs = job.JobOutputs(f"{scratch}/out")
    result = job.run_sales_job(t, outputs)
    stages = {r.stage: (r.rows_in, r.rows_out) for r in result.stages.collect()}
    assert stages["paid_filter"] == (6, 5)
    assert stages["explode"] == (5, 7)
    assert stages["price_split"][1] + stages["rejected"][1] + stages["null_price"][1] == 7
    assert stages["dedup"] == (5, 4)
    assert result.unparsed_order_dates == 0

    summary = spark.read.parquet(outputs.daily_city_sales).collect()
    assert sum(r.orders_count for r in summary) == 3

    daily = _text_lines(f"{outputs.daily_files}/daily_summary_????????.csv")
    expected = exports.daily_file_lines(sales.daily_city_sales(t)).orderBy("file_name", "line_no").collect()
    assert [line for f in daily for line in f] == [r.line for r in expected]
    assert daily[0][0] == exports.SUMMARY_HEADER
    assert any('"Saint-Étienne; ""Centre"""' in line for f in daily for line in f)

    (all_lines,) = _text_lines(outputs.all_file)
    assert all_lines == [r.line for r in exports.all_file_lines(sales.daily_city_sales(t)).orderBy("line_no").collect()]

    rejects = _text_lines(f"{outputs.rejects}/part-*.csv")
    data = [line for f in rejects for line in f[1:]]
    want = exports.reject_file_lines(sales.rejected_items(t)).collect()
    assert sorted(data) == sorted(r.line for r in want if r.line_no > 1)
    assert data == ["web,2025-03-01 10:00:00,C1,O1,paid,1,S2,-1.5"]

    again = job.run_sales_job(t, outputs)
    assert sorted(again.stages.collect()) == sorted(result.stages.collect())
    assert sorted(map(repr, spark.read.parquet(outputs.daily_city_sales).collect())) == sorted(map(repr, summary))


def test_missing_inputs_fail_naming_path(spark, scratch):
    _write_inputs(scratch)
    with pytest.raises(FileNotFoundError, match="nope.csv"):
        job.tables_from_files(spark, f"{scratch}/orders", f"{scratch}/nope.csv", f"{scratch}/refunds.csv")
    with pytest.raises(FileNotFoundError, match="orders"):
        job.tables_from_files(
            spark, f"{scratch}/orders", f"{scratch}/customers.csv", f"{scratch}/refunds.csv",
            "2025-04-01", "2025-04-30",
        )


def test_rejects_header_only_when_none(spark, scratch):
    t = tables(spark, [order("A", "C1", "2025-03-01", [(1, "S", 1.0)])])
    from tillbook.sinks.files import write_rejects

    write_rejects(sales.rejected_items(t), f"{scratch}/rej")
    files = _text_lines(f"{scratch}/rej/part-*.csv")
    assert files == [[exports.REJECT_HEADER]]
    lines = exports.reject_file_lines(sales.rejected_items(t)).collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, exports.REJECT_HEADER)]


def test_reject_lines_are_numbered_consecutively(spark, tiny_dir):
    lines = exports.rejects_export(SalesTables(spark, tiny_dir)).collect()
    assert sorted(r.line_no for r in lines) == list(range(1, len(lines) + 1))
    assert len(lines) == sales.rejected_items(SalesTables(spark, tiny_dir)).count() + 1


def test_summary_format_options(spark):
    t = tables(spark, [order("A", "C1", "2025-03-01", [(1, "S", 2.5)])], [("C1", "Lyon, Centre", "1")])
    lines = exports.all_file_lines(sales.daily_city_sales(t), sep=",", scale=3).orderBy("line_no").collect()
    assert lines[0].line.startswith("date,city,channel,")
    assert lines[1].line == '2025-03-01,"Lyon, Centre",web,1,1,1,2.500,0.000,2.500'


def test_partial_rerun_keeps_other_dates_of_the_summary_table(spark, scratch):
    orders = [
        order("A", "C1", "2025-03-01", [(1, "S", 10.0)], file_day=1),
        order("B", "C1", "2025-03-02", [(1, "S", 20.0)], file_day=2),
        order("C", None, None, [(2, "S", 1.0)], file_day=2, pos=1),
    ]
    outputs = job.JobOutputs(f"{scratch}/rerun")
    customers = [("C1", "Lyon", "1")]
    first = job.run_sales_job(tables(spark, orders, customers), outputs)
    stages = {r.stage: (r.rows_in, r.rows_out) for r in first.stages.collect()}
    assert stages["dedup"] == (3, 3) and stages["active_filter"] == (3, 2)
    orders[1]["items"][0]["unit_price"] = 25.0
    changed = incremental.daily_sales_day_range(tables(spark, orders, customers), "2025-03-02", "2025-03-02")
    incremental.replace_summary_dates(changed, outputs.daily_city_sales, outputs.daily_files)
    table = spark.read.parquet(outputs.daily_city_sales)
    assert {(str(r.date), r.gross_revenue_eur) for r in table.collect()} == {("2025-03-01", 10.0), ("2025-03-02", 25.0)}
