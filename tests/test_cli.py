"""The command line writes a report and runs the job."""

from tillbook.__main__ import main


def test_report_command(spark, tiny_dir, scratch):
    main(["report", "status_profile", "--tables", tiny_dir, "--out", f"{scratch}/status"])
    rows = spark.read.parquet(f"{scratch}/status").collect()
    assert any(r.payment_status == "paid" and r.counted for r in rows)


def test_job_command(spark, tiny_dir, scratch, capsys):
    main(["job", "--tables", tiny_dir, "--out", f"{scratch}/out"])
    printed = capsys.readouterr().out
    assert "paid_filter" in printed and "orders_clean rows without an order date" in printed
    assert spark.read.parquet(f"{scratch}/out/tables/daily_city_sales").count() > 0
