"""Command line: run the daily job, or write one report.

    spark-submit -m tillbook job --tables /data/sales --out /out/sales
    spark-submit -m tillbook job --orders /raw/orders --customers /raw/customers.csv \\
        --refunds /raw/refunds.csv --first-day 2025-03-01 --last-day 2025-03-31 --out /out/sales
    spark-submit -m tillbook report daily_city_sales --tables /data/sales --out /out/daily.parquet

The session comes from ``spark-submit`` (or ``python -m tillbook`` with PySpark
installed); ``spark.checkpoint.dir`` must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillbook import reports
from tillbook.plans import job
from tillbook.session import apply_recommended_conf
from tillbook.sources.tables import SalesTables


def _report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("job", help="run the daily job and print its stage counts")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--tables", help="folder of input Parquet tables")
    run.add_argument("--orders", help="folder of daily JSON order files")
    run.add_argument("--customers", help="customer list CSV")
    run.add_argument("--refunds", help="refund list CSV")
    run.add_argument("--first-day")
    run.add_argument("--last-day")
    run.add_argument("--grain", choices=["line", "order"], default="line")
    one = sub.add_parser("report", help="write one report as Parquet")
    one.add_argument("name", choices=_report_names())
    one.add_argument("--tables", required=True, help="folder of input Parquet tables")
    one.add_argument("--out", required=True, help="output Parquet folder (replaced)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tillbook").config("spark.ui.enabled", "false").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "job":
        if args.tables:
            tables = SalesTables(spark, args.tables)
        elif args.orders and args.customers and args.refunds:
            tables = job.tables_from_files(
                spark, args.orders, args.customers, args.refunds, args.first_day, args.last_day
            )
        else:
            parser.error("give --tables, or --orders, --customers and --refunds")
        result = job.run_sales_job(tables, job.JobOutputs(args.out), args.grain)
        result.stages.show(truncate=False)
        print(f"orders_clean rows without an order date: {result.unparsed_order_dates}")
    else:
        getattr(reports, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
