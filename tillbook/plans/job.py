"""The whole daily job: read inputs, set aside rejects, build ``orders_clean`` and the
daily summary, write every output, and return row counts per stage.

Shared intermediate results are checkpointed into the cluster's shared folder
(``spark.checkpoint.dir``) so each is computed once, lineage stays short and a
lost executor costs a re-read of checkpoint files rather than a recomputation
from the raw inputs.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import order_date
from tillbook.operators.customers import counted_customers, listing_counts
from tillbook.operators.joins import hot_keys, join_customers, join_refunds
from tillbook.operators.lines import null_price, rejected_price, valid_price
from tillbook.operators.orders import deduplicated_orders
from tillbook.operators.ordering import sort_rows
from tillbook.operators.refunds import refund_totals
from tillbook.operators.summary import city_channel_totals, finish_money
from tillbook.plans.exports import ALL_DATES_FILE, write_all_dates_file, write_daily_files
from tillbook.plans.sales import rejects_in_order
from tillbook.rules import DEFAULT_RULES, BusinessRules
from tillbook.schemas import ORDERS_CLEAN_COLUMNS, SUMMARY_COLUMNS
from tillbook.session import cut_lineage
from tillbook.sinks.files import write_rejects, write_table
from tillbook.sources.files import read_csv_text, read_daily_orders
from tillbook.sources.tables import SalesTables

log = logging.getLogger(__name__)


@dataclass
class JobOutputs:
    """Where the job writes, and the summary CSV format (separator, decimals of money, encoding).
    Every output is replaced on each run (daily files: only the days the run produces)."""

    root: str
    summary_sep: str = ";"
    money_scale: int = 2
    encoding: str = "UTF-8"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects_items.csv"

    @property
    def orders_clean(self) -> str:
        return f"{self.root}/tables/orders_clean"

    @property
    def daily_city_sales(self) -> str:
        return f"{self.root}/tables/daily_city_sales"

    @property
    def daily_files(self) -> str:
        return f"{self.root}/daily_summary"

    @property
    def all_file(self) -> str:
        return f"{self.root}/{ALL_DATES_FILE}"


def tables_from_files(
    spark: SparkSession,
    orders_dir: str,
    customers_csv: str,
    refunds_csv: str,
    first_day: dt.date | str | None = None,
    last_day: dt.date | str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> SalesTables:
    """Inputs from raw files: daily JSON order files under a declared nested schema
    (missing days skipped), customer and refund lists as text. Fails naming the path
    when the customer or refund list, or every order file, is missing."""
    customers = read_csv_text(spark, customers_csv, ["customer_id", "city", "is_active"], sep, encoding)
    refunds = read_csv_text(spark, refunds_csv, ["order_id", "amount", "created_at"], sep, encoding)
    orders = read_daily_orders(spark, orders_dir, first_day, last_day)
    return SalesTables.of(spark, orders=orders, customers=customers, refunds=refunds)


@dataclass
class JobResult:
    """``stages``: ``stage, rows_in, rows_out`` per stage. ``unparsed_order_dates``: rows
    of ``orders_clean`` whose ``created_at`` gave no date."""

    stages: DataFrame
    unparsed_order_dates: int


def line_stage_counts(orders: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> dict[str, int]:
    """Counts of the first stages in one aggregate pass over the records, counting lines
    inside each record's array instead of exploding it."""
    items = F.col("items")
    negative_valid = not rules.exclude_negative_prices
    paid = F.coalesce(F.col("payment_status") == F.lit(rules.payment_status), F.lit(False))

    def lines(pred=None):
        arr = items if pred is None else F.filter(items, pred)
        return F.sum(F.when(paid, F.coalesce(F.size(arr), F.lit(0))).otherwise(0))

    row = orders.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(paid).alias("paid"),
        lines().alias("lines"),
        lines(lambda x: valid_price(x["unit_price"], negative_valid)).alias("valid"),
        lines(
            lambda x: F.coalesce(rejected_price(x["unit_price"]), F.lit(False)) & F.lit(not negative_valid)
        ).alias("rejected"),
        lines(lambda x: null_price(x["unit_price"])).alias("null_price"),
    ).first()
    return {k: int(row[k] or 0) for k in row.asDict()}


def run_sales_job(
    tables: SalesTables, outputs: JobOutputs, grain: str = "line", rules: BusinessRules = DEFAULT_RULES
) -> JobResult:
    """Run the job end to end under the given business rules; see ``JobResult``.

    Counts of written outputs are read back from the written tables (file metadata and
    one column), so the pipeline itself runs once."""
    spark = tables.spark
    orders = tables.orders
    counts = line_stage_counts(orders, rules)
    write_rejects(rejects_in_order(orders, rules), outputs.rejects)

    deduped = cut_lineage(
        join_refunds(deduplicated_orders(orders, grain, rules), refund_totals(tables.refunds)).withColumn(
            "order_date", order_date(F.col("created_at"))
        )
    )
    listings = counted_customers(tables.customers, rules)
    keep_unlisted = not rules.exclude_inactive_customers
    hot = hot_keys(deduped.select("customer_id"), "customer_id")
    clean_orders = join_customers(deduped, listings, hot, keep_unlisted)
    write_table(clean_orders.select(*ORDERS_CLEAN_COLUMNS), outputs.orders_clean)

    summary = sort_rows(
        finish_money(city_channel_totals(deduped, listing_counts(listings), ["order_date"], keep_unlisted))
        .withColumnRenamed("order_date", "date")
        .select(*SUMMARY_COLUMNS),
        ["date", "city", "channel"],
    )
    # by date, as partial reruns replace single dates of this table
    write_table(summary, outputs.daily_city_sales, partition_by=["date"])
    written = spark.read.schema(summary.schema).parquet(outputs.daily_city_sales).select(*SUMMARY_COLUMNS)
    fmt = (outputs.summary_sep, outputs.money_scale, outputs.encoding)
    write_daily_files(written, outputs.daily_files, *fmt)
    write_all_dates_file(written, outputs.root, *fmt)

    listed = tables.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    after_match = (
        deduped.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .join(listed, "customer_id", "left")
        .agg(
            F.sum("orders").alias("kept"),
            F.sum(F.col("orders") * F.coalesce(F.col("n"), F.lit(1))).alias("rows"),
        )
        .first()
    )
    kept, matched = int(after_match["kept"] or 0), int(after_match["rows"] or 0)
    clean = spark.read.parquet(outputs.orders_clean).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("order_date").isNull()).alias("unparsed")
    ).first()
    clean_rows, unparsed = int(clean["rows"]), int(clean["unparsed"])
    summary_rows = written.count()
    stages = [
        ("paid_filter", counts["records"], counts["paid"]),
        ("explode", counts["paid"], counts["lines"]),
        ("price_split", counts["lines"], counts["valid"]),
        ("rejected", counts["lines"], counts["rejected"]),
        ("null_price", counts["lines"], counts["null_price"]),
        ("dedup", counts["valid"], kept),
        ("active_filter", matched, clean_rows),
        ("summary", clean_rows, summary_rows),
    ]
    log.info("orders_clean rows without an order date: %d", unparsed)
    return JobResult(
        spark.createDataFrame(stages, "stage string, rows_in bigint, rows_out bigint"), unparsed
    )
