"""Data-quality reports: what the dirty inputs do to the job, made visible.

Each report explains rows that would otherwise vanish silently or inflate
sums: repeated order ids and customers, refunds and customers without a
match, lines lost to prices, late files, unreadable times and status spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import file_date, order_date
from tillbook.functions.flags import normalize_bool
from tillbook.functions.numbers import parse_number
from tillbook.functions.text import strip_ws
from tillbook.operators.compare import table_shape as table_shape_of
from tillbook.operators.compare import union_batches
from tillbook.operators.lines import PAID, null_price, rejected_price, valid_price
from tillbook.plans.records import distinct_records
from tillbook.sources.tables import INPUT_TABLES, SalesTables


def _is_paid():
    return F.coalesce(F.col("payment_status") == F.lit(PAID), F.lit(False))


def duplicate_order_records(tables: SalesTables) -> DataFrame:
    """Order ids sent as two or more records, with their files and differing versions."""
    content = F.struct("customer_id", "channel", "created_at", "payment_status", "items")
    recs = distinct_records(
        tables.orders.filter(F.col("order_id").isNotNull()),
        ["order_id", "customer_id", "channel", "created_at", "payment_status", "items"],
    )
    return (
        recs.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(content).alias("versions"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter(F.col("records") >= 2)
    )


def duplicate_customers(tables: SalesTables) -> DataFrame:
    """Customer ids listed more than once, whether cities or flags disagree."""
    flag = normalize_bool(F.col("is_active"), tables.customers.schema["is_active"].dataType)
    return (
        tables.customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("city").alias("cities"),
            (F.min(flag) != F.max(flag)).alias("flag_conflict"),
            (F.count_distinct(F.struct("customer_id", "city", "is_active")) == 1).alias("same_rows"),
        )
        .filter(F.col("listings") >= 2)
    )


def refund_amount_issues(tables: SalesTables) -> DataFrame:
    """Refund rows whose amount the summary cannot take at face value: unreadable text
    (counted as 0), zero, or positive (which raises net revenue instead of lowering it).
    Columns ``order_id, amount, created_at, issue``, repeats kept."""
    amount = parse_number(F.col("amount"))
    issue = (
        F.when(amount.isNull(), "unreadable")
        .when(amount == 0, "zero")
        .when(amount > 0, "positive")
    )
    return tables.refunds.select("order_id", "amount", "created_at", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def orphan_refunds(tables: SalesTables) -> DataFrame:
    """Refund rows whose order id is null or matches no order record of any status. Rows
    without an id pass around the join, which would send them all to one task."""
    known = tables.orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    refunds = tables.refunds.select("order_id", "amount", "created_at")
    unmatched = refunds.filter(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti")
    return unmatched.union(refunds.filter(F.col("order_id").isNull()))


def unknown_customer_orders(tables: SalesTables) -> DataFrame:
    """Customer ids used by order records but missing from the customer list. Orders are
    counted per customer first, so the anti-join sees one row per customer id."""
    per_customer = tables.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(_is_paid()).alias("paid_records"),
        F.count_distinct("order_id").alias("orders"),
    )
    listed = tables.customers.select("customer_id").distinct()
    return per_customer.join(listed, "customer_id", "left_anti").select(
        "customer_id", "records", "paid_records", "orders"
    )


def line_reconciliation(tables: SalesTables) -> DataFrame:
    """Per daily file, how paid item lines split into valid, rejected and null-priced.
    Lines are counted inside each record's array, without exploding it."""
    items = F.col("items")
    paid = _is_paid()

    def count_lines(pred):
        return F.when(paid, F.coalesce(F.size(F.filter(items, pred)), F.lit(0))).otherwise(0)

    per_record = tables.orders.select(
        "source_file",
        paid.alias("paid"),
        (paid & (items.isNull() | (F.size(items) == 0))).alias("paid_empty"),
        F.when(paid, F.coalesce(F.size(items), F.lit(0))).otherwise(0).alias("lines"),
        count_lines(lambda x: valid_price(x["unit_price"])).alias("valid"),
        count_lines(lambda x: F.coalesce(rejected_price(x["unit_price"]), F.lit(False))).alias("rejected"),
        count_lines(lambda x: null_price(x["unit_price"])).alias("null_price"),
    )
    return per_record.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("paid").alias("paid_records"),
        F.count_if("paid_empty").alias("paid_empty"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("valid").cast("bigint").alias("valid_lines"),
        F.sum("rejected").cast("bigint").alias("rejected_lines"),
        F.sum("null_price").cast("bigint").alias("null_price_lines"),
    )


def late_arrivals(tables: SalesTables) -> DataFrame:
    """Records that arrived in a later day's file than their order date."""
    recs = distinct_records(tables.orders, ["order_id", "created_at"])
    dated = recs.select(
        "order_id",
        "source_file",
        "record_pos",
        order_date(F.col("created_at")).alias("order_date"),
        file_date(F.col("source_file")).alias("file_date"),
    )
    return dated.filter(F.col("order_date") < F.col("file_date")).withColumn(
        "days_late", F.datediff("file_date", "order_date").cast("int")
    )


def invalid_created_at(tables: SalesTables) -> DataFrame:
    """Order time texts the job cannot read, with how often each occurs."""
    bad = tables.orders.filter(
        F.col("created_at").isNotNull() & order_date(F.col("created_at")).isNull()
    )
    return bad.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(_is_paid()).alias("paid_records")
    )


def status_profile(tables: SalesTables) -> DataFrame:
    """Counts per raw payment status, and whether the exact paid filter keeps it."""
    return tables.orders.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("order_id").alias("orders"),
        F.first(_is_paid()).alias("counted"),
    )


def table_shape(tables: SalesTables) -> DataFrame:
    """Row and top-level column counts of each input table."""
    return union_batches([table_shape_of(tables.by_name(name), name) for name in INPUT_TABLES])


def column_null_profile(tables: SalesTables) -> DataFrame:
    """Nulls and blank texts for every top-level column of every input table, one
    aggregate pass per table."""
    parts = []
    for name in INPUT_TABLES:
        df = tables.by_name(name)
        stats = []
        for field in df.schema.fields:
            c = F.col(field.name)
            if field.dataType.typeName() == "string":
                blanks = F.count_if(strip_ws(c) == "")
            else:
                blanks = F.lit(0).cast("bigint")
            stats.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.count_if(c.isNull()).alias("nulls"),
                    blanks.alias("blanks"),
                )
            )
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*stats).alias("cols"))
        parts.append(
            row.select(F.lit(name).alias("table_name"), "rows", F.explode("cols").alias("c")).select(
                "table_name", "c.column_name", "rows", "c.nulls", "c.blanks"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

