"""How the daily sales differ from those of the older single-machine script, before the switch.

The older rules, where they differ: a line without a price counts, with gross 0; a paid record without
items counts as one line; a missing quantity is 0; a customer whose activity flag is missing is active.
After deduplication, lines without an order id, customer id, channel or time are dropped, and so are
summary groups without a date or city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import order_date
from tillbook.functions.numbers import MONEY, exact_line_gross, price_or_null, round_money
from tillbook.operators.compare import count_differences
from tillbook.operators.customers import active_customers, listing_counts
from tillbook.operators.joins import hot_keys, join_customers, join_refunds
from tillbook.operators.lines import filter_paid
from tillbook.operators.orders import RECORD_ORDER, deduplicated_orders, line_winners
from tillbook.operators.refunds import refund_totals
from tillbook.operators.summary import city_channel_totals, finish_money
from tillbook.plans.sales import daily_city_sales
from tillbook.schemas import ORDERS_CLEAN_COLUMNS, SUMMARY_COLUMNS
from tillbook.sources.tables import SalesTables

COUNTS = ["orders_count", "unique_customers", "items_sold"]
MONEY_COLUMNS = ["gross_revenue_eur", "refunds_eur", "net_revenue_eur"]


def legacy_active_customers(customers: DataFrame) -> DataFrame:
    """Listings, ``customer_id, city``, of the customers that the older script took as active."""
    unset = F.col("is_active").isNull() | (F.col("is_active").cast("string") == "")
    return active_customers(customers.where(~unset)).unionByName(customers.where(unset).select("customer_id", "city"))


def legacy_orders(orders: DataFrame) -> DataFrame:
    """One line per order under the older rules, before customers are matched; columns as those of
    ``deduplicated_orders`` with ``order_date``."""
    lines = F.transform(
        "items", lambda x, i: F.struct(i.alias("pos"), x["qty"].alias("qty"), price_or_null(x["unit_price"]).alias("unit_price"))
    )
    kept = F.filter(lines, lambda x: x["unit_price"].isNull() | (x["unit_price"] >= 0))
    none = F.struct(F.lit(0).alias("pos"), F.lit(None).cast("long").alias("qty"), F.lit(None).cast("double").alias("unit_price"))
    first = F.when(F.coalesce(F.size("items"), F.lit(0)) > 0, F.get(kept, 0)).otherwise(none)
    candidates = filter_paid(orders).select("order_id", "customer_id", "channel", *RECORD_ORDER, first.alias("line"))
    winners = line_winners(
        candidates.select("order_id", "customer_id", "channel", *RECORD_ORDER, F.col("line").isNull().alias("no_line"), "line.*")
    )
    exact = F.coalesce(exact_line_gross(F.col("qty"), F.col("unit_price")), F.lit(0).cast(MONEY))
    return winners.dropna(subset=["order_id", "customer_id", "channel", "created_at"]).select(
        "order_id",
        "customer_id",
        "channel",
        order_date(F.col("created_at")).alias("order_date"),
        F.coalesce("qty", F.lit(0)).alias("items_sold"),
        exact.alias("gross_exact"),
    )


def legacy_daily_city_sales(tables: SalesTables) -> DataFrame:
    """``daily_city_sales`` under the older rules."""
    orders = join_refunds(legacy_orders(tables.orders), refund_totals(tables.refunds))
    listings = listing_counts(legacy_active_customers(tables.customers))
    totals = city_channel_totals(orders, listings, ["order_date"]).dropna(subset=["order_date", "city"])
    return finish_money(totals).withColumnRenamed("order_date", "date").select(*SUMMARY_COLUMNS)


def legacy_summary_check(tables: SalesTables) -> DataFrame:
    """Groups of the daily summary that only one of the two scripts has, or whose counts differ, or whose
    money differs by more than one cent. The ``_diff`` columns are new minus old, missing values as 0."""
    keys = ["date", "city", "channel"]
    old = legacy_daily_city_sales(tables).withColumn("in_old", F.lit(True)).alias("old")
    new = daily_city_sales(tables).withColumn("in_new", F.lit(True)).alias("new")
    both = new.join(old, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys], "full_outer")

    def difference(c: str, kind: str):
        return F.coalesce(F.col(f"new.{c}").cast(kind), F.lit(0)) - F.coalesce(F.col(f"old.{c}").cast(kind), F.lit(0))

    cents = {c: difference(c, "decimal(36,2)") for c in MONEY_COLUMNS}
    counts = {c: difference(c, "long") for c in COUNTS}
    compared = both.select(
        *[F.coalesce(f"new.{k}", f"old.{k}").alias(k) for k in keys],
        F.coalesce("in_old", F.lit(False)).alias("in_old"),
        F.coalesce("in_new", F.lit(False)).alias("in_new"),
        *[d.alias(f"{c}_diff") for c, d in (counts | cents).items()],
    )
    differs = ~(F.col("in_old") & F.col("in_new"))
    for c in COUNTS:
        differs |= F.col(f"{c}_diff") != 0
    for c in MONEY_COLUMNS:
        differs |= F.abs(f"{c}_diff") > F.lit("0.01").cast("decimal(3,2)")
    return compared.where(differs).withColumns({f"{c}_diff": F.col(f"{c}_diff").cast("double") for c in MONEY_COLUMNS})


def legacy_orders_check(tables: SalesTables) -> DataFrame:
    """Order rows that the new job and the older script hold a different number of times, with both
    numbers. Gross is rounded half-even to cents on both sides."""

    def rows(orders: DataFrame, listings: DataFrame) -> DataFrame:
        joined = join_customers(orders, listings, hot_keys(tables.orders.select("customer_id"), "customer_id"))
        gross = round_money(F.col("gross_exact")).cast("double")
        return joined.withColumn("gross_revenue_eur", gross).select(*ORDERS_CLEAN_COLUMNS)

    new = deduplicated_orders(tables.orders).withColumn("order_date", order_date(F.col("created_at")))
    return count_differences(
        rows(legacy_orders(tables.orders), legacy_active_customers(tables.customers)),
        rows(new, active_customers(tables.customers)),
        "old_copies",
        "new_copies",
    )
