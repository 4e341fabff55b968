"""A log of how each day's run changed the daily sales that earlier runs had published.

The run of a file day sums all records up to that day. Summing everything again for every day would
take longer with each one. Instead, an order moves a total only when its winning line changes: the
old line's amounts are taken off their group and the new line's are added. These movements are
stored by run day; earlier winners and totals are read from what earlier runs stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import name_date, order_date
from tillbook.functions.numbers import MONEY, fill_zero, round_money, times
from tillbook.operators.customers import active_customers, listing_counts
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import join_refunds
from tillbook.operators.orders import WINNER_COLUMNS, WINNER_ORDER, line_candidates, winner_key, winners_as_orders
from tillbook.operators.refunds import refund_totals
from tillbook.sources.tables import SalesTables

KEYS = ["date", "city", "channel"]
_LOG = (
    "run_day date, date date, city string, channel string, orders_before long, orders_after long, items_before long, "
    "items_after long, gross_before_eur double, gross_after_eur double, net_before_eur double, net_after_eur double"
)
_SUMS = ["rows", "orders", "items", "n_items", "gross", "n_gross", "refunds"]


def winner_movements(winners: DataFrame) -> DataFrame:
    """From the best line of each order and run day (``run_day``, null for earlier runs), the lines that
    enter (``sign`` 1) and leave (-1) the totals, with the run day on which they do."""
    rows = winners.withColumn("row", F.struct(winner_key().alias("rank"), F.struct(*WINNER_COLUMNS).alias("line")))
    so_far = Window.partitionBy("order_id").orderBy(F.col("run_day").asc_nulls_first())
    best = rows.select("run_day", F.min("row").over(so_far).alias("best"), "order_id")
    moved = best.withColumn("before", F.lag("best").over(so_far)).where(
        F.col("run_day").isNotNull() & (F.col("before").isNull() | (F.col("best.rank") < F.col("before.rank")))
    )
    lines = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(row)["line"].alias("line")) for sign, row in ((1, "best"), (-1, "before"))])
    return moved.select("run_day", F.inline(lines)).where("line is not null").select("run_day", "sign", "line.*")


def group_movements(moved: DataFrame, listings: DataFrame, refunds: DataFrame) -> DataFrame:
    """What each run day adds to the exact sums of each (date, city, channel)."""
    orders = join_refunds(winners_as_orders(moved, ["run_day", "sign"]), refunds)

    def signed(c: Column) -> Column:
        return F.sum(F.col("sign") * c)

    def amount(c: str) -> Column:
        return F.sum(F.when(F.col("sign") > 0, fill_zero(F.col(c))).otherwise(-fill_zero(F.col(c))).cast(MONEY)).alias(c)

    per_customer = orders.groupBy("run_day", "customer_id", order_date(F.col("created_at")).alias("date"), "channel").agg(
        signed(F.lit(1)).alias("rows"),
        signed(F.col("order_id").isNotNull().cast("int")).alias("orders"),
        signed(F.coalesce("items_sold", F.lit(0))).alias("items"),
        signed(F.col("items_sold").isNotNull().cast("int")).alias("n_items"),
        signed(F.col("gross_exact").isNotNull().cast("int")).alias("n_gross"),
        amount("gross_exact"),
        amount("refunds_exact"),
    )
    n = F.col("listings")
    return per_customer.join(listings, "customer_id").groupBy("run_day", *KEYS).agg(
        F.sum("rows").alias("rows"),
        F.sum("orders").alias("orders"),
        F.sum(F.col("items") * n).alias("items"),
        F.sum("n_items").alias("n_items"),
        F.sum(times(F.col("gross_exact"), n)).alias("gross"),
        F.sum("n_gross").alias("n_gross"),
        F.sum(times(F.col("refunds_exact"), n)).alias("refunds"),
    )


def changes(movements: DataFrame) -> DataFrame:
    """The published figures of each group before and after each run day that changed them."""
    so_far = Window.partitionBy(*KEYS).orderBy(F.col("run_day").asc_nulls_first())
    totals = movements.select("run_day", *KEYS, *[F.sum(c).over(so_far).alias(c) for c in _SUMS])
    gross, refunds = round_money(F.col("gross").cast(MONEY)), round_money(F.col("refunds").cast(MONEY))
    gross = F.when(F.col("n_gross") > 0, gross)
    after = F.when(
        F.col("rows") > 0,
        F.struct(
            F.col("orders").alias("orders"),
            F.when(F.col("n_items") > 0, F.col("items")).alias("items"),
            gross.cast("double").alias("gross"),
            (gross + refunds).cast("double").alias("net"),
        ),
    )
    steps = totals.select("run_day", *KEYS, after.alias("after")).withColumn("before", F.lag("after").over(so_far))
    names = {"orders": "orders_{}", "items": "items_{}", "gross": "gross_{}_eur", "net": "net_{}_eur"}
    return steps.where(F.col("run_day").isNotNull() & ~F.col("after").eqNullSafe(F.col("before"))).select(
        "run_day", *KEYS, *[F.col(side)[c].alias(name.format(side)) for c, name in names.items() for side in ("before", "after")]
    )


def update_revisions(tables: SalesTables, folder: str) -> DataFrame:
    """Run the file days later than the last one that ``folder`` holds, and return the whole log:
    ``run_day, date, city, channel``, and the orders, items, gross and net of that group before and after.

    Records without a file day belong to the first run. Records that arrive for a day already run
    count with the next one. The run days taken together are written as one folder each of winners,
    movements and log, and listed last; a stop before that only repeats them, and running a day again
    adds nothing. Customers and refunds are taken as complete."""
    spark = tables.spark
    taken_schema = "run int, last_day date"
    spark.createDataFrame([], taken_schema).write.mode("append").parquet(f"{folder}/runs")
    run, last_day = spark.read.parquet(f"{folder}/runs").agg(F.max("run"), F.max("last_day")).first()
    day = name_date(F.col("source_file"))
    first_new, newest = tables.orders.where(F.lit(True) if last_day is None else day > F.lit(last_day)).agg(F.min(day), F.max(day)).first()

    def earlier(name: str) -> DataFrame | None:
        return None if run is None else spark.read.parquet(*[f"{folder}/{name}/run={i}" for i in range(run + 1)])

    if newest is not None:
        this = 0 if run is None else run + 1
        run_day = F.greatest(F.coalesce(day, F.lit(first_new)), F.lit(first_new)).alias("run_day")
        placed = tables.orders.select("*", run_day)
        candidates = line_candidates(placed, carried=["run_day"])
        columns = [c for c in WINNER_COLUMNS if c != "order_id"]
        firsts = keep_first(candidates, ["order_id", "run_day"], WINNER_ORDER, columns).where("not no_line")
        firsts.write.mode("overwrite").parquet(f"{folder}/winners/run={this}")
        winners = spark.read.parquet(f"{folder}/winners/run={this}")
        if (known := earlier("winners")) is not None:
            before = keep_first(known, ["order_id"], WINNER_ORDER, columns).withColumn("run_day", F.lit(None).cast("date"))
            winners = winners.unionByName(before.join(winners.select("order_id").distinct(), "order_id", "left_semi"))
        listings = listing_counts(active_customers(tables.customers))
        moved = group_movements(winner_movements(winners), listings, refund_totals(tables.refunds))
        moved.write.mode("overwrite").parquet(f"{folder}/movements/run={this}")
        movements = spark.read.parquet(f"{folder}/movements/run={this}")
        if (known := earlier("movements")) is not None:
            sums = known.groupBy(*KEYS).agg(*[F.sum(c).cast(movements.schema[c].dataType).alias(c) for c in _SUMS])
            movements = movements.unionByName(sums.withColumn("run_day", F.lit(None).cast("date")))
        changes(movements).write.mode("overwrite").parquet(f"{folder}/log/run={this}")
        spark.createDataFrame([(this, newest)], taken_schema).write.mode("append").parquet(f"{folder}/runs")
        run = this
    return spark.createDataFrame([], _LOG) if run is None else earlier("log")
