"""From the revenue of all valid paid lines to the net revenue of the daily summary, step by step.

Each step of the job drops or repeats some lines. The bridge puts a figure in euros on every one of
them, so that a finance team can tell why the two totals differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY, fill_zero, round_money, times
from tillbook.operators.customers import normalize_customers
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import join_refunds
from tillbook.operators.lines import items_totals, valid_items
from tillbook.operators.orders import WINNER_COLUMNS, WINNER_ORDER, line_candidates, winners_as_orders
from tillbook.operators.refunds import refund_totals
from tillbook.sources.tables import SalesTables

CAUSES = (
    "valid_lines",
    "replays",
    "resends",
    "other_lines",
    "unknown_customers",
    "inactive_customers",
    "repeated_listings",
    "refunds",
)


def revenue_bridge(tables: SalesTables) -> DataFrame:
    """One row per step (``CAUSES``): the lines and euros that it adds or takes away, and the revenue
    after it. Steps that change nothing have zeros.

    What is left after each step is summed per order, then per customer, then over all; a step's
    change is the difference of two such sums. Records are reduced to their totals before any shuffle."""
    totals = items_totals(valid_items(F.col("items")))
    records = line_candidates(tables.orders.withColumn("of_record", totals), carried=["of_record"])
    content = [c for c in (*WINNER_COLUMNS, "of_record") if c not in ("source_file", "record_pos")]
    single = keep_first(records, ["source_file", "record_pos"], [], content, {"copies": F.count(F.lit(1))})
    n, amount = F.col("of_record.n"), F.col("of_record.gross_exact")
    per_order = {
        "n_valid": F.sum(n * F.col("copies")),
        "valid": F.sum(times(amount, F.col("copies"))),
        "n_single": F.sum(n),
        "single": F.sum(amount),
    }
    kept = [c for c in (*WINNER_COLUMNS, "of_record") if c != "order_id"]
    first = keep_first(single, ["order_id"], WINNER_ORDER, kept, per_order).where("not no_line")
    orders = join_refunds(winners_as_orders(first, ["of_record", *per_order]), refund_totals(tables.refunds))
    per_customer = orders.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in per_order],
        F.sum(n).alias("n_record"),
        F.sum(amount).alias("record"),
        F.count(F.lit(1)).alias("n_order"),
        F.sum("gross_exact").alias("order"),
        F.sum("refunds_exact").alias("refunds"),
    )
    listings = normalize_customers(tables.customers).groupBy("customer_id").agg(F.count_if("is_active").alias("active"))
    listed = per_customer.join(listings.withColumn("listed", F.lit(True)), "customer_id", "left")
    active = F.coalesce("active", F.lit(0))
    n_order, order = F.col("n_order"), F.col("order")
    left = [
        (F.col("n_valid"), F.col("valid")),
        (F.col("n_single"), F.col("single")),
        (F.col("n_record"), F.col("record")),
        (n_order, order),
        (F.when(F.col("listed"), n_order), F.when(F.col("listed"), order)),
        (F.when(active > 0, n_order), F.when(active > 0, order)),
        (n_order * active, times(order, active)),
    ]
    sums = listed.agg(
        *[F.coalesce(F.sum(lines), F.lit(0)).alias(f"n{k}") for k, (lines, _) in enumerate(left)],
        *[fill_zero(F.sum(euros)).alias(f"eur{k}") for k, (_, euros) in enumerate(left)],
        fill_zero(F.sum(times(F.col("refunds"), active))).alias("refunds"),
    )

    def change(step: int, lines, euros):
        return F.struct(F.lit(step).alias("step"), lines.alias("lines"), euros.cast(MONEY).alias("euros"))

    changes = [change(len(CAUSES), F.lit(0).cast("long"), F.col("refunds"))]
    for k in range(len(left)):
        changes.append(change(k + 1, F.col(f"n{k}"), F.col(f"eur{k}")))
        if k + 1 < len(left):
            changes.append(change(k + 2, -F.col(f"n{k}"), -F.col(f"eur{k}")))
    steps = sums.select(F.inline(F.array(*changes))).groupBy("step").agg(
        F.sum("lines").alias("lines_change"), F.sum("euros").cast(MONEY).alias("euros")
    )
    after = F.sum("euros").over(Window.orderBy("step")).cast(MONEY)  # eight rows
    return steps.select(
        "step",
        F.element_at(F.array(*map(F.lit, CAUSES)), F.col("step")).alias("cause"),
        "lines_change",
        round_money(F.col("euros")).cast("double").alias("amount_eur"),
        round_money(after).cast("double").alias("revenue_after_eur"),
    )
