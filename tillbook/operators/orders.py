"""From order records to one row per order.

Ordering of records within an order id: ``created_at`` as raw text (nulls
last), then ``source_file``, then ``record_pos``. Two grains:

- ``line`` (the job's historical rule): deduplicate item lines, so an order
  keeps one valid line, the first of its first record that has one.
- ``order``: keep the first paid record and count all of its valid lines.

Both are computed per record with array functions and then reduced with one
aggregate on ``order_id``; records are never exploded for this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import exact_line_gross
from tillbook.operators.dedup import keep_first
from tillbook.operators.lines import filter_paid, items_totals, valid_items
from tillbook.rules import DEFAULT_RULES, BusinessRules

RECORD_ORDER = ("created_at", "source_file", "record_pos")
GRAINS = ("line", "order")


def first_records(
    records: DataFrame, payload: list[str] | None = None, extra: dict | None = None
) -> DataFrame:
    """The first record per ``order_id`` (null ids form one group); ``extra`` aggregates
    (name to column) are computed over all records of the id in the same pass."""
    return keep_first(records, ["order_id"], RECORD_ORDER, payload, extra)


WINNER_ORDER = ("no_line",) + RECORD_ORDER + ("pos",)
WINNER_COLUMNS = [
    "order_id",
    "customer_id",
    "channel",
    "created_at",
    "source_file",
    "record_pos",
    "no_line",
    "pos",
    "qty",
    "unit_price",
]


def line_candidates(
    orders: DataFrame, rules: BusinessRules = DEFAULT_RULES, carried: Sequence[str] = ()
) -> DataFrame:
    """Per paid record, its first valid line with the full ordering key (``WINNER_COLUMNS``), after the
    ``carried`` columns.
    A record without a valid line is kept with ``no_line`` set, which sorts it after
    every record that has one; filtering it out here instead would make Spark evaluate
    the array expression twice (once in the pushed-down filter)."""
    line = F.get(valid_items(F.col("items"), not rules.exclude_negative_prices), 0)
    per_record = filter_paid(orders, rules.payment_status).select(
        *carried, "order_id", "customer_id", "channel", *RECORD_ORDER, line.alias("line")
    )
    return per_record.select(
        *carried,
        "order_id",
        "customer_id",
        "channel",
        *RECORD_ORDER,
        F.col("line").isNull().alias("no_line"),
        F.col("line.pos").alias("pos"),
        F.col("line.qty").alias("qty"),
        F.col("line.unit_price").alias("unit_price"),
    )


def line_winners(candidates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The winning line per order id (and per value of the ``per`` columns, which come first) among candidate lines (or among earlier winners and
    new candidates: the rule is associative, so winners can be merged batch by batch).
    Orders none of whose records has a valid line are dropped."""
    first = keep_first(
        candidates, [*per, "order_id"], WINNER_ORDER, [c for c in WINNER_COLUMNS if c != "order_id"]
    )
    return first.filter(~F.col("no_line"))


def winner_key(prefix: str = "") -> Column:
    """The ordering key of a winner row as a comparable struct (nulls last)."""
    created = F.col(prefix + "created_at")
    return F.struct(
        F.col(prefix + "no_line"),
        created.isNull(),
        created,
        *[F.col(prefix + c) for c in ("source_file", "record_pos", "pos")],
    )


def winners_as_orders(winners: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Winner lines as order rows: the ``carried`` columns, then ``order_id, customer_id, channel,
    created_at, items_sold, gross_revenue_eur, gross_exact``."""
    return winners.select(
        *carried,
        "order_id",
        "customer_id",
        "channel",
        "created_at",
        F.col("qty").alias("items_sold"),
        (F.col("qty") * F.col("unit_price")).alias("gross_revenue_eur"),
        exact_line_gross(F.col("qty"), F.col("unit_price")).alias("gross_exact"),
    )


def line_grain_orders(orders: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per order id, its first valid line over all paid records.

    Columns ``order_id, customer_id, channel, created_at, items_sold, gross_revenue_eur,
    gross_exact``; ``items_sold`` is that line's qty and the gross its qty times price.
    """
    return winners_as_orders(line_winners(line_candidates(orders, rules)))


def order_grain_orders(orders: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per order id, all valid lines of its first paid record; no row when that record
    has none (a later copy is never used instead)."""
    per_record = filter_paid(orders, rules.payment_status).select(
        *RECORD_ORDER,
        "order_id",
        "customer_id",
        "channel",
        items_totals(valid_items(F.col("items"), not rules.exclude_negative_prices)).alias("t"),
    )
    first = first_records(per_record, ["customer_id", "channel", "created_at", "t"])
    return first.filter(F.col("t.n") > 0).select(
        "order_id",
        "customer_id",
        "channel",
        "created_at",
        F.col("t.qty").alias("items_sold"),
        F.col("t.gross").alias("gross_revenue_eur"),
        F.col("t.gross_exact").alias("gross_exact"),
    )


def first_paid_records(orders: DataFrame) -> DataFrame:
    """The first paid record of each order id, with its valid lines as ``lines``
    (array of ``pos, qty, sku, unit_price``)."""
    per_record = filter_paid(orders).select(
        *RECORD_ORDER,
        "order_id",
        "customer_id",
        "channel",
        valid_items(F.col("items")).alias("lines"),
    )
    return first_records(
        per_record,
        ["customer_id", "channel", "created_at", "source_file", "record_pos", "lines"],
    )


def deduplicated_orders(
    orders: DataFrame, grain: str = "line", rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    if grain == "line":
        return line_grain_orders(orders, rules)
    if grain == "order":
        return order_grain_orders(orders, rules)
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
