"""Order records to item lines: paid filter, explode, flatten, price split.

A paid record has ``payment_status`` exactly equal to the paid status (case and
blanks matter, null is not paid). Each element of ``items`` is one line, with
its 0-based position. A line is *valid* when its price is zero or more,
*rejected* when below zero, and *null-priced* when the price is null or NaN;
the three sets partition the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY, exact_line_gross, price_or_null
from tillbook.rules import DEFAULT_RULES

PAID = DEFAULT_RULES.payment_status


def filter_paid(orders: DataFrame, status: str = PAID) -> DataFrame:
    """Exact, case-sensitive status match; nulls drop out."""
    return orders.filter(F.col("payment_status") == F.lit(status))


def explode_items(
    orders: DataFrame, outer: bool = False, position: str = "item_pos"
) -> DataFrame:
    """One row per element of ``items`` with its 0-based position, repeating the record
    columns. Null or empty lists give no row, or one all-null row with ``outer``."""
    explode = F.posexplode_outer if outer else F.posexplode
    keep = [c for c in orders.columns if c != "items"]
    return orders.select(*keep, explode("items").alias(position, "item"))


def flatten_struct(df: DataFrame, column: str = "item", prefix: str = "item_") -> DataFrame:
    """Struct fields as prefixed columns, in schema order; the struct column is dropped."""
    fields = df.schema[column].dataType.fieldNames()
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, *[F.col(column)[f].alias(prefix + f) for f in fields])


def item_lines(orders: DataFrame, outer: bool = False) -> DataFrame:
    """``explode_items`` then ``flatten_struct``: columns ``item_pos, item_qty, item_sku,
    item_unit_price`` after the record columns."""
    return flatten_struct(explode_items(orders, outer=outer))


def valid_price(price: Column, allow_negative: bool = False) -> Column:
    p = price_or_null(price)
    return p.isNotNull() if allow_negative else p.isNotNull() & (p >= 0)


def rejected_price(price: Column) -> Column:
    return price_or_null(price) < 0


def null_price(price: Column) -> Column:
    return price_or_null(price).isNull()


def price_class(price: Column) -> Column:
    """``valid``, ``rejected`` or ``null_price`` for one line."""
    return (
        F.when(null_price(price), "null_price")
        .when(rejected_price(price), "rejected")
        .otherwise("valid")
    )


def split_by_price(
    lines: DataFrame, price: str = "item_unit_price"
) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) lines; null and NaN prices are in neither."""
    return lines.filter(valid_price(F.col(price))), lines.filter(rejected_price(F.col(price)))


def null_price_lines(lines: DataFrame, price: str = "item_unit_price") -> DataFrame:
    """Lines whose price is null or NaN, with the price reported as null."""
    return lines.filter(null_price(F.col(price))).withColumn(
        price, F.lit(None).cast("double")
    )


def add_line_gross(
    lines: DataFrame, qty: str = "item_qty", price: str = "item_unit_price"
) -> DataFrame:
    """``line_gross`` = qty times price as a double; null when qty is null."""
    return lines.withColumn("line_gross", F.col(qty) * F.col(price))


def valid_items(items: Column, allow_negative: bool = False) -> Column:
    """The valid elements of an items array, each with its position ``pos``; computed
    in place, without exploding the record. ``allow_negative`` counts prices below zero as valid."""
    indexed = F.transform(
        items,
        lambda x, i: F.struct(
            i.alias("pos"),
            x["qty"].alias("qty"),
            x["sku"].alias("sku"),
            x["unit_price"].alias("unit_price"),
        ),
    )
    return F.filter(indexed, lambda x: valid_price(x["unit_price"], allow_negative))


def items_totals(items: Column) -> Column:
    """Struct ``(n, qty, gross, gross_exact)`` over an array of valid items: number of
    lines, sum of qty and of qty times price with nulls skipped (null when all are null)."""
    zero = F.struct(
        F.lit(0).alias("n"),
        F.lit(None).cast("bigint").alias("qty"),
        F.lit(None).cast("double").alias("gross"),
        F.lit(None).cast(MONEY).alias("gross_exact"),
    )

    def add(acc: Column, x: Column) -> Column:
        g = x["qty"] * x["unit_price"]
        ge = exact_line_gross(x["qty"], x["unit_price"])
        return F.struct(
            (acc["n"] + 1).alias("n"),
            F.when(x["qty"].isNull(), acc["qty"])
            .otherwise(F.coalesce(acc["qty"], F.lit(0).cast("bigint")) + x["qty"])
            .alias("qty"),
            F.when(g.isNull(), acc["gross"])
            .otherwise(F.coalesce(acc["gross"], F.lit(0.0)) + g)
            .alias("gross"),
            F.when(ge.isNull(), acc["gross_exact"])
            .otherwise(
                (F.coalesce(acc["gross_exact"], F.lit(0).cast(MONEY)) + ge).cast(MONEY)
            )
            .alias("gross_exact"),
        )

    return F.aggregate(items, zero, add)
