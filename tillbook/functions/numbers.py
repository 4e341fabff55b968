"""Money: exact decimal arithmetic inside, doubles at the edges.

Sums are computed in ``MONEY`` so they do not depend on partitioning or row
order, then rounded half-even (banker's rounding) and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.text import strip_ws

# Exact money for sums: 28 integer digits, 10 decimals.
MONEY = T.DecimalType(38, 10)
# Operands whose products have exactly the digits of MONEY.
_QTY, _PRICE = T.DecimalType(10, 0), T.DecimalType(27, 10)
_TIMES, _AMOUNT = T.DecimalType(8, 0), T.DecimalType(29, 10)


def price_or_null(c: Column) -> Column:
    """A price with NaN made null, since ``NaN >= 0`` is true in Spark."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def exact_line_gross(qty: Column, price: Column) -> Column:
    """qty times price without binary rounding; null when either is null. Factors too large for
    that are multiplied as doubles. An infinite product, or one of 10^28 or more, is null."""
    exact = qty.try_cast(_QTY) * price.try_cast(_PRICE)
    return F.coalesce(exact.cast(MONEY), (qty.cast("double") * price).try_cast(MONEY))


def times(amount: Column, n: Column) -> Column:
    """An exact amount taken ``n`` times with all its decimals; amounts of 10^19 or more are
    multiplied as doubles."""
    exact = amount.try_cast(_AMOUNT) * n.try_cast(_TIMES)
    return F.coalesce(exact.cast(MONEY), (amount.cast("double") * n).try_cast(MONEY))


# A plain decimal number: optional sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(c: Column) -> Column:
    """Amount text as an exact decimal: surrounding white space removed, then a
    decimal number with optional sign and exponent (``-1e1`` is -10). Anything
    else (``error``, ``n/a``, empty, ``NaN``, ``inf``, decimal commas, digit
    separators) is null, and so is an amount of 10^28 or more."""
    return _parsed(c, MONEY)


def parse_number(c: Column) -> Column:
    """Amount text, read as ``parse_amount`` does, as the nearest double of any size."""
    return _parsed(c, T.DoubleType())


def _parsed(c: Column, kind: T.DataType) -> Column:
    s = strip_ws(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast(kind))


def fill_zero(c: Column) -> Column:
    """Missing amounts count as zero."""
    return F.coalesce(c, F.lit(0).cast(MONEY))


def round_money(c: Column, scale: int = 2) -> Column:
    """Half-even rounding, kept exact."""
    return F.bround(c, scale)


def plain_text(c: Column) -> Column:
    """A double in plain digits, never with an exponent: as few digits as read back to the same
    value, at least one of them after the point (``-7.5``, ``-5.0``, ``-12345678.0``)."""

    def rounded(digits: int) -> Column:
        return F.format_string(f"%.{digits - 1}e", c)

    # 15 digits hold every shorter number exactly; some doubles need 16 or 17
    text = F.coalesce(*[F.when(rounded(n).cast("double") == c, rounded(n)) for n in (15, 16)], rounded(17))
    digits = F.regexp_replace(F.regexp_replace(text, r"^-|\.|e.*$", ""), "0+$", "")
    exponent = F.regexp_extract(text, r"e(.*)$", 1).try_cast("int")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    whole = F.when(exponent >= 0, F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")))
    rest = F.when(exponent >= 0, F.substring(digits, exponent + 2, F.length(digits))).otherwise(
        F.concat(F.repeat(F.lit("0"), -exponent - 1), digits)
    )
    plain = F.concat(sign, F.coalesce(whole, F.lit("0")), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c.cast("string")).when(c.isNotNull(), plain)


def money_text(c: Column, scale: int = 2) -> Column:
    """Fixed decimals for export: ``136.80``, ``0.00``, ``-4.75``; no grouping, no exponent."""
    return F.bround(c.cast(MONEY), scale).cast(T.DecimalType(38, scale)).cast("string")
