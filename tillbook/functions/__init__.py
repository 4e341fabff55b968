"""Column expressions: each takes and returns a ``Column`` and runs natively in the JVM."""

from tillbook.functions.dates import (
    day_key,
    file_date,
    lenient_date,
    order_date,
    order_hour,
    order_timestamp,
)
from tillbook.functions.flags import normalize_bool
from tillbook.functions.numbers import (
    MONEY,
    fill_zero,
    money_text,
    parse_amount,
    price_or_null,
    round_money,
)
from tillbook.functions.text import csv_field, csv_line, strip_ws

__all__ = [
    "MONEY",
    "csv_field",
    "csv_line",
    "day_key",
    "file_date",
    "fill_zero",
    "lenient_date",
    "money_text",
    "normalize_bool",
    "order_date",
    "order_hour",
    "order_timestamp",
    "parse_amount",
    "price_or_null",
    "round_money",
    "strip_ws",
]
