"""Activity flags typed by hand, turned into booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.text import strip_ws

# Spellings read as true once stripped and lower-cased; everything else is false.
TRUE_SPELLINGS = ("1", "true", "yes", "y", "t")


def normalize_bool(c: Column, data_type: T.DataType | None = None) -> Column:
    """Boolean from a flag column.

    Text (the default) is stripped of surrounding white space, lower-cased and
    true when it is one of ``TRUE_SPELLINGS``. Booleans pass through, numbers are
    true when non-zero and not NaN. Null is always false.
    """
    if isinstance(data_type, T.BooleanType):
        value = c
    elif isinstance(data_type, T.NumericType):
        value = (c != 0) & ~F.isnan(c.cast("double"))
    else:
        value = F.lower(strip_ws(c.cast("string"))).isin(*TRUE_SPELLINGS)
    return F.coalesce(value, F.lit(False))
