"""Sorting and top-n with explicit null placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending multi-key sort, nulls last."""
    return df.orderBy(*asc_keys(keys))


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total ordering, numbered 1..n in ``rank``.

    Spark plans ``orderBy().limit()`` as a TakeOrderedAndProject: each partition
    keeps its own top n and only those reach the final merge."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).alias(rank), *df.columns)
