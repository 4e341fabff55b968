"""Deterministic "first row per key".

The first row is the smallest by an explicit ordering (nulls last), so the
result does not depend on how files were packed into partitions. It is computed
as ``min(struct(ordering..., payload))`` in an aggregate rather than a window
(Spark plans it sort-based, since the buffer holds strings): copies of a key
collapse map-side before the shuffle, so a key that holds a large share of the
rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    payload: Sequence[str] | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``keys`` (null keys form their own group): the row with the smallest
    ``order_by`` values, each ascending with nulls last. Returns ``keys`` then ``payload``
    (all other columns by default), then the ``extra`` aggregates (name to column),
    computed over the whole group in the same pass. Rows tied on every ordering column
    must be interchangeable, as exact copies are."""
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    sort_fields = []
    for i, c in enumerate(order_by):
        sort_fields.append(F.col(c).isNull().alias(f"n{i}"))
        sort_fields.append(F.col(c).alias(f"v{i}"))
    packed = F.struct(*sort_fields, F.struct(*[F.col(c) for c in payload]).alias("row"))
    extra = dict(extra or {})
    aggs = [agg.alias(name) for name, agg in extra.items()]
    return df.groupBy(*keys).agg(F.min(packed).alias("_first"), *aggs).select(
        *keys, *[F.col("_first.row")[c].alias(c) for c in payload], *extra
    )
