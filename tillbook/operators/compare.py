"""Set operations: union of batches, and comparisons of two results with and without keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a batch is null there."""
    if not batches:
        raise ValueError("no batches to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """``table_name, n_rows, n_cols`` of one DataFrame, in one aggregate."""
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
    )


def count_differences(
    left: DataFrame, right: DataFrame, left_copies: str = "left_copies", right_copies: str = "right_copies"
) -> DataFrame:
    """Each distinct row that the two sides hold a different number of times, with both numbers.

    No key is needed: rows are the same when all columns are equal, null equal to null only (and NaN to
    NaN). Copies are counted within each task before rows are shuffled, so frequent rows don't gather in
    one. Fails when the two sides do not have the same columns and types."""
    if left.dtypes != right.dtypes:
        raise ValueError(f"schemas differ: {left.dtypes} vs {right.dtypes}")

    def marked(df: DataFrame, side: int) -> DataFrame:
        return df.select("*", F.lit(1 - side).alias(left_copies), F.lit(side).alias(right_copies))

    counts = marked(left, 0).unionAll(marked(right, 1)).groupBy(*left.columns).agg(
        F.sum(left_copies).alias(left_copies), F.sum(right_copies).alias(right_copies)
    )
    return counts.where(F.col(left_copies) != F.col(right_copies))


def diff_tables(
    left: DataFrame, right: DataFrame, keys: Sequence[str], atol: float = 0.01
) -> DataFrame:
    """Rows whose keys are on one side only, or whose values differ: ``keys``, ``in_left``,
    ``in_right``, ``differing`` (names of the differing value columns, in column order;
    empty when on one side only). Keys match null to null and must be unique per side.
    Floating and decimal values differ when they are more than ``atol`` apart, compared as
    decimals of ten places where they fit; other values when not equal.
    Fails when the two sides do not have the same columns and types."""
    if left.dtypes != right.dtypes:
        raise ValueError(f"schemas differ: {left.dtypes} vs {right.dtypes}")
    values = [c for c in left.columns if c not in keys]
    fractional = {f.name for f in left.schema.fields if isinstance(f.dataType, (T.FractionalType))}
    l = left.select(*keys, *[F.col(c).alias("l_" + c) for c in values], F.lit(True).alias("in_left"))
    r = right.select(
        *[F.col(k).alias("r_" + k) for k in keys],
        *[F.col(c).alias("r_" + c) for c in values],
        F.lit(True).alias("in_right"),
    )
    joined = l.join(r, [l[k].eqNullSafe(r["r_" + k]) for k in keys], "full_outer")
    both = F.col("in_left").isNotNull() & F.col("in_right").isNotNull()
    exact = T.DecimalType(38, 10)

    def differs(c: str):
        a, b = F.col("l_" + c), F.col("r_" + c)
        if c not in fractional:
            return ~a.eqNullSafe(b)
        gap = F.abs(a.try_cast(exact) - b.try_cast(exact)) > F.lit(atol).cast(exact)
        gap = F.coalesce(gap, F.abs(a - b) > F.lit(atol), ~a.eqNullSafe(b))
        return F.when(a.isNull() & b.isNull(), False).when(a.isNull() | b.isNull(), True).otherwise(gap)

    names = F.array_compact(F.array(*[F.when(both & differs(c), F.lit(c)) for c in values]))
    out = joined.select(
        *[F.coalesce(F.col(k), F.col("r_" + k)).alias(k) for k in keys],
        F.coalesce(F.col("in_left"), F.lit(False)).alias("in_left"),
        F.coalesce(F.col("in_right"), F.lit(False)).alias("in_right"),
        names.alias("differing"),
    )
    return out.filter(~(F.col("in_left") & F.col("in_right")) | (F.size("differing") > 0))
