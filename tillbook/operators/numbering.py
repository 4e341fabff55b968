"""Consecutive row numbers without funnelling rows through one task.

``number_rows`` is ``zipWithIndex`` in DataFrame form: the input is
checkpointed into the shared folder (so its partitions are fixed even if an
executor is lost and work is recomputed), each partition's rows are counted,
the counts become offsets (one row per partition, a proven-small table that is
broadcast), and each row gets its partition's offset plus its index inside the
partition, read from ``monotonically_increasing_id``. Row order follows the
partition order, so a globally sorted input is numbered in sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import cut_lineage

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row index


def number_rows(df: DataFrame, name: str = "row_no", start: int = 1) -> DataFrame:
    """``df`` with a bigint column ``name`` numbering its rows ``start, start+1, ...``."""
    fixed = cut_lineage(df)
    tagged = fixed.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_id"), _PARTITION_SHIFT)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + index + F.lit(start)).cast("bigint"))
        .drop("_id", "_part", "_off")
    )
