"""The heaviest values of a column in bounded memory, by weighted Misra-Gries summaries.

A summary holds a fixed number of counters. When more values turn up, all counters are lowered by the
same amount until the surplus ones reach zero. What a value loses this way is at most the whole weight
divided by the number of counters, however the rows are dealt out and in whatever steps summaries are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = 10_000
_MERGING_TASKS = 16


def _lowered(counters: pd.Series, size: int) -> pd.Series:
    if len(counters) > size:
        counters = counters - counters.nlargest(size + 1).iloc[-1]
    return counters[counters > 0]


def heavy_hitters(rows: DataFrame, value: str, weight: str, counters: int = COUNTERS) -> DataFrame:
    """``value`` and its estimated total ``weight`` for the heaviest values, at most ``2 * counters`` of them.

    Estimates depart from the true sums by at most the sum of all weights, taken as positive, over
    ``counters``; values missing here have sums below that. Positive and negative weights are
    summarised apart. Null values and weights are left out."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {True: pd.Series(dtype="int64"), False: pd.Series(dtype="int64")}
        for batch in batches:
            for positive in held:
                some = batch[(batch["weight"] > 0) == positive]
                sums = some["weight"].abs().groupby(some["value"]).sum()
                held[positive] = _lowered(held[positive].add(sums, fill_value=0).astype("int64"), counters)
        for positive, sums in held.items():
            yield pd.DataFrame({"value": sums.index.astype(object), "weight": sums.to_numpy() * (1 if positive else -1)})

    kind = f"value {rows.schema[value].dataType.simpleString()}, weight long"
    found = rows.select(F.col(value).alias("value"), F.col(weight).cast("long").alias("weight")).dropna()
    for tasks in (None, _MERGING_TASKS, 1):  # each task passes on no more than its counters
        found = (found if tasks is None else found.repartition(tasks)).mapInPandas(summarise, kind)
    return found.groupBy(F.col("value").alias(value)).agg(F.sum("weight").alias(weight))
