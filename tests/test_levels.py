"""A table of levelled parts: few parts, nothing lost when a run stops."""

import pytest
from pyspark.sql import functions as F

from tillbook.sinks.levels import LevelledTable


def _least(rows):
    return rows.groupBy("k").agg(F.min("v").alias("v"))


def test_few_parts_and_no_row_lost(spark, scratch, monkeypatch):
    want = {}
    for i in range(11):
        rows = [(i % 3, 20 - i), (i, i)]
        for k, v in rows:
            want[k] = min(v, want.get(k, v))
        table = LevelledTable(spark, scratch, _least, fan_in=3)  # reopened each time
        if i == 5:  # a run that stops before the manifest is written
            monkeypatch.setattr(table, "spark", None)
            with pytest.raises(AttributeError):
                table.add(_least(spark.createDataFrame([(0, -99)], "k long, v long")))
            table = LevelledTable(spark, scratch, _least, fan_in=3)
        table.add(_least(spark.createDataFrame(rows, "k long, v long")))
    assert sorted(level for _, level in table.parts) == [0, 0, 2]  # 11 = 2 * 1 + 0 * 3 + 1 * 9
    assert {r.k: r.v for r in LevelledTable(spark, scratch, _least, 3).read().collect()} == want
