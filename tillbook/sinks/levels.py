"""A table that grows by small parts, merged now and then into larger ones.

Each addition is a part of level 0. When a level has ``fan_in`` parts, they are reduced into one part of
the next level. So a reader meets few parts, a number that grows with the logarithm of the additions, and
each row is rewritten once a level. A manifest names the live parts; it is written after them, in one
piece. A run that stops earlier leaves at most a part that no manifest names, and nothing is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MANIFEST = "step long, part string, level int"


class LevelledParts:
    """The parts alone, as (name, level), oldest first; the caller records which are live. ``reduce`` merges
    rows of several parts: its result for all rows must equal its result for parts that it has reduced
    already, as with the smallest row or the sum of each key."""

    def __init__(self, spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame], fan_in: int = 4):
        self.spark, self.path, self.reduce, self.fan_in = spark, path.rstrip("/"), reduce, fan_in

    def write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/parts/{name}")
        return name

    def write_each(self, rows: DataFrame, by: str) -> dict[int, str]:
        """Write a part for every value of the integer column ``by``, all in one pass over ``rows``."""
        name = uuid.uuid4().hex
        rows.write.partitionBy(by).parquet(f"{self.path}/parts/{name}")
        written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/parts/{name}").select(by).distinct()
        return {value: f"{name}/{by}={value}" for (value,) in written.collect()}

    def read_parts(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/parts/{name}" for name in names])

    def merge(self, parts: list[tuple[str, int]]) -> list[tuple[str, int]]:
        """``parts`` with the levels merged that are full."""
        level = 0
        while len(full := [name for name, at in parts if at == level]) >= self.fan_in:
            merged = self.write(self.reduce(self.read_parts(full)))
            level += 1
            parts = [(name, at) for name, at in parts if name not in full] + [(merged, level)]
        return parts


class LevelledTable(LevelledParts):
    """Levelled parts with the manifest that names the live ones."""

    def __init__(self, spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame], fan_in: int = 4):
        super().__init__(spark, path, reduce, fan_in)
        spark.createDataFrame([], _MANIFEST).write.mode("append").parquet(f"{self.path}/manifest")
        rows = spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifest").collect()
        self.step = max((r.step for r in rows), default=0)
        #: Live parts as (name, level), oldest first.
        self.parts = [(r.part, r.level) for r in rows if r.step == self.step]

    def add(self, rows: DataFrame) -> None:
        """Add reduced ``rows``, and merge the levels that are full."""
        self.add_part(self.write(rows))

    def add_part(self, name: str) -> None:
        """Add a part that is written already, and merge the levels that are full."""
        parts = self.merge([*self.parts, (name, 0)])
        manifest = [(self.step + 1, name, at) for name, at in parts]
        self.spark.createDataFrame(manifest, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        self.step, self.parts = self.step + 1, parts

    def read(self) -> DataFrame:
        """All rows, reduced."""
        return self.reduce(self.read_parts([name for name, _ in self.parts]))
