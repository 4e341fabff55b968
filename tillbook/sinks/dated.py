"""A table kept by date, of which a run replaces whole dates.

Each run adds a part with the new rows of the dates that it changes, and the caller records which part
holds each date now. Nothing is overwritten, so a run that stops before that record leaves only a part
that nobody reads. A reader opens only parts that are in use, and their rows lie in date order, so that it
skips the blocks of dates it doesn't need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DatedTable:
    """``columns`` are those beside ``date``, as a schema string."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.schema = spark, path, f"{columns}, date date, part string"

    def add(self, rows: DataFrame, part: str) -> None:
        """Write ``rows`` as ``part``. A date takes few files, and one with very many rows several tasks."""
        rows.hint("rebalance", "date").sortWithinPartitions("date").write.parquet(f"{self.path}/part={part}")

    def read(self, parts: Mapping[dt.date | None, str], dates: Collection[dt.date | None] | None = None) -> DataFrame:
        """The rows of ``dates`` (all by default), each date from the part named in ``parts``."""
        wanted = {date: part for date, part in parts.items() if dates is None or date in dates}
        if not wanted:
            return self.spark.createDataFrame([], self.schema).drop("part")
        paths = [f"{self.path}/part={part}" for part in sorted(set(wanted.values()))]
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        if dates is not None:  # stated on the date alone, this reaches the file scan
            known = [date for date in wanted if date is not None]
            rows = rows.where(F.col("date").isin(known) | F.col("date").isNull() if None in wanted else F.col("date").isin(known))
        place = F.concat("part", F.lit("/"), F.coalesce(F.col("date").cast("string"), F.lit("")))
        return rows.where(place.isin([f"{part}/{date or ''}" for date, part in wanted.items()])).drop("part")
