"""A table written in numbered versions with commit markers.

Used where a result is replaced step by step (one file day, one micro-batch) and
must survive a stop: version ``n`` is written in full under ``v=<n>``, then a
marker for ``n`` is written. Readers use the highest committed version, so a step
interrupted before its marker is simply redone, and redoing a committed step
rewrites the same version with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version``, commit it, and return it read back."""
        df.write.mode("overwrite").parquet(self._version_path(version))
        marker = self.spark.createDataFrame([(version,)], "version bigint")
        marker.write.mode("overwrite").json(f"{self.path}/_commits/v={version:012d}")
        return self.read(version)

    def latest(self, below: int | None = None) -> int | None:
        """The highest committed version (lower than ``below`` when given), or None."""
        try:
            commits = self.spark.read.schema("version bigint").json(f"{self.path}/_commits")
        except AnalysisException:
            return None
        if below is not None:
            commits = commits.filter(F.col("version") < below)
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._version_path(version))
