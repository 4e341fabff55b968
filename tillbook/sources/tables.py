"""The job's input tables, stored as Parquet under one folder.

``order_records`` holds one row per order record read from a daily order file
(with ``source_file`` and ``record_pos``), ``order_feed`` one row per line of a
JSON-lines feed, ``customer_records`` and ``refund_records`` the lines of the
customer and refund lists, all as text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("order_records", "order_feed", "customer_records", "refund_records")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, ``<tables_dir>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class SalesTables:
    """Lazily opened inputs of one run. Any attribute may also be set to a prepared DataFrame."""

    spark: SparkSession
    tables_dir: str | None = None

    def _read(self, name: str) -> DataFrame:
        if self.tables_dir is None:
            raise ValueError(f"no folder to read {name} from")
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("order_records")

    @cached_property
    def feed(self) -> DataFrame:
        return self._read("order_feed")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customer_records")

    @cached_property
    def refunds(self) -> DataFrame:
        return self._read("refund_records")

    @cached_property
    def customer_listings(self) -> DataFrame:
        """The lines of the dated customer list files, with their file and position."""
        return self._read("customer_listings")

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "SalesTables":
        """Tables from DataFrames: ``orders=``, ``customers=``, ``refunds=``, ``feed=``."""
        tables = cls(spark)
        for name, df in frames.items():
            setattr(tables, name, df)
        return tables

    def by_name(self, name: str) -> DataFrame:
        return {
            "order_records": lambda: self.orders,
            "order_feed": lambda: self.feed,
            "customer_records": lambda: self.customers,
            "refund_records": lambda: self.refunds,
        }[name]()
