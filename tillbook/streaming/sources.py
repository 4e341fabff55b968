"""Streaming readers under the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schemas import FEED_LINE, ORDER_RECORD, REFUND_RECORD


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files under ``folder`` (a path or glob) as a stream, oldest first,
    ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(folder)
    )


def order_record_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return file_stream(spark, folder, ORDER_RECORD, files_per_batch)


def refund_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return file_stream(spark, folder, REFUND_RECORD, files_per_batch)


def feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return file_stream(spark, folder, FEED_LINE, files_per_batch)
