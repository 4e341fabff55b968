"""The customer list: activity flags normalized, ids and cities kept as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.flags import normalize_bool
from tillbook.operators.dedup import keep_first
from tillbook.rules import BusinessRules


def normalize_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, city, is_active`` with the flag as a boolean; one row per input row."""
    flag_type = customers.schema["is_active"].dataType
    return customers.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("city").cast("string").alias("city"),
        normalize_bool(F.col("is_active"), flag_type).alias("is_active"),
    )


def active_customers(customers: DataFrame) -> DataFrame:
    """Listings of active customers, ``customer_id, city``; a customer listed twice
    stays twice, as the job multiplies sums by listings."""
    return (
        normalize_customers(customers)
        .filter(F.col("is_active"))
        .select("customer_id", "city")
    )


def counted_customers(customers: DataFrame, rules: BusinessRules) -> DataFrame:
    """Listings, ``customer_id, city``, of the customers whose orders count under ``rules``."""
    if rules.exclude_inactive_customers:
        return active_customers(customers)
    return normalize_customers(customers).select("customer_id", "city")


def first_listings(listings: DataFrame) -> DataFrame:
    """Each customer's first listing, by file name and position in the file, as
    ``customer_id, city, is_active``."""
    return keep_first(listings, ["customer_id"], ["source_file", "record_pos"], ["city", "is_active"])


def listing_counts(active: DataFrame) -> DataFrame:
    """``customer_id, city, listings``: how often each active (customer, city) pair is
    listed. Joining on this instead of the raw listings keeps distinct counts exact
    while sums are weighted by ``listings``."""
    return active.groupBy("customer_id", "city").agg(F.count(F.lit(1)).alias("listings"))
