"""Readers: the input tables, and raw daily files (JSON orders, CSV lists, JSON-lines feed)."""

from tillbook.sources.tables import SalesTables, read_table

__all__ = ["SalesTables", "read_table"]
