"""The JSON-lines order feed: parse each line under the declared order schema and set
aside every line that does not fit it.

Lines are parsed in the JVM into Spark's ``VARIANT`` type, which keeps each
value's JSON type, so checks are exact: a quoted number, a decimal comma or a
fraction where an integer is declared is a type mismatch, not a coercion.
A line is accepted when it is exactly one JSON object (surrounding white space
allowed) and every declared field, where present and not null, has its type:

- ``order_id``, ``customer_id``, ``channel``, ``created_at``, ``payment_status``: strings
- ``items``: an array whose elements are objects or null, with ``qty`` an integer,
  ``sku`` a string and ``unit_price`` any number.

Unknown fields are ignored and missing ones are null; ``{}`` is an all-null record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import strip_ws
from tillbook.schemas import ORDER
from tillbook.session import cut_lineage
from tillbook.sinks.files import write_table
from tillbook.sources.files import read_feed_files
from tillbook.sources.tables import SalesTables

TEXT_FIELDS = ("order_id", "customer_id", "channel", "created_at", "payment_status")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type_of(v: Column, path: str) -> Column:
    """JSON type of a member (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for null); null when the member is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def _is_text(t: Column) -> Column:
    return _absent_or_null(t) | (t == "STRING")


def _is_integer(t: Column) -> Column:
    return _absent_or_null(t) | t.isin(*_INTEGER_TYPES)


def _is_number(t: Column) -> Column:
    return _is_integer(t) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _item_ok(e: Column) -> Column:
    t = F.schema_of_variant(e)
    fields_ok = (
        _is_integer(_type_of(e, "$.qty"))
        & _is_text(_type_of(e, "$.sku"))
        & _is_number(_type_of(e, "$.unit_price"))
    )
    return (t == "VOID") | (t.startswith("OBJECT<") & fields_ok)


# Appended after a line when testing that it holds exactly one JSON value.
_SENTINEL = "end-of-line:5e1f09"


def _single_value(line: Column) -> Column:
    """The line parsed as JSON when it holds exactly one value, else null.

    The parser stops after the first complete value, ignoring anything after it, so
    the line is parsed inside ``[<line>, <sentinel>]``: text after the value either
    breaks that array or changes its length or last element."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"' + _SENTINEL + '"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with ``reason`` (null when accepted) and the parsed value ``v``.

    The line is parsed once, in its own projection, and the checks run inside a
    one-row generator over it. A filter on ``reason`` then stays above the generator;
    pushed into the scan instead, it would repeat the parse once per reference to
    ``v`` in the checks."""
    parsed = feed.select("file_name", "line_no", "line", _single_value(F.col("line")).alias("v"))
    v = F.col("v")
    top = F.schema_of_variant(v)
    items_t = _type_of(v, "$.items")
    items = F.try_variant_get(v, "$.items", "array<variant>")
    types_ok = F.lit(True)
    for f in TEXT_FIELDS:
        types_ok = types_ok & _is_text(_type_of(v, f"$.{f}"))
    types_ok = (
        types_ok
        & (_absent_or_null(items_t) | items_t.startswith("ARRAY<"))
        & F.coalesce(F.forall(items, _item_ok), F.lit(True))
    )
    reason = (
        F.when(strip_ws(F.coalesce(F.col("line"), F.lit(""))) == "", "blank line")
        .when(v.isNull(), "malformed JSON")
        .when(~top.startswith("OBJECT<"), "not an object")
        .when(~types_ok, "wrong type")
    )
    checked = F.inline(F.array(F.struct(v.alias("v"), reason.alias("reason"))))
    return parsed.select("file_name", "line_no", "line", checked)


def _records(classified: DataFrame) -> DataFrame:
    v = F.col("v")
    return classified.select(
        *[F.variant_get(v, f"$.{f}", "string").alias(f) for f in TEXT_FIELDS],
        F.variant_get(v, "$.items", ORDER["items"].dataType.simpleString()).alias("items"),
        F.col("file_name").alias("source_file"),
        (F.col("line_no") - 1).cast("bigint").alias("record_pos"),
    )


def ingest_feed(feed: DataFrame, parse_once: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted records with the columns of ``order_records``, quarantined lines with
    ``file_name, line_no, line, reason``). Every line lands in exactly one of them. Each of the two
    parses the feed when it is used; with ``parse_once``, the parsed lines are stored first."""
    classified = cut_lineage(classify_lines(feed)) if parse_once else classify_lines(feed)
    accepted = _records(classified.filter(F.col("reason").isNull()))
    quarantined = classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return accepted, quarantined


def order_feed_ingest(tables: SalesTables) -> DataFrame:
    return ingest_feed(tables.feed)[0]


def order_feed_quarantine(tables: SalesTables) -> DataFrame:
    return ingest_feed(tables.feed)[1]


def run_feed_ingest(spark: SparkSession, feed_dir: str, out_dir: str, pattern: str = "*.jsonl") -> tuple[int, int]:
    """Parse every feed file under ``feed_dir`` and replace two tables under ``out_dir``:
    ``order_records`` (accepted lines, as order records) and ``quarantine`` (the other
    lines with their reason). Returns (accepted, quarantined) line counts, read from the
    written tables. A file Spark cannot read fails the run with its path."""
    accepted, quarantined = ingest_feed(read_feed_files(spark, feed_dir, pattern))
    write_table(accepted, f"{out_dir}/order_records")
    write_table(quarantined, f"{out_dir}/quarantine")
    return (
        spark.read.parquet(f"{out_dir}/order_records").count(),
        spark.read.parquet(f"{out_dir}/quarantine").count(),
    )
