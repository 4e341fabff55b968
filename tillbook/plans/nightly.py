"""The nightly update: the day's order, feed and customer list files are taken into orders, customer
history and daily sales, all kept as tables in one folder.

A night's files can change dates already summed: by late or resent orders, and by listings that give a
customer's earlier orders another city or let them count at all. Orders are kept as levelled parts, one
a night, so a night rewrites none of the earlier ones, and take their city and activity from the
customer history when they are summed. For each night, the dates are noted that its files change. At the
end of a run the changed dates are summed, once however many nights it caught up on, and replaced in the
summary and its daily files; all other dates stay.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import name_date, order_date
from tillbook.operators.joins import join_refunds
from tillbook.operators.ordering import sort_rows
from tillbook.operators.orders import line_candidates, line_winners, winner_key, winners_as_orders
from tillbook.operators.refunds import refund_totals
from tillbook.operators.summary import finish_money
from tillbook.plans.exports import write_daily_files
from tillbook.plans.feed import ingest_feed
from tillbook.plans.history import add_file_days, customer_versions, last_revision, read_history, version_changes, version_on
from tillbook.schemas import ORDER_RECORD, SUMMARY_COLUMNS
from tillbook.session import cut_lineage
from tillbook.sinks.dated import DatedTable
from tillbook.sinks.levels import LevelledParts
from tillbook.sources.tables import SalesTables

_SUMMARY = (
    "city string, channel string, orders_count long, unique_customers long, items_sold long, "
    "gross_revenue_eur double, refunds_eur double, net_revenue_eur double"
)
_NIGHTS = (
    "night int, file_day date, n_records long, n_lines long, n_listings long, revision int, "
    "parts array<struct<name: string, level: int>>, dates array<date>"
)
_NIGHT = Row("night", "file_day", "n_records", "n_lines", "n_listings", "revision", "parts", "dates")
_PUBLISHED = "night int, part string, dates array<date>"
_PUBLICATION = Row("night", "part", "dates")


def _in_order(day: dt.date | None) -> tuple:
    """Sorts file days, with files that carry none before all others."""
    return day is not None, day


def totals_by_date(orders: DataFrame, history: DataFrame, refunds: DataFrame) -> DataFrame:
    """The daily summary of order winners with their ``date``, each customer taken as in ``history`` on that
    date. Orders are reduced per customer first, so distinct customers are counted exactly without sending
    a customer's many orders to one task."""
    known = winners_as_orders(orders.where("customer_id is not null"), ["date"])
    per_customer = join_refunds(known, refunds).groupBy("customer_id", "date", "channel").agg(
        F.count("order_id").alias("orders_count"),
        *[F.sum(c).alias(c) for c in ("items_sold", "gross_exact", "refunds_exact")],
    )
    seen = per_customer.join(customer_versions(history), "customer_id").withColumn("valid", version_on(F.col("date")))
    active = seen.where("valid.is_active").withColumn("city", F.col("valid.city"))
    sums = [F.sum(c).alias(c) for c in ("orders_count", "items_sold", "gross_exact", "refunds_exact")]
    totals = active.groupBy("date", "city", "channel").agg(F.count("customer_id").alias("unique_customers"), *sums)
    return finish_money(totals).select(*SUMMARY_COLUMNS)


class NightlySales:
    """The tables in ``folder``. Its list of nights says which files are taken in, and which parts hold the
    orders and which revision the customers since; its list of publications says which part holds each
    date's summary. An entry is written after all that it names, so that after a stop the next run goes
    on with the first night or summary left open."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._orders = LevelledParts(spark, f"{self.folder}/orders", line_winners)
        self._summary = DatedTable(spark, f"{self.folder}/daily_city_sales", _SUMMARY)
        self._history = f"{self.folder}/history"
        self._revision = last_revision(spark, self._history)
        # one row per night or run: short lists
        self.nights = self._entries("nights", _NIGHTS)
        self.published = self._entries("published", _PUBLISHED)

    def _entries(self, name: str, schema: str) -> list[Row]:
        self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").orderBy("night").collect()

    def _enter(self, name: str, schema: str, entry: Row) -> None:
        self.spark.createDataFrame([entry], schema).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}")

    @property
    def _parts(self) -> list[tuple[str, int]]:
        return [tuple(part) for part in self.nights[-1].parts] if self.nights else []

    def summary(self) -> DataFrame:
        """Daily sales as last published, sorted by date, city and channel."""
        parts = {date: entry.part for entry in self.published for date in entry.dates}
        return sort_rows(self._summary.read(parts).select(*SUMMARY_COLUMNS), ["date", "city", "channel"])

    def take_in(self, tables: SalesTables) -> None:
        """Take in every file day of ``tables`` that isn't in yet, or is with another number of rows, earliest
        first. ``tables`` may hold all files so far or only new ones.

        The new files are read once and stored by night, however many nights there are to catch up on."""
        sources = {
            "n_records": (tables.orders, "source_file"),
            "n_lines": (tables.feed, "file_name"),
            "n_listings": (tables.customer_listings, "source_file"),
        }
        named = [
            df.groupBy(F.col(name).alias("file")).agg(F.count("*").alias("n")).withColumn("source", F.lit(source))
            for source, (df, name) in sources.items()
        ]
        files = cut_lineage(reduce(DataFrame.unionByName, named).withColumn("day", name_date(F.col("file"))))
        counts = [F.sum(F.when(F.col("source") == source, F.col("n")).otherwise(0)).alias(source) for source in sources]
        found = files.groupBy("day").agg(*counts).collect()  # a row per file day
        taken = {tuple(night)[1:5] for night in self.nights}
        pending = sorted((tuple(row) for row in found if tuple(row) not in taken), key=lambda row: _in_order(row[0]))
        if not pending:
            return
        first = len(self.nights)
        days = self.spark.createDataFrame([(row[0], first + i) for i, row in enumerate(pending)], "of_day date, night int")
        to_take = files.join(F.broadcast(days), F.col("day").eqNullSafe(F.col("of_day"))).select("source", "file", "night")

        def by_night(df: DataFrame, name: str, source: str) -> DataFrame:
            own = to_take.where(F.col("source") == source).select("file", "night")
            return df.join(F.broadcast(own), F.col(name).eqNullSafe(F.col("file"))).drop("file")

        accepted, rejected = ingest_feed(by_night(tables.feed, "file_name", "n_lines").drop("night"), parse_once=True)
        quarantined = rejected.withColumn("file_day", name_date(F.col("file_name"))).write.partitionBy("file_day")
        quarantined.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.folder}/quarantine")
        new = by_night(tables.orders.select(*ORDER_RECORD.names), "source_file", "n_records").unionByName(
            by_night(accepted, "source_file", "n_lines")
        )
        lines = self._orders.write_each(line_winners(line_candidates(new, carried=["night"]), per=["night"]), "night")
        revisions, listed = {}, []
        for night, (file_day, *_, n_listings) in enumerate(pending, first):
            if n_listings:
                self._revision += 1
                listed.append((file_day, self._revision, n_listings))
            revisions[night] = self._revision
        if listed:
            add_file_days(by_night(tables.customer_listings, "source_file", "n_listings"), self._history, listed)
        dates = self._changed_dates(lines, revisions)
        parts = self._parts
        for night, row in enumerate(pending, first):
            parts = parts + [(lines[night], 0)] if night in lines else parts
            if night == first + len(pending) - 1:
                parts = self._orders.merge(parts)
            entry = _NIGHT(night, *row, revisions[night], parts, dates.get(night, []))
            self._enter("nights", _NIGHTS, entry)
            self.nights.append(entry)

    def _changed_dates(self, lines: dict[int, str], revisions: dict[int, int]) -> dict[int, list[dt.date | None]]:
        """The dates whose orders each new night changes, by its order ``lines`` or by the customers whose
        history it revises."""
        kept = [(-1, [name for name, _ in self._parts])] if self._parts else []
        every = [self._orders.read_parts(names).withColumn("night", F.lit(n)) for n, names in kept + [(n, [x]) for n, x in lines.items()]]
        if not every:
            return {}
        # an order's lines by night: at most one for each new night, and those of the few parts kept
        by_night = Window.partitionBy("order_id").orderBy("night", "key")
        best = F.min("key").over(by_night.rowsBetween(Window.unboundedPreceding, -1))
        ranked = reduce(DataFrame.unionByName, every).withColumn("key", winner_key()).withColumn("best", best)
        won = ranked.where(F.col("best").isNull() | (F.col("key") < F.col("best")))
        held = won.select("customer_id", order_date(F.col("created_at")).alias("date"), "night", F.lead("night").over(by_night).alias("until"))
        held = cut_lineage(held.distinct())
        ends = F.explode(F.array("night", "until")).alias("night")
        by_lines = held.select("date", ends).where("night >= 0")
        since = self.nights[-1].revision if self.nights else 0
        numbers = self.spark.createDataFrame([(r, n) for n, r in reversed(revisions.items())], "revision int, revised int")
        numbers = numbers.groupBy("revision").agg(F.min("revised").alias("revised"))
        # revisions of nights left open count for the first night now taken in
        counted = F.greatest("revision", F.lit(min(revisions.values())))
        revised = version_changes(self.spark, self._history, since).withColumn("revision", counted).join(F.broadcast(numbers), "revision")
        seen = held.join(revised, "customer_id").where("night < revised and (until is null or revised < until)")
        placed = [F.struct(v["city"], v["is_active"]) for v in (version_on(F.col("date"), c) for c in ("before", "after"))]
        by_customers = seen.where(F.col("before").isNull() | (placed[0] != placed[1])).select("date", F.col("revised").alias("night"))
        changed = by_lines.unionByName(by_customers).groupBy("night").agg(
            F.collect_set(F.struct("date")).alias("dates")  # as a struct, so that null is kept
        )
        return {row.night: [d.date for d in row.dates] for row in changed.collect()}

    def publish(self, refunds: DataFrame) -> None:
        """Sum the dates whose orders changed since the last publication, and replace them in the summary
        and its daily files. Refunds are taken as complete."""
        since = self.published[-1].night if self.published else -1
        dates = list({date: None for night in self.nights if night.night > since for date in night.dates})
        if not dates:
            return
        part = uuid.uuid4().hex
        orders = self._orders.reduce(self._orders.read_parts([name for name, _ in self._parts]))
        dated = orders.withColumn("date", order_date(F.col("created_at")))
        known = [date for date in dates if date is not None]
        changed = dated.where(F.col("date").isin(known) | F.col("date").isNull() if None in dates else F.col("date").isin(known))
        history = read_history(self.spark, self._history)
        self._summary.add(totals_by_date(changed, history, refund_totals(refunds)), part)
        write_daily_files(self._summary.read(dict.fromkeys(dates, part)), f"{self.folder}/daily_summary", dates=dates)
        entry = _PUBLICATION(self.nights[-1].night, part, dates)
        self._enter("published", _PUBLISHED, entry)
        self.published.append(entry)


def nightly_sales_update(tables: SalesTables, folder: str) -> DataFrame:
    """Take the files of ``tables`` that are new into ``folder``, and return the daily sales."""
    sales = NightlySales(tables.spark, folder)
    sales.take_in(tables)
    sales.publish(tables.refunds)
    return sales.summary()
