"""Streaming queries. Each ``start_*`` function returns a started ``StreamingQuery``;
with ``until_done`` (the default) it processes everything available and stops, as a
scheduled incremental run does.

Exactly-once output:

- rejected lines and feed output go to Spark's file sink or to folders keyed by
  micro-batch id, overwritten when a batch is replayed;
- refund totals live in Spark's streaming aggregation state;
- order dedup keeps the ids it has passed on beside the checkpoint's own files, by batch;
- the daily summary keeps each batch's order lines by batch too, and is written in committed
  versions (``sinks.versioned``), recomputing only the dates the batch affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import file_date, order_date
from tillbook.functions.numbers import fill_zero, parse_amount
from tillbook.operators.customers import active_customers, listing_counts
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import join_refunds
from tillbook.operators.lines import filter_paid, item_lines, rejected_price
from tillbook.operators.orders import line_candidates, line_winners, winner_key, winners_as_orders
from tillbook.operators.ordering import sort_rows
from tillbook.operators.refunds import refund_totals
from tillbook.operators.summary import city_channel_totals, finish_money
from tillbook.plans.feed import ingest_feed
from tillbook.schemas import REJECT_COLUMNS, SUMMARY_COLUMNS
from tillbook.session import cut_lineage
from tillbook.sinks.versioned import VersionedTable


def _run(writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def start_rejected_items(records: DataFrame, out: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Append each batch's rejected lines (as ``rejected_items``) to Parquet at ``out``."""
    lines = item_lines(filter_paid(records))
    rejects = lines.filter(rejected_price(F.col("item_unit_price"))).select(*REJECT_COLUMNS)
    return _run(rejects.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, until_done)


def start_refund_totals(refunds: DataFrame, out: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Running refund rows and exact amount per order id; after each batch the whole
    current result replaces the table at ``out`` (its size is one row per refunded order)."""
    totals = refunds.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refund_rows"),
        F.sum(fill_zero(parse_amount(F.col("amount")))).alias("refunds_exact"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "order_id", "refund_rows", F.bround("refunds_exact", 4).cast("double").alias("refunds_eur")
        ).write.mode("overwrite").parquet(out)

    return _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, until_done)


DEDUP_COLUMNS = ["order_id", "customer_id", "channel", "created_at", "payment_status", "source_file", "record_pos"]


def start_order_dedup(records: DataFrame, out: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Pass on each non-null order id once, its first record in arrival order (file day, file,
    position).

    The ids passed on are kept in ``<checkpoint>/seen``, a part per micro-batch: on disk, since all ids
    ever seen outgrow the memory of a state store. A batch compares its ids with the parts of earlier
    batches only, and replaces its own output and part when it is replayed."""
    seen = f"{checkpoint}/seen"
    none = records.sparkSession.range(0).select(F.lit("").alias("order_id"))
    none.write.mode("overwrite").parquet(f"{seen}/batch=-1")  # so that the first batch finds a table

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch={batch_id:012d}"
        dated = batch.filter(F.col("order_id").isNotNull()).withColumn("day", file_date(F.col("source_file")))
        firsts = keep_first(dated, ["order_id"], ["day", "source_file", "record_pos"], DEDUP_COLUMNS[1:])
        earlier = spark.read.schema("order_id string, batch long").parquet(seen).where(F.col("batch") < batch_id)
        firsts.join(earlier, "order_id", "left_anti").write.mode("overwrite").parquet(f"{out}/{part}")
        passed_on = spark.read.parquet(f"{out}/{part}").select("order_id")
        passed_on.write.mode("overwrite").parquet(f"{seen}/{part}")

    return _run(records.writeStream.foreachBatch(publish), checkpoint, until_done)


def start_feed_ingest(feed: DataFrame, accepted_out: str, quarantine_out: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Parse feed lines as they arrive; accepted records and quarantined lines are written
    per micro-batch under ``batch=<id>``, replaced if the batch is replayed."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        accepted, quarantined = ingest_feed(batch, parse_once=True)
        accepted.write.mode("overwrite").parquet(f"{accepted_out}/batch={batch_id:012d}")
        quarantined.write.mode("overwrite").parquet(f"{quarantine_out}/batch={batch_id:012d}")

    return _run(feed.writeStream.foreachBatch(publish), checkpoint, until_done)


def start_daily_city_sales(
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    out: str,
    checkpoint: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep the daily summary current as order records arrive.

    Each micro-batch stores the winning line of each of its orders once, as a part of ``<out>/lines``.
    Where an earlier batch has a line of the same order, the later of the two is listed in ``<out>/beaten``.
    Then the summary rows of just the dates that the batch touches are recomputed, from the lines of
    those dates that aren't beaten; other dates are carried over from the previous version."""
    spark = records.sparkSession
    # The static sides are reduced once, before the stream starts, and kept in the
    # shared checkpoint folder instead of being recomputed by every micro-batch.
    listings = cut_lineage(listing_counts(active_customers(customers)))
    refund_sums = cut_lineage(refund_totals(refunds))

    def publish(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id:012d}"
        won = line_winners(line_candidates(batch)).withColumn("date", order_date(F.col("created_at")))
        won.sortWithinPartitions("date").write.mode("overwrite").parquet(f"{out}/lines/{part}")
        stored = T.StructType([*won.schema.fields, T.StructField("batch", T.LongType())])
        lines = spark.read.schema(stored).parquet(f"{out}/lines").where(F.col("batch") <= batch_id)

        ranked = lines.select("order_id", "batch", "date", winner_key().alias("key"))
        new, old = ranked.where(F.col("batch") == batch_id).alias("n"), ranked.where(F.col("batch") < batch_id).alias("o")
        both = old.join(new, F.col("n.order_id").eqNullSafe(F.col("o.order_id")))
        loser = F.when(F.col("n.key") < F.col("o.key"), F.struct("o.order_id", "o.batch", "o.date")).otherwise(
            F.struct("n.order_id", "n.batch", "n.date")
        )
        # named apart from the part's own ``batch``
        found = both.select(loser.alias("l")).select("l.order_id", F.col("l.batch").alias("of_batch"), "l.date").distinct()
        found.write.mode("overwrite").parquet(f"{out}/beaten/{part}")
        listed = T.StructType([*found.schema.fields, T.StructField("batch", T.LongType())])
        beaten = spark.read.schema(listed).parquet(f"{out}/beaten").where(F.col("batch") <= batch_id)

        touched = new.select("date").union(beaten.where(F.col("batch") == batch_id).select("date")).distinct()
        dates = [r["date"] for r in touched.select(F.col("date").cast("string")).collect()]  # calendar days
        affected = F.col("date").isin([F.lit(d).cast("date") for d in dates if d is not None])
        if None in dates:
            affected = affected | F.col("date").isNull()

        lost = beaten.where(affected).select(F.col("order_id").alias("id"), "of_batch")
        standing = lines.where(affected).join(
            lost, F.col("order_id").eqNullSafe(F.col("id")) & (F.col("batch") == F.col("of_batch")), "left_anti"
        )
        orders = join_refunds(winners_as_orders(standing, carried=["date"]), refund_sums)
        fresh = finish_money(city_channel_totals(orders, listings, ["date"])).select(*SUMMARY_COLUMNS)
        summary_store = VersionedTable(spark, f"{out}/summary")
        prior = summary_store.latest(below=batch_id)
        if prior is not None:
            kept = summary_store.read(prior).where(~F.coalesce(affected, F.lit(False)))
            fresh = kept.unionByName(fresh)
        summary_store.write(sort_rows(fresh, ["date", "city", "channel"]), batch_id)

    return _run(records.writeStream.foreachBatch(publish), checkpoint, until_done)


def latest_summary(spark, out: str) -> DataFrame:
    """The summary after the last committed micro-batch, sorted like the batch report."""
    store = VersionedTable(spark, f"{out}/summary")
    version = store.latest()
    if version is None:
        raise ValueError(f"no committed summary at {out}")
    return sort_rows(store.read(version), ["date", "city", "channel"])

