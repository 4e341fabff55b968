"""Removal of lines that many documents share: menus, licence lines, page furniture.

How many documents hold a line is kept in levelled, sorted runs of line hashes. Each new
batch of documents is anti-joined by merge with the lines that the runs already know to be
common, which need no more counting, and adds its own counts as a new run. When a level
has ``FANOUT`` runs, they are merged into one run on the next level, so every count is
rewritten only a logarithmic number of times. All steps are native Spark expressions.

A line's key is the line without white space at its ends, A-Z lower-cased. Keys are hashed
to 128 bits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.tables import stored
from tillbook.session import work_dir

MIN_DOCUMENTS = 10
FANOUT = 3
BATCHES = 4
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def lines(text: str) -> Column:
    """The lines of a text; null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_keys(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.transform(F.split(lowered, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)))


def hashed(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), F.col(key)).alias("h2")]


class LineRuns:
    """Document counts per line hash, in sorted runs by level. A run is a table bucketed and
    sorted by hash, so merges read the runs in order."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.spark, self.min_documents, self.fanout = spark, min_documents, fanout
        self.levels: list[list[DataFrame]] = []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(self, counts: DataFrame) -> None:
        """Add a batch: rows of ``h1``, ``h2`` and ``documents``, each hash once."""
        for run in self._runs():
            common = run.where(F.col("documents") >= self.min_documents)
            counts = counts.join(common.select(KEY), KEY, "left_anti")
        self._put(0, counts)

    def common(self) -> DataFrame:
        """Hashes of all lines that at least ``min_documents`` documents hold."""
        return self._merged(self._runs()).where(F.col("documents") >= self.min_documents).select(KEY)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy(KEY).agg(F.sum("documents").alias("documents"))

    def _put(self, level: int, rows: DataFrame) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = rows.select(*KEY, "documents").repartition(self.buckets, *KEY).write
        writer = writer.bucketBy(self.buckets, *KEY).sortBy(*KEY)
        writer.option("path", work_dir(self.spark, "line-runs")).saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.spark.table(name))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))


def count_lines(docs: DataFrame, *batch: Column) -> DataFrame:
    """In how many documents each non-empty line key occurs."""
    keys = docs.select(*batch, F.explode(F.array_distinct(line_keys("text"))).alias("key")).where("key != ''")
    names = [c for c in keys.columns if c != "key"]
    return keys.select(*names, *hashed("key")).groupBy(*names, *KEY).agg(F.count("*").alias("documents"))


def remove_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """Per row of ``docs`` (``doc_id`` unique, ``text``): ``doc_id``, ``n_lines``, ``n_dropped``
    and ``kept_text``, the other lines joined by line feeds.

    All lines whose key at least ``min_documents`` documents hold go, in every document.
    Lines of white space alone always stay. Null and empty texts are one empty line. The
    documents are added to the runs in ``batches`` steps; the result doesn't depend on it.
    """
    docs = docs.select("doc_id", "text")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
    counted = stored(count_lines(docs, batch), "line-counts")
    runs = LineRuns(docs.sparkSession, min_documents)
    for k in range(batches):
        runs.add(counted.where(F.col("batch") == k).drop("batch"))

    places = docs.select("doc_id", F.posexplode(line_keys("text")).alias("at", "key")).where("key != ''")
    dropped = (
        places.select("doc_id", "at", *hashed("key"))
        .join(runs.common(), KEY, "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("dropped"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (
        docs.select("doc_id", lines("text").alias("lines"))
        .join(dropped, "doc_id", "left")
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.array_join("lines", "\n"))
            .otherwise(F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n"))
            .alias("kept_text"),
        )
    )
