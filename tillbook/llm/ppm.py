"""Language-model scores by partial matching over bytes, beside a word-frequency baseline.

The model is a trie of byte contexts. The next byte is predicted from the ``ORDER`` bytes before it,
if that context was seen with that byte in training. If not, the model pays for an escape and asks
the context that is one byte shorter, without the bytes that the longer one already ruled out, down
to no context at all. A context's bytes count as often as they occur at the longest order, and below
it once for each longer context that they followed. The escape's chance is that of method D: half of
a context's different bytes over its total.

All training texts are counted, so the trie grows with the corpus. It is kept as a table. Only its
most frequent entries, a fixed number, are sent to all tasks; the few that a document needs beyond
them are joined to it. So scores are the same whatever is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import stored
from tillbook.llm.words import FOLDED, find_words, slices

#: Bytes of context at most; with the next byte they must fit into 63 bits.
ORDER = 5
#: Entries of words and of byte runs that every task holds.
COMMON_WORDS = 500_000
COMMON_RUNS = 1_000_000
#: A byte that no UTF-8 text has: it stands before each text and ends it.
_EDGE = 0xFF
_BLOCK = 1 << 21
_COMPACT = 1 << 22
#: The end of a text, counted as a word. Words have negative keys, byte runs don't.
_END = -1


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A negative number for each word, A-Z lower-cased, and for each text's end; with the text's number."""
    words = find_words(texts, FOLDED)
    keys = (words.hashes() | np.uint64(1 << 63)).view(np.int64)
    return np.append(keys, np.full(len(texts), _END)), np.append(words.owners(), np.arange(len(texts)))


def run_keys(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every byte and for the end of each text, the number made up of the ``order`` bytes before
    it and the byte; with the text's number. Long texts come in blocks."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.array([len(x) for x in texts.to_pylist()], np.int64)
    edge = bytes([_EDGE]) * order
    data = np.frombuffer(edge + edge.join(texts.to_pylist()) + edge, np.uint8)
    ends = np.cumsum(sizes + order)  # of each text, where its end is predicted
    for low in range(order, len(data) - order + 1, _BLOCK):
        high = min(low + _BLOCK, len(data) - order + 1)
        keys = np.zeros(high - low, np.int64)
        for back in range(order, -1, -1):
            keys <<= 8
            keys |= data[low - back : high - back]
        owner = np.repeat(np.arange(len(sizes)), np.diff(np.clip(np.append(order - 1, ends), low - 1, high - 1)))
        start = ends[owner] - sizes[owner]
        inside = np.arange(low, high) >= start
        yield keys[inside], owner[inside]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def count_keys(docs: DataFrame, order: int) -> DataFrame:
    """How often each word and byte run occurs in all texts: ``key``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                for found, _ in (word_keys(texts), *run_keys(texts, order)):
                    some, n = np.unique(found, return_counts=True)
                    keys.append(some)
                    counts.append(n)
                    held += len(some)
                    if held > _COMPACT:
                        merged = _merged(keys, counts)
                        keys, counts, held = [merged[0]], [merged[1]], len(merged[0]) // 2
        if sum(map(len, keys)):
            table = pa.table(_merged(keys, counts), names=["key", "n"])
            yield from table.to_batches(max_chunksize=1 << 18)

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """``priced``: ``key``, ``n`` and ``price`` (the log10 probability) of every word and byte run of
    the training texts. ``tokens`` and ``vocabulary``: words and ends in training, and how many
    different ones."""

    priced: DataFrame
    order: int
    tokens: int
    vocabulary: int


def _word_price(n: Column, tokens: int, vocabulary: int) -> Column:
    """Log10 probability of a word seen ``n`` times, half a time added to each."""
    return F.log10((n + 0.5) / (tokens + 0.5 * (vocabulary + 1)))


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count the whole ``text`` of every row. Null counts as empty."""
    counts = stored(count_keys(docs, order), "byte-runs")
    words = F.col("key") < 0
    tokens, vocabulary = counts.where(words).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    of_context = F.sum("n").over(Window.partitionBy(F.shiftright("key", 8)))  # at most 256 rows each
    runs = counts.where(~words).withColumn("price", F.log10((2 * F.col("n") - 1) / (2 * of_context)))
    priced = runs.unionByName(counts.where(words).withColumn("price", _word_price(F.col("n"), tokens, vocabulary)))
    return LanguageModel(stored(priced, "priced-runs"), order, tokens, vocabulary)


def _most_common(priced: DataFrame, most: int) -> pd.Series:
    """Prices by key of the most frequent entries, at most ``most``: all those above a certain count."""
    step = F.floor(F.log2("n") * 16)
    steps = sorted(priced.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, None
    for row in steps:
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    table = priced.where(F.lit(False) if least is None else step >= least).select("key", "price").toArrow()
    return pd.Series(table.column("price").to_numpy(), table.column("key").to_numpy())


def _ending(key: Column, size: Column) -> Column:
    """The last ``size`` bytes of a byte run."""
    return key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), 8 * size) - 1)


def escaped_prices(unseen: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of byte runs that training didn't have: ``key``, ``price``."""
    order = model.order
    top = model.priced.where("key >= 0").select(F.lit(order).alias("level"), "key", "n")
    # every ending of a run, and how many different bytes stood before it
    endings = top.select(F.explode(F.sequence(F.lit(1), F.lit(order))).alias("level"), "key").select(
        "level", _ending(F.col("key"), F.col("level") + 1).alias("key")
    )
    shorter = endings.distinct().groupBy(
        (F.col("level") - 1).alias("level"), _ending(F.col("key"), F.col("level")).alias("key")
    ).agg(F.count("*").alias("n"))
    runs = stored(top.unionByName(shorter), "byte-trie")
    parent = runs.select((F.col("level") + 1).alias("level"), F.col("key").alias("ending"), F.col("n").alias("n_below"))
    contexts = stored(
        runs.withColumn("ending", _ending(F.col("key"), F.col("level")))
        .join(parent, ["level", "ending"], "left")
        .groupBy("level", F.shiftright("key", 8).alias("context"))
        .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("n_below").alias("total_below")),
        "byte-contexts",
    )

    def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
        short = F.col("level") <= 1  # at most 256 contexts and 65,792 runs, which many rows ask for
        return rows.where(short).join(F.broadcast(table.where(short)), ["level", key], "left").unionByName(
            rows.where(~short).join(table.where(~short), ["level", key], "left")
        )

    steps = unseen.select("key", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("level")).select(
        F.col("key").alias("run"),
        "level",
        _ending(F.col("key"), F.col("level") + 1).alias("key"),
        _ending(F.shiftright("key", 8), F.col("level")).alias("context"),
    )
    steps = look_up(look_up(steps, contexts, "context"), runs, "key")
    down = Window.partitionBy("run").orderBy(F.desc("level"))  # a row for each order
    # what the longer context had is ruled out
    total = F.col("total") - F.coalesce(F.lag("total_below").over(down), F.lit(0))
    kinds = F.col("kinds") - F.coalesce(F.lag("kinds").over(down), F.lit(0))
    steps = steps.select("run", "level", "n", "kinds", total.alias("left"), kinds.alias("kinds_left"))
    found = F.max(F.when(F.col("n").isNotNull(), F.col("level"))).over(Window.partitionBy("run"))
    level = F.col("level")
    price = (
        F.when((level > F.col("found")) | F.col("found").isNull(), F.when(F.col("left") > 0, F.log10(F.col("kinds_left") / (2 * F.col("left")))))
        .when(level == F.col("found"), F.log10((2 * F.col("n") - 1) / (2 * F.col("left"))))
    )
    never = F.when(F.first("found").isNull(), -F.log10(256 - F.coalesce(F.max(F.when(level == 0, F.col("kinds"))), F.lit(0))))
    return (
        steps.withColumn("found", found)
        .groupBy(F.col("run").alias("key"))
        .agg((F.coalesce(F.sum(price), F.lit(0.0)) + F.coalesce(never, F.lit(0.0))).alias("price"))
    )


def _priced_part(keys: np.ndarray, owner: np.ndarray, prices: pd.Series, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the known prices to ``out`` by owner; return keys and owners of the rest."""
    at = prices.index.get_indexer(keys)
    known = at >= 0
    out += np.bincount(owner[known], prices.to_numpy()[at[known]], len(out)) if len(prices) else 0
    return keys[~known], owner[~known]


def score(docs: DataFrame, model: LanguageModel, common_words: int = COMMON_WORDS, common_runs: int = COMMON_RUNS) -> DataFrame:
    """Log10 probabilities of every document's whole ``text``.

    ``doc_id``; ``n_tokens``, its words and its end; ``n_known``, those seen in training;
    ``base_score``, from word frequencies alone; ``score``, from the byte contexts. A null text is
    scored as an empty one, which has its end alone. Other columns are ignored.
    """
    spark = docs.sparkSession
    words = F.col("key") < 0
    held = spark.sparkContext.broadcast(
        (_most_common(model.priced.where(words), common_words), _most_common(model.priced.where(~words), common_runs))
    )
    order = model.order

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, runs = held.value
        for batch in batches:
            for part in slices(batch, "text"):
                texts, n = part.column("text"), part.num_rows
                base, full = np.zeros(n), np.zeros(n)
                keys, owner = word_keys(texts)
                n_tokens = np.bincount(owner, minlength=n)
                rest = [_priced_part(keys, owner, common, base)]
                n_known = n_tokens - np.bincount(rest[0][1], minlength=n)
                rest += [_priced_part(*block, runs, full) for block in run_keys(texts, order)]
                keys, owner = (np.concatenate(x) for x in zip(*rest, strict=True))
                by = np.lexsort((keys, owner))
                keys, owner = keys[by], owner[by]
                first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)])
                times = np.diff(np.append(first, len(keys)))
                offsets = pa.array(np.searchsorted(owner[first], np.arange(n + 1)), pa.int32())
                items = pa.StructArray.from_arrays([pa.array(keys[first]), pa.array(times)], names=["key", "times"])
                columns = [part.column("doc_id"), n_tokens, n_known, base, full, pa.ListArray.from_arrays(offsets, items)]
                yield pa.record_batch([pa.array(c) for c in columns], names=names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rest array<struct<key: long, times: long>>"
    scored = stored(docs.select("doc_id", "text").mapInArrow(price, schema), "scored-texts")
    rest = scored.select("doc_id", F.inline("rest")).join(model.priced.select("key", "price"), "key", "left")
    rest = stored(rest, "rare-runs")
    unseen = rest.where(F.col("price").isNull() & ~words).select("key").distinct()
    escaped = escaped_prices(unseen, model).withColumnRenamed("price", "escaped")
    new_word = _word_price(F.lit(0), model.tokens, model.vocabulary)
    priced = rest.join(escaped, "key", "left").withColumns(
        {"known": words & F.col("price").isNotNull(), "price": F.coalesce("price", F.when(words, new_word), "escaped")}
    )
    value = F.col("price") * F.col("times")
    sums = priced.groupBy("doc_id").agg(
        F.sum(F.when(F.col("known"), F.col("times"))).alias("more_known"),
        F.sum(F.when(words, value)).alias("more_base"),
        F.sum(F.when(~words, value)).alias("more_score"),
    )

    def with_more(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    return scored.drop("rest").join(sums, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        with_more("n_known", "more_known"),
        with_more("base_score", "more_base"),
        with_more("score", "more_score"),
    )
