"""Benchmark passages inside training documents, found with an FM-index per training shard.

Benchmark items are cut into phrases of ``window`` consecutive words (an item of fewer
words is one phrase). Each batch of documents becomes a shard: its words are numbered by
the benchmark's vocabulary and indexed, all phrases are searched backwards, occurrences
are located, and overlapping ones merge into spans.

Words that no phrase has share one symbol, and so do words in stretches too short to hold
a phrase; runs of that symbol collapse into one. This loses no occurrence and keeps the
index small where benchmark text is rare.

The benchmark goes to the tasks in blocks of at most ``MAX_PHRASE_WORDS`` words, one pass
over the documents each, so its size doesn't limit the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.fm_index import FMIndex
from tillbook.llm.words import ALNUM, find_words, slices

WINDOW = 13
#: Benchmark words searched for at a time; their phrases take about 300 bytes a word on the driver.
MAX_PHRASE_WORDS = 1_000_000
SHARD_BYTES = 4 << 20
RESULTS = ("n_words", "spans", "items")


class Phrases:
    """Distinct phrases over a numbered vocabulary, each with the items that contain it.
    Symbol 1 stands for all other words, so the vocabulary's symbols begin at 2."""

    def __init__(self, items: pa.Table, window: int):
        texts = items.column("text").combine_chunks()
        words = find_words(texts, ALNUM)
        self.vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        names = np.array([*items.column("item_id").to_pylist(), None], object)[:-1]
        item, at = words.owners(), np.arange(len(numbers))
        left = words.bounds[item + 1] - at  # words from each one to the end of its item
        begins = (left >= window) | ((left < window) & (at == words.bounds[item]))
        at = np.flatnonzero(begins & np.array([name is not None for name in names], bool)[item])
        item, left = item[at], left[at]
        place = at[:, None] + np.arange(window)
        inside = np.arange(window) < left[:, None]
        rows = np.where(inside, numbers[np.where(inside, place, 0)] + 2, 0) if len(at) else np.zeros((0, window), np.int64)
        self.symbols, owners = np.unique(rows, axis=0, return_inverse=True)
        owners = owners.reshape(-1)
        self.lengths = (self.symbols > 0).sum(axis=1)
        order = np.argsort(owners, kind="stable")
        self.names = names[item[order]]
        self.first_name = np.searchsorted(owners[order], np.arange(len(self.symbols) + 1))

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.ones(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 2, 1)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for each start, ``counts`` numbers each."""
    first = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return first + np.arange(len(first))


def _occurrences(symbols: np.ndarray, owners: np.ndarray, phrases: Phrases):
    """Word position and phrase number of every occurrence within one text."""
    known = symbols > 1
    edge = np.ones(len(symbols), bool)  # a stretch ends with its text or at an unknown word
    edge[1:] = (owners[1:] != owners[:-1]) | (known[1:] != known[:-1])
    stretch = np.cumsum(edge) - 1
    long_enough = np.bincount(stretch) >= phrases.lengths.min()
    kept = np.flatnonzero(known & long_enough[stretch])
    if not len(kept):
        return kept, kept
    gap = np.flatnonzero(np.diff(stretch[kept], prepend=stretch[kept[0]]))
    indexed = np.insert(symbols[kept], gap, 1)  # one mark between stretches
    places = np.insert(kept, gap, -1)
    index = FMIndex(indexed, len(phrases.vocabulary) + 2)
    low, high = index.search(phrases.symbols, phrases.lengths)
    return places[index.locate(_spread(low, high - low))], np.repeat(np.arange(len(low)), high - low)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with three more columns: ``n_words``; ``spans``, the merged word ranges
    (``start``, ``end`` exclusive) that lie in benchmark phrases; and ``items``, the distinct
    ids of the items found, as strings. Columns of ``docs`` with these names are replaced.

    Words are runs of letters and digits, A-Z lower-cased. Null or empty texts have no words
    and no spans; so do items without text or id. An empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    docs = docs.drop(*RESULTS)
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // (2 * MAX_PHRASE_WORDS)) or 1
    fields = docs.schema.fieldNames()
    found = docs.select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        phrases = spark.sparkContext.broadcast(Phrases(own.toArrow(), window))
        found = found.mapInArrow(_search(phrases, fields), found.schema)
    return found


def _search(shared, fields: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                words = find_words(part.column("text"), ALNUM)
                change = np.zeros(len(words.starts) + 1, np.int64)
                items = [set(x) for x in part.column("items").to_pylist()]
                spans = part.column("spans")
                if len(words.starts) and len(phrases.lengths):
                    symbols, owners = phrases.numbered(words.hashes()), words.owners()
                    at, which = _occurrences(symbols, owners, phrases)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + phrases.lengths[which], -1)
                    for d, w in np.unique(np.stack([owners[at], which], axis=1), axis=0) if len(at) else ():
                        items[d].update(phrases.names[phrases.first_name[w] : phrases.first_name[w + 1]])
                first = words.bounds
                for d, own in enumerate(spans.to_pylist()):  # found by an earlier block of items
                    for s in own:
                        change[first[d] + s["start"]] += 1
                        change[first[d] + s["end"]] -= 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in fields),
                        pa.array(words.counts()),
                        _merged(np.cumsum(change)[:-1] > 0, words),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    names=[*fields, *RESULTS],
                )

    return search


def _merged(hit: np.ndarray, words) -> pa.Array:
    """Runs of hit words, as ranges within their text."""
    owners = words.owners()
    begin, finish = hit.copy(), hit.copy()
    begin[1:] &= ~hit[:-1] | (owners[1:] != owners[:-1])
    finish[:-1] &= ~hit[1:] | (owners[1:] != owners[:-1])
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    of = owners[start]
    ranges = pa.StructArray.from_arrays(
        [pa.array((x - words.bounds[of]).astype(np.int32)) for x in (start, end)], ["start", "end"]
    )
    offsets = np.searchsorted(of, np.arange(len(words.bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ranges)


def with_contamination(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Add ``n_hit``, the number of words inside spans, and ``contaminated``: at least one
    word in ``one_in`` is hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
    )
