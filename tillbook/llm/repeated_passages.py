"""Removal of passages that repeat within a corpus, word for word.

A window is a run of ``window`` consecutive words of one text. Every word that lies in a
window which also starts earlier in the corpus (smaller document id, or earlier in the
same document) is removed; the first occurrence stays.

Most windows occur once, so the corpus is not grouped by window outright:

1. Each partition counts its *anchors* in a count-min sketch, and the sketches are merged.
   The anchor of a window is the run of ``gram`` words with the smallest hash inside it.
   Equal windows have equal anchors at different places, so an anchor occurs at least as
   often as its window, and neighbouring windows mostly share theirs, which makes anchors
   several times fewer than windows. The sketch only overestimates: a window whose anchor
   is estimated to occur once is unique for certain.
2. Only windows estimated repeated are grouped exactly, by a 128-bit hash of their words.
   Each batch of texts passes a window on once, so a passage that a third of the corpus
   shares reaches the grouping as a few rows per task. The smallest document id of each
   window owns it.
3. Each text drops the words of those of its windows that it doesn't own.

The sketch has a fixed size (``SKETCH_CELLS``), whatever the size of the corpus. Beyond
its capacity more unique windows pass to the exact grouping; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import PLAIN, U64, Words, find_words, ngram_hashes, slices

WINDOW = 20
GRAM = 8
#: Counters in each of the sketch's two rows. Tasks hold one bit for each.
SKETCH_CELLS = 1 << 27
_BLOCK_CELLS = 1 << 20


def _cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in either row; the second row's cells follow the first's."""
    mask = U64(cells - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> U64(33)) & mask).astype(np.int64) + cells


def _estimated_repeated(sketch: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the smaller of each hash's two counters is 2 or more. ``sketch`` has a bit for
    each cell that reached 2."""
    one, two = _cells(hashes, len(sketch) * 4)
    return _bits(sketch, one) & _bits(sketch, two)


def _bits(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & np.uint8(1) != 0


def _anchors(words: Words, window: int, gram: int):
    """Word hashes; the windows' first words; for each window the place of its anchor; the
    hashes of all grams. A window lies within one text."""
    hashes = words.hashes()
    counts = np.maximum(words.counts() - window + 1, 0)
    firsts = np.repeat(words.bounds[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    firsts = firsts + np.arange(len(firsts))
    grams = ngram_hashes(hashes, gram)
    if not len(firsts):
        return hashes, firsts, firsts, grams
    best, at = grams.copy(), np.arange(len(grams))
    span = 1
    reach = window - gram + 1
    while span < reach:  # minimum over ever longer runs of grams; ties go to the first
        step = min(span, reach - span)
        n = len(best) - step
        later = best[step:] < best[:n]
        best, at = np.where(later, best[step:], best[:n]), np.where(later, at[step:], at[:n])
        span += step
    return hashes, firsts, at[firsts], grams


def _merge_sketches(texts: DataFrame, window: int, gram: int, cells: int) -> np.ndarray:
    """Count all anchors: a sketch per partition, merged block by block. Counters stop at 2, as
    the sketch is only asked what repeats; the result has a bit for each that got there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            at, n = np.unique(np.concatenate(held), return_counts=True)
            at = (at << 1) | (n > 1)
            cuts = np.searchsorted(at, np.arange(0, 2 * cells + 1, _BLOCK_CELLS) << 1)
            full = np.flatnonzero(np.diff(cuts))
            rows = [(at[cuts[k] : cuts[k + 1]] - (k * _BLOCK_CELLS << 1)).astype("<u4") for k in full]
            yield pa.record_batch(
                [pa.array(full.astype(np.int32)), pa.array([x.tobytes() for x in rows], pa.binary())],
                names=["block", "cells"],
            )

        for batch in batches:
            for part in slices(batch, "text"):
                _, _, at, grams = _anchors(find_words(part.column("text"), PLAIN), window, gram)
                held += _cells(grams[np.unique(at)], cells)
                size += len(held[-1])
                if size > 4_000_000:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def merge(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block: add up one block at a time."""
        now, counts = None, np.zeros(_BLOCK_CELLS, np.uint8)

        def packed() -> pa.RecordBatch:
            twice = np.packbits(counts > 1, bitorder="little").tobytes()
            return pa.record_batch(
                [pa.array([now], pa.int32()), pa.array([twice], pa.binary())],
                names=["block", "twice"],
            )

        for batch in blocks:
            for block, cells_of in zip(
                batch.column("block").to_pylist(), batch.column("cells"), strict=True
            ):
                if block != now:
                    if now is not None:
                        yield packed()
                    now = block
                    counts[:] = 0
                at = np.frombuffer(cells_of.as_buffer(), "<u4")
                counts[at >> 1] = np.minimum(counts[at >> 1] + 1 + (at & 1).astype(np.uint8), 2)
        if now is not None:
            yield packed()

    merged = (
        texts.select("text")
        .mapInArrow(count, "block int, cells binary")
        .repartition(F.col("block"))
        .sortWithinPartitions("block")
        .mapInArrow(merge, "block int, twice binary")
    )
    twice = np.zeros(2 * cells // 8, np.uint8)
    size = _BLOCK_CELLS // 8
    for row in merged.collect():  # the sketch's own fixed size in all
        twice[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    return twice


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, gram: int = GRAM, sketch_cells: int = SKETCH_CELLS
) -> DataFrame:
    """Per row of ``docs`` (``doc_id`` unique, ``text``): ``doc_id``, ``n_words``, ``n_removed``
    and ``kept_text``, the remaining words joined by single spaces.

    Null and empty texts have no words and an empty ``kept_text``. Texts of fewer than
    ``window`` words are kept whole. Columns other than the two named are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    sketch = spark.sparkContext.broadcast(_merge_sketches(texts, window, gram, sketch_cells))

    def suspects(words: Words):
        """The windows estimated repeated: place of the first word, and two hashes."""
        hashes, firsts, at, grams = _anchors(words, window, gram)
        if not len(firsts):
            return firsts, grams[:0], grams[:0]
        firsts = firsts[_estimated_repeated(sketch.value, grams)[at]]
        if not len(firsts):
            return firsts, grams[:0], grams[:0]
        return firsts, ngram_hashes(hashes, window)[firsts], ngram_hashes(hashes, window, 1)[firsts]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), PLAIN)
                firsts, h1, h2 = suspects(words)
                if not len(firsts):
                    continue
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[words.owners()[firsts]]
                order = np.lexsort((ids, h2, h1))
                h1, h2, ids = h1[order], h2[order], ids[order]
                new = np.ones(len(h1), bool)
                new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
                for k in range(0, int(new.sum()), 100_000):
                    some = np.flatnonzero(new)[k : k + 100_000]
                    yield pa.record_batch(
                        [pa.array(x[some].view(np.int64)) for x in (h1, h2, ids)],
                        names=["h1", "h2", "doc_id"],
                    )

    owned = (
        texts.mapInArrow(candidates, "h1 long, h2 long, doc_id long")
        .groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("h1").alias("owned"))
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), PLAIN)
                firsts, h1, _ = suspects(words)
                drop = np.zeros(len(words.starts) + 1, np.int32)
                if len(firsts):
                    repeats = firsts[~_first_owned(words.owners()[firsts], h1, part.column("owned"))]
                    drop[repeats] += 1
                    drop[repeats + window] -= 1
                keep = np.cumsum(drop)[:-1] == 0
                removed = np.concatenate([[0], np.cumsum(~keep)])
                removed = removed[words.bounds[1:]] - removed[words.bounds[:-1]]
                kept = []
                for k, text in enumerate(part.column("text").cast(pa.large_binary()).to_pylist()):
                    pieces = (text or b"").split()
                    if removed[k]:
                        pieces = compress(pieces, keep[words.bounds[k] : words.bounds[k + 1]].tolist())
                    kept.append(b" ".join(pieces))
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(words.counts()),
                        pa.array(removed),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return texts.join(owned, "doc_id", "left").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def _first_owned(texts: np.ndarray, hashes: np.ndarray, owned: pa.Array) -> np.ndarray:
    """Whether each window is the first of its kind in its text, and its text owns it. Windows
    come in text order; ``owned`` lists the windows of each text."""
    sizes = np.diff(owned.offsets.to_numpy()) if len(owned) else np.zeros(0, np.int64)
    lists = np.repeat(np.arange(len(owned)), np.where(owned.is_valid(), sizes, 0))
    values = owned.flatten().to_numpy(zero_copy_only=False).view(U64)
    every = np.concatenate([hashes, values])
    of = np.concatenate([texts, lists])
    mine = np.concatenate([np.zeros(len(hashes), bool), np.ones(len(values), bool)])
    order = np.lexsort((mine, every, of))  # stable: within a key, windows in text order, then its owner row
    every, of, mine = every[order], of[order], mine[order]
    start = np.ones(len(every), bool)
    start[1:] = (every[1:] != every[:-1]) | (of[1:] != of[:-1])
    group = np.cumsum(start) - 1
    has_owner = np.zeros(group[-1] + 1 if len(group) else 0, bool)
    has_owner[group[mine]] = True
    out = np.zeros(len(hashes), bool)
    first = start & ~mine
    out[order[first]] = has_owner[group[first]]
    return out
