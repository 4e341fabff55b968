"""Near-duplicate documents: groups linked by a high Jaccard similarity of word shingles.

1. ``describe`` reduces each text to its shingle count, a 128-bit fingerprint of its
   shingle set, MinHash band keys and an *odd sketch*: the MinHash samples folded into a
   bitmap by parity. The bits in which two sketches differ estimate a high similarity
   closely, from 64 bytes a document.
2. Documents with equal shingle sets form a class, and only its smallest id goes on.
3. Classes that share a band key share a bucket. Each class is compared with the bucket
   members that serve as its pivots (the smallest and largest ids), and its most similar
   pivot by odd sketch is confirmed on the full shingle sets. This links most members of
   even a large group without looking at all its pairs.
4. Where a bucket still holds several components, members outside its largest one are
   compared with members inside, picked by hash. This joins the parts of large groups.
5. Buckets that hold several components even then are searched for all links that remain
   *between* components, in blocks (see ``bucket_links``): first by odd sketch, then members
   whose sketches allow a link on their full sets. No table of pairs is made, and a link is
   only missed if its sketches differ far more than usual: with probability 5e-7 at
   similarity 0.8, and less the more similar the two are.
6. Components are the connected classes.

With 32 bands of 5 samples, two documents at similarity 0.8 share no bucket with
probability 3e-6; the more similar, the less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.bucket_links import in_cells, joining_links, with_promising_partner
from tillbook.llm.components import connected_components
from tillbook.llm.tables import stored
from tillbook.llm.words import FOLDED, U64, Words, find_words, mix, ngram_hashes, slices

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 5
SKETCH_BITS = 512
#: How far a sketch estimate may fall short of the truth: over five standard deviations.
MARGIN = 0.2
#: Partners per class that are confirmed on full sets, the most similar first.
PARTNERS = 3

FEATURES = (
    "doc_id long, n_shingles long, set_hash1 long, set_hash2 long, bands array<long>, "
    "sketch array<long>"
)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin. A
    text of fewer than ``width`` words has its whole word sequence as its one shingle."""
    hashes, counts = words.hashes(), words.counts()
    n = np.maximum(counts - width + 1, 0)
    firsts = np.repeat(words.bounds[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    values, owners = ngram_hashes(hashes, width)[firsts], np.repeat(np.arange(len(counts)), n)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [
            ngram_hashes(hashes[words.bounds[k] : words.bounds[k + 1]], int(counts[k]), 7)[0]
            for k in short
        ]
        values, owners = np.concatenate([values, whole]), np.concatenate([owners, short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def _samples(values: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash samples of each non-empty set: the smallest value under ``n`` hash functions."""
    factors = (mix(np.arange(1, n + 1, dtype=U64)) >> U64(32)).astype(np.uint32) | np.uint32(1)
    low = (values >> U64(32)).astype(np.uint32)
    out = np.full((len(bounds) - 1, n), np.iinfo(np.uint32).max, np.uint32)
    for k in range(len(out)):
        for i in range(bounds[k], bounds[k + 1], 4096):
            some = low[i : min(i + 4096, bounds[k + 1])]
            np.minimum(out[k], np.multiply.outer(factors, some).min(axis=1), out=out[k])
    return out


def describe(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """One row of ``FEATURES`` per text."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = mix(np.arange(1, bands * rows + 1, dtype=U64))
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                values, bounds = shingle_sets(find_words(part.column("text"), FOLDED), width)
                samples = _samples(values, bounds, bands * rows).astype(U64)
                keys = np.zeros((len(samples), bands), U64)
                for r in range(rows):
                    keys = mix(keys + samples[:, r::rows] + places[r::rows])
                at = (mix(samples + places) % U64(SKETCH_BITS)).astype(np.int64)
                at += np.arange(len(samples))[:, None] * SKETCH_BITS
                odd = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
                sketches = np.packbits(odd.astype(bool)).view(np.int64)
                sums = [np.concatenate([np.zeros(1, U64), np.cumsum(mix(values + U64(k)))]) for k in (1, 2)]
                sums = [x[bounds[1:]] - x[bounds[:-1]] for x in sums]
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        *(pa.array(x.view(np.int64)) for x in sums),
                        _lists(keys.view(np.int64)),
                        _lists(sketches.reshape(len(samples), -1)),
                    ],
                    names=["doc_id", "n_shingles", "set_hash1", "set_hash2", "bands", "sketch"],
                )

    return texts.mapInArrow(features, FEATURES)


def _lists(table: np.ndarray) -> pa.Array:
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))


def estimated_similarity(a: Column, b: Column, samples: int) -> Column:
    """Jaccard similarity estimated from two odd sketches: n bits that got m differing
    samples each way differ in about n/2 * (1 - exp(-4 m / n)) places."""
    words = SKETCH_BITS // 64
    differing = sum(F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(words))
    inside = F.greatest(1 - 2 * differing / F.lit(float(SKETCH_BITS)), F.lit(1e-9))
    return 1 + SKETCH_BITS / (4.0 * samples) * F.log(inside)


def _may_link(similarity: float, samples: int) -> np.ndarray:
    """For each number of bits in which two odd sketches may differ, whether the similarity
    estimated from it allows a link."""
    inside = np.maximum(1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * samples) * np.log(inside) >= similarity - MARGIN


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    percent = round(similarity * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 2 << 20):
                (va, ba), (vb, bb) = (
                    shingle_sets(find_words(part.column(c), FOLDED), width) for c in ("text_a", "text_b")
                )
                linked = np.zeros(part.num_rows, bool)
                for k in range(part.num_rows):
                    x, y = va[ba[k] : ba[k + 1]], vb[bb[k] : bb[k + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked[k] = both and 100 * both >= percent * (len(x) + len(y) - both)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    once = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return once.join(a, "a").join(b, "b").mapInArrow(compare, "a long, b long")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links between them."""
    return connected_components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))


def _split_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (``key``, ``id``) of buckets that hold several components, with their own
    ``component``, the bucket's largest one, ``main``, and how many shingles its members have:
    all (``shingles``) and those outside ``main`` (``shingles_outside``)."""
    labelled = (
        buckets.select("key", "id", "n_shingles")
        .join(labels, "id", "left")
        .select("key", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    )
    mixed = (
        labelled.groupBy("key", "component")
        .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("size"))
        .groupBy("key")
        .agg(
            F.max(F.struct("members", "component", "size")).alias("main"),
            F.count("*").alias("n"),
            F.sum("size").alias("shingles"),
        )
        .where("n > 1")
        .select(
            "key",
            F.col("main.component").alias("main"),
            "shingles",
            (F.col("shingles") - F.col("main.size")).alias("shingles_outside"),
        )
    )
    return stored(labelled.drop("n_shingles").join(mixed, "key"), "near-duplicate-split-buckets")


def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Per row of ``docs`` (``doc_id`` unique, ``text``): ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest document id in its group.

    Texts are compared as sets of ``width``-word shingles, A-Z lower-cased. Null texts and
    texts without words have no shingles and are alone in their group. Other columns are
    ignored.
    """
    texts = docs.select("doc_id", "text")
    features = stored(describe(texts, width, bands, rows), "near-duplicate-features")
    same_set = ["set_hash1", "set_hash2", "n_shingles"]
    filled = features.where("n_shingles > 0")
    # stored, so that the join may split a class that holds a large part of all documents
    classes = stored(
        filled.groupBy(*same_set).agg(F.min("doc_id").alias("class_id")), "near-duplicate-classes"
    )
    members = stored(
        filled.select("doc_id", *same_set).join(classes, same_set).select("doc_id", "class_id"),
        "near-duplicate-members",
    )
    heads = features.join(members.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    keys = heads.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("key"))
    shared = (
        keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    )
    buckets = stored(keys.join(shared, "key"), "near-duplicate-buckets")

    sketches = features.select("doc_id", "sketch")
    estimate = estimated_similarity(F.col("sketch_a"), F.col("sketch_b"), bands * rows)

    def promising(pairs: DataFrame) -> DataFrame:
        """Distinct pairs whose sketches allow a link."""
        a = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
        b = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
        found = pairs.distinct().join(a, "a").join(b, "b").select("a", "b", estimate.alias("estimate"))
        return found.where(F.col("estimate") >= similarity - MARGIN)

    candidates = stored(
        texts.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"),
        "near-duplicate-candidates",
    )
    to_pivots = buckets.select(
        F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b")
    ).where("a != b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(pairs, candidates, width, similarity), "near-duplicate-links")

    def closest(pairs: DataFrame, n: int) -> DataFrame:
        order = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
        return promising(pairs).withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)

    labels = connected_components(confirmed(closest(to_pivots, 1)))
    split = _split_buckets(buckets, labels)
    inside = split.where("component = main").groupBy("key").agg(F.min_by("id", F.xxhash64("id", "key")).alias("b"))
    across = split.where("component != main").select("key", F.col("id").alias("a")).join(inside, "key")
    labels = _joined(labels, confirmed(closest(across.select("a", "b"), PARTNERS)))

    split = _split_buckets(buckets, labels)
    in_blocks = in_cells(split).join(sketches.withColumnRenamed("doc_id", "id"), "id")
    near = stored(with_promising_partner(in_blocks, _may_link(similarity, bands * rows)), "near-duplicate-cells")
    found = joining_links(
        near.join(candidates.withColumnRenamed("doc_id", "id"), "id"),
        lambda texts: shingle_sets(find_words(texts, FOLDED), width),
        round(similarity * 100),
    )
    groups = _joined(labels, stored(found, "near-duplicate-links"))
    return (
        features.select("doc_id", "n_shingles")
        .join(members, "doc_id", "left")
        .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id")
        )
    )
