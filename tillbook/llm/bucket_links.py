"""Links between the components of a bucket, compared in blocks.

A bucket may hold thousands of texts that are alike, but not enough to be linked. Joining them
with each other would make a row of every pair. Here the members of a bucket are dealt to
cells instead: blocks of the members outside the bucket's largest component meet blocks of all
members. A cell compares its two blocks in memory, and only what it finds leaves it. Blocks
hold a fixed number of shingles, so a cell needs the same memory however large its bucket is,
and one bucket spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shingles in a block, on average. A longer text has a block of its own.
BLOCK = 1 << 16
CELL = ["key", "block_a", "block_b"]
MEMBER = ["of_a", "id", "component", "is_main"]


def in_cells(split: DataFrame) -> DataFrame:
    """Members (``key``, ``id``, ``component``, ``main``, and the shingles of the bucket's
    members outside ``main``, ``shingles_outside``, and of all, ``shingles``) with their cells:
    ``CELL`` and ``MEMBER``, once as ``a`` if outside ``main`` and once as ``b``."""
    blocks_a = F.ceil(F.col("shingles_outside") / BLOCK)
    blocks_b = F.ceil(F.col("shingles") / BLOCK)

    def dealt(n):
        return F.pmod(F.xxhash64("id", "key"), n)

    def each(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    member = ["id", "component", (F.col("component") == F.col("main")).alias("is_main")]
    a = split.where("component != main").select(
        "key", dealt(blocks_a).alias("block_a"), each(blocks_b).alias("block_b"), F.lit(True).alias("of_a"), *member
    )
    b = split.select(
        "key", each(blocks_a).alias("block_a"), dealt(blocks_b).alias("block_b"), F.lit(False).alias("of_a"), *member
    )
    return a.union(b)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by cell."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = np.column_stack([batch.column(c).to_numpy() for c in CELL])
        if held and (cells[0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        cuts = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(cells)]):
            held.append(batch.slice(start, end - start))
            if end < len(cells):
                yield pa.Table.from_batches(held)
                held = []
        last = cells[-1]
    if held:
        yield pa.Table.from_batches(held)


def _sorted_by_cell(members: DataFrame) -> DataFrame:
    return members.repartition(*CELL).sortWithinPartitions(*CELL)


class _Sides:
    """The two blocks of a cell: row numbers, and which pairs are to be compared. A pair of
    components outside the largest one is met in both orders and compared in one."""

    def __init__(self, cell: pa.Table):
        of_a = cell["of_a"].to_numpy()
        self.a, self.b = np.flatnonzero(of_a), np.flatnonzero(~of_a)
        self.component = cell["component"].to_numpy()
        self._rank_b = np.where(
            cell["is_main"].to_numpy()[self.b], np.iinfo(np.int64).min, self.component[self.b]
        )

    def open_to(self, row: int) -> np.ndarray:
        """For each row of ``b`` whether it is to be compared with this row of ``a``."""
        return self._rank_b < self.component[row]


def with_promising_partner(members: DataFrame, may_link: np.ndarray) -> DataFrame:
    """Members in cells (with their ``sketch``) that have a partner there to be confirmed.
    ``may_link`` says for each number of differing sketch bits whether it allows a link."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for cell in _cells(batches):
            sides = _Sides(cell)
            sketches = cell["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64)
            sketches = sketches.reshape(cell.num_rows, -1)
            sketches_b = sketches[sides.b]
            hit, hit_b = np.zeros(cell.num_rows, bool), np.zeros(len(sides.b), bool)
            for row in sides.a:
                differing = np.bitwise_count(sketches_b ^ sketches[row]).sum(axis=1, dtype=np.int64)
                near = may_link[differing] & sides.open_to(row)
                hit[row] = near.any()
                hit_b |= near
            hit[sides.b] = hit_b
            if hit.any():
                found.append(cell.select(CELL + MEMBER).filter(pa.array(hit)))
                n += found[-1].num_rows
            if n > 10_000:
                yield from pa.concat_tables(found).combine_chunks().to_batches()
                found, n = [], 0
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    kept = members.select(*CELL, *MEMBER).schema
    return _sorted_by_cell(members.select(*CELL, *MEMBER, "sketch")).mapInArrow(search, kept)


def joining_links(members: DataFrame, shingle_sets, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between components, from members in cells with their ``text``: as many
    as it takes to join all members of a cell that are connected by links. ``shingle_sets``
    gives the distinct shingles of texts, and where each text's begin."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            sides = _Sides(cell)
            values, bounds = shingle_sets(cell["text"].combine_chunks())
            sizes = np.diff(bounds)
            known, numbers = np.unique(values, return_inverse=True)
            in_b = np.concatenate([numbers[bounds[k] : bounds[k + 1]] for k in sides.b])
            starts_b = np.cumsum(sizes[sides.b]) - sizes[sides.b]
            ids, joined = cell["id"].to_numpy(), sides.component.copy()
            marked = np.zeros(len(known), np.int32)
            links = []
            for row in sides.a:
                mine = numbers[bounds[row] : bounds[row + 1]]
                marked[mine] = 1
                both = np.add.reduceat(marked[in_b], starts_b)
                marked[mine] = 0
                linked = 100 * both >= percent * (sizes[row] + sizes[sides.b] - both)
                linked &= sides.open_to(row) & (joined[sides.b] != joined[row])
                others, firsts = np.unique(joined[sides.b[linked]], return_index=True)
                if len(others):
                    links += [(ids[row], x) for x in ids[sides.b[linked][firsts]]]
                    joined[np.isin(joined, others)] = joined[row]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return _sorted_by_cell(members.select(*CELL, *MEMBER, "text")).mapInArrow(search, "a long, b long")
