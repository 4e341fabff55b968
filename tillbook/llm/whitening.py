"""Whitening of embeddings with exactly computed principal components.

Vectors become integers, so that sums, covariances and the characteristic polynomial are exact: the
components don't depend on how rows are dealt out, and hold for nearly equal variances too. A vector
that occurs many times counts once in the fit, or copies would pull the components towards them.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.exact_eigen import ROOT_BITS, characteristic_polynomial, largest_roots, null_vectors

#: Steps an entry of 1.0 is divided into.
SCALE = 256
_LIMB = 21  # bits of a part of a number, so that sums of products of parts are exact as doubles
_LIMB_ROWS = 1 << 10
_FLUSH_ROWS = 1 << 20
_MOST = 10**38


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with per-dimension ``sums``; ``components`` as rows, with their ``variances`` and
    ``explained`` shares of all variance. ``identity_error``: largest entry by which the covariance
    of the whitened vectors departs from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: Column) -> Column:
    """Neither null nor with null, infinite or NaN entries."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf"))
    )


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Entries in steps of 1 / SCALE, rounded down; short vectors end in zeros."""
    column = column.cast(pa.large_list(pa.float64()))
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    steps = np.floor(np.asarray(column.flatten()) * SCALE)
    top = float(1 << 62)
    out[np.arange(width) < sizes[:, None]] = np.clip(steps, -top, top).astype(np.int64)
    return out


def _packed(x: np.ndarray) -> list[bytes]:
    """Each row as bytes, in the narrowest integers that hold it: equal rows give equal bytes."""
    need = np.maximum(x.max(axis=1, initial=0), -1 - x.min(axis=1, initial=0))
    kinds = np.searchsorted([1 << 7, 1 << 15, 1 << 31], need, side="right")
    out = [b""] * len(x)
    for kind, dtype in enumerate(("i1", "<i2", "<i4", "<i8")):
        for k in np.flatnonzero(kinds == kind):
            out[k] = bytes([kind]) + x[k].astype(dtype).tobytes()
    return out


def _unpacked(rows: list[bytes], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    kinds = np.array([row[0] for row in rows], np.int64)
    for kind, dtype in enumerate(("i1", "<i2", "<i4", "<i8")):
        at = np.flatnonzero(kinds == kind)
        if len(at):
            out[at] = np.frombuffer(b"".join(rows[k][1:] for k in at), dtype).reshape(len(at), width)
    return out


def _products(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``x.T @ x`` as (shift, matrix) parts, whose sum times 2**shift is exact. ``x`` leads with a
    column of ones, so sums and the number of rows are in it too."""
    limbs, rest = [], x
    while True:
        low = ((rest + (1 << (_LIMB - 1))) & ((1 << _LIMB) - 1)) - (1 << (_LIMB - 1))  # signed part
        limbs.append(low.astype(float))
        rest = (rest - low) >> _LIMB
        if not rest.any():
            break
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            blocks = range(0, len(x), _LIMB_ROWS)
            yield (i + j) * _LIMB, sum((a[k : k + _LIMB_ROWS].T @ b[k : k + _LIMB_ROWS]).astype(np.int64) for k in blocks)


def scatter(vectors: DataFrame, column: str, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Over the distinct vectors: their number, per-dimension sums, and n * sum(x x') - S S', which is
    n squared times the covariance, all as Python integers. Only sums leave the tasks: one number
    for each pair of dimensions."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(set(_packed(_integers(batch.column(0), width))))
            yield pa.record_batch([pa.array(rows, pa.binary())], names=["x"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        rows = 0

        def flushed() -> pa.RecordBatch:
            cells = pa.array([m.ravel().tolist() for m in sums.values()], pa.list_(pa.int64()))
            return pa.record_batch([pa.array(list(sums), pa.int32()), cells], names=["shift", "cells"])

        for batch in batches:
            x = _unpacked(batch.column(0).to_pylist(), width)
            x = np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1)
            for shift, part in _products(x):
                sums[shift] = sums.get(shift, 0) + part
            rows += len(x)
            if rows >= _FLUSH_ROWS:
                yield flushed()
                sums, rows = {}, 0
        if sums:
            yield flushed()

    distinct = vectors.select(column).mapInArrow(pack, "x binary").distinct()
    parts = distinct.mapInArrow(multiply, "shift int, cells array<long>")
    cells = parts.select("shift", F.posexplode("cells").alias("cell", "part"))
    totals = cells.groupBy("shift", "cell").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    side = width + 1
    full = np.zeros(side * side, object)
    for row in totals.collect():  # at most a few numbers for each pair of dimensions
        full[row.cell] += int(row.total) << row.shift
    full = full.reshape(side, side)
    n, sums = int(full[0, 0]), full[0, 1:]
    return n, sums, n * full[1:, 1:] - np.outer(sums, sums)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """Principal components of the usable vectors, largest variance first. Directions without
    variance are left out, so fewer components, or none, may come back. None without any
    usable entry. Shorter vectors count as if they ended in zeros."""
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(column))).select(column)
    width = rows.agg(F.max(F.size(column))).first()[0]
    if not width:
        return None
    n, sums, spread = scatter(rows, column, width)
    roots = [r for r in largest_roots(characteristic_polynomial(spark, spread), components) if r > 1]
    found = null_vectors(spread, roots)
    trace = sum(int(spread[i, i]) for i in range(width))
    variances = np.array([float(decimal.Decimal(r) / (1 << ROOT_BITS) / (n * n)) for r in roots])
    explained = np.array([float(decimal.Decimal(r) / (1 << ROOT_BITS) / trace) for r in roots])
    scaled = found / np.sqrt(variances)[:, None]
    covariance = scaled @ (spread / (n * n)).astype(float) @ scaled.T
    error = float(np.abs(covariance - np.eye(len(roots))).max(initial=0))
    return Whitening(n, sums, found, variances, explained, error)


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """For each usable vector and component: ``key``, ``component`` (from 1), ``whitened`` (the centred
    vector's length along the component, in standard deviations), and ``deviation``, the exact square
    of the vector's distance from the mean, times n squared and in squared steps of 1 / SCALE (null
    from 10**38).
    Null and non-finite vectors give no rows; other columns are ignored."""
    rows = vectors.where(usable(F.col(column))).select(key, column)
    kind = rows.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, component int, whitened double, deviation decimal(38,0)"
    if model is None or not len(model.components):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, k = model.n, model.sums, len(model.components)
    width = len(sums)
    mean = (sums / n).astype(float)
    onto = (model.components / np.sqrt(model.variances)[:, None]).T
    length = sum(int(s) * int(s) for s in sums)
    largest = max(1, *(abs(int(s)) for s in sums))
    whole = sums.astype(np.int64) if largest < 1 << 62 else sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column(1), width)
            high = int(max(x.max(initial=0), -x.min(initial=0), 1))
            exact = x if max(high, largest) * high * width < 1 << 62 else x.astype(object)
            squares, along = (exact * exact).sum(axis=1).astype(object), (exact @ whole).astype(object)
            deviation = n * n * squares - 2 * n * along + length
            values = (x - mean) @ onto
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(values.ravel()),
                    pa.array([decimal.Decimal(int(d)) if d < _MOST else None for d in deviation for _ in range(k)], pa.decimal128(38, 0)),
                ],
                names=[key, "component", "whitened", "deviation"],
            )

    return rows.mapInArrow(project, schema)
