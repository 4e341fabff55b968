"""Largest eigenvalues and eigenvectors of an integer matrix, from its exact characteristic polynomial.

The polynomial is computed modulo many primes, which Spark tasks share, and put together by Chinese
remaindering, so no coefficient is rounded. A covariance matrix has only real roots. For such a
polynomial, Descartes' rule of signs counts the roots above a point exactly, repeated ones included;
this isolates the largest roots, however close they lie. Inverse iteration with as many digits as the
matrix needs then finds the vectors that the matrix less a root sends to zero.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Binary places of the roots.
ROOT_BITS = 64
_FIRST_PRIME_BELOW = 1 << 31


def _is_prime(n: int) -> bool:
    """Miller-Rabin, exact for odd numbers from 9 below 3,215,031,751."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_with_product_above(bound: int) -> list[int]:
    """Different primes just below 2**31, as many as the bound needs."""
    found, product, n = [], 1, _FIRST_PRIME_BELOW + 1
    while product <= bound:
        n -= 2
        if _is_prime(n):
            found.append(n)
            product *= n
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo the prime ``p``, highest power first."""
    h = np.array(matrix % p, np.int64)
    n = len(h)
    for k in range(1, n - 1):  # similar matrix with zeros below the first subdiagonal
        rows = np.flatnonzero(h[k:, k - 1]) + k
        if not len(rows):
            continue
        if rows[0] != k:
            h[[k, rows[0]]] = h[[rows[0], k]]
            h[:, [k, rows[0]]] = h[:, [rows[0], k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)  # polynomials of the leading blocks, lowest power first
    leading[0, 0] = 1
    for k in range(n):
        below = np.ones(k + 1, np.int64)  # products of the subdiagonal from each column to this one
        for i in range(k - 1, -1, -1):
            below[i] = below[i + 1] * h[i + 1, i] % p
        part = (leading[: k + 1] * (h[: k + 1, k] * below % p)[:, None] % p).sum(axis=0)
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - part) % p
    return leading[n, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x I - matrix), highest power first, for a symmetric matrix of Python
    integers without negative eigenvalues. Every task works on some of the primes."""
    n = len(matrix)
    trace = sum(int(matrix[i, i]) for i in range(n))
    # with roots of a given sum, the coefficients are largest when all roots are equal
    primes = primes_with_product_above(2 * (2 + trace // max(1, n)) ** n)
    held = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rests = [polynomial_modulo(held.value, p).tolist() for p in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "rests": rests})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    frame = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    found = frame.mapInPandas(residues, "prime long, rests array<long>").collect()
    held.unpersist()
    product = math.prod(row.prime for row in found)
    coefficients = [0] * (n + 1)
    for row in found:
        others = product // row.prime
        unit = others * pow(others, -1, row.prime)
        for k, rest in enumerate(row.rests):
            coefficients[k] += rest * unit
    half = product // 2
    return [(c + half) % product - half for c in coefficients]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``point``: the changes of sign
    among the coefficients after moving the point to zero."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += point * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots in falling order, each times 2**ROOT_BITS and rounded up. All
    roots must be real and at least zero; a repeated root is listed as often as it counts."""
    scaled = [c << (ROOT_BITS * k) for k, c in enumerate(polynomial)]
    known = {-1: len(scaled) - 1, (-scaled[1] if len(scaled) > 1 else 0): 0}  # the roots' sum lies above none

    def above(point: int) -> int:
        if point not in known:
            known[point] = roots_above(scaled, point)
        return known[point]

    def sign(point: int) -> int:
        value = 0
        for c in scaled:
            value = value * point + c
        return (value > 0) - (value < 0)

    found = []
    for place in range(1, min(count, len(scaled) - 1) + 1):
        low = max(x for x, n in known.items() if n >= place)
        high = min(x for x, n in known.items() if n < place)
        while high - low > 1 and above(low) - above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= place else (low, middle)
        after = (-1) ** above(high)  # the sign between this root, now alone, and the next one above it
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if sign(middle) in (0, after) else (middle, high)
        found.append(high)
    return found


def null_vectors(matrix: np.ndarray, roots: list[int], steps: int = 4) -> np.ndarray:
    """For each root a unit vector that ``matrix`` less the root sends to zero, as rows of doubles.
    The vectors of a repeated root are at right angles to each other. Of a vector and its opposite,
    the one whose largest entry is positive is taken."""
    n = len(matrix)
    trace = sum(int(matrix[i, i]) for i in range(n))
    digits = 2 * (len(str(trace)) + ROOT_BITS // 3) + 20
    vectors: list[np.ndarray] = []
    with decimal.localcontext(decimal.Context(prec=digits, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)):
        whole = np.array([[decimal.Decimal(int(x)) for x in row] for row in matrix], object)
        tiny = decimal.Decimal(max(1, trace)).scaleb(-digits)
        for root in roots:
            upper, order = whole.copy(), np.arange(n)
            upper[range(n), range(n)] -= decimal.Decimal(root) / (1 << ROOT_BITS)
            for k in range(n):  # triangular factors, kept in one matrix
                best = k + int(np.argmax(abs(upper[k:, k])))
                upper[[k, best]], order[[k, best]] = upper[[best, k]], order[[best, k]]
                if abs(upper[k, k]) < tiny:
                    upper[k, k] = tiny
                upper[k + 1 :, k] /= upper[k, k]
                upper[k + 1 :, k + 1 :] -= upper[k + 1 :, k, None] * upper[k, k + 1 :]
            x = np.array([decimal.Decimal(1 + (i * i + 3 * len(vectors) * i) % 17) for i in range(n)], object)
            for _ in range(steps):
                x = x[order]
                for k in range(1, n):
                    x[k] -= upper[k, :k] @ x[:k]
                for k in range(n - 1, -1, -1):
                    x[k] = (x[k] - (upper[k, k + 1 :] @ x[k + 1 :] if k + 1 < n else 0)) / upper[k, k]
                x = x / max(abs(x))
                for other in vectors:
                    x = x - other * (x @ other)
                x = x / (x @ x).sqrt()
            vectors.append(x if x[int(np.argmax(abs(x)))] > 0 else -x)
    return np.array(vectors, float).reshape(len(roots), n)
