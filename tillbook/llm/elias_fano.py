"""Elias-Fano coding of ascending numbers: near-minimal space, any entry read directly.

Of n numbers below u, each keeps its lowest log2(u / n) bits as they are. The high parts
become a bitmap with one set bit per number, in which the i-th set bit (``select``) gives
the high part of entry i. A directory of ones per 64-bit word makes that a binary search.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QBQQ")


def encode(values: np.ndarray) -> bytes:
    """``values``: non-negative and ascending; equal neighbours are fine."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1) != 0
    high = np.zeros(((top >> width) + n) // 64 * 64 + 64, bool)
    high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = True
    packed = [np.packbits(x, bitorder="little").tobytes() for x in (low.ravel(), high)]
    return _HEAD.pack(n, width, *map(len, packed)) + b"".join(packed)


class EliasFano:
    """The encoded numbers, read in place."""

    def __init__(self, data: bytes):
        self.n, self.width, low, high = _HEAD.unpack_from(data)
        self.low = np.frombuffer(data, np.uint8, low, _HEAD.size)
        self.high = np.frombuffer(data, np.uint8, high, _HEAD.size + low).view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    def __len__(self) -> int:
        return self.n

    def select(self, i: np.ndarray) -> np.ndarray:
        """Entries number ``i``."""
        i = np.asarray(i, np.int64)
        word = np.searchsorted(self.ones, i, side="right") - 1
        bits = np.unpackbits(self.high[word, None].view(np.uint8), axis=1, bitorder="little")
        seen = np.cumsum(bits, axis=1)
        place = word * 64 + np.argmax(seen == (i - self.ones[word] + 1)[:, None], axis=1)
        at = i[:, None] * self.width + np.arange(self.width)
        low = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1 if self.width else at
        return ((place - i) << self.width) + (low.astype(np.int64) << np.arange(self.width)).sum(axis=1)
