"""Word boundaries and 64-bit word hashes of whole text columns, computed on Arrow buffers.

A word is a run of bytes from an ``Alphabet``. All work is vectorised over the bytes
of a batch, in blocks that fit the CPU cache, so a very long text needs no more scratch
memory than a short one. Hashes depend on the words alone: every task, retry and run
gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_LENGTH = U64(0xD1B54A32D192ED03)
_STEP = U64(0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes make up words, and a 64-bit code for each byte. Bytes with the same
    code count as the same letter."""

    is_word: np.ndarray
    codes: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words of all bytes but ``separators``. With ``fold_case``, A-Z read as a-z."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    codes = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return Alphabet(is_word, codes)


WHITE = b" \t\n\x0b\x0c\r"
#: Words between white space, as written.
PLAIN = alphabet(WHITE, fold_case=False)
#: Words between white space, A-Z lower-cased.
FOLDED = alphabet(WHITE, fold_case=True)
#: Runs of letters and digits, A-Z lower-cased; every non-ASCII character counts as a letter.
ALNUM = alphabet(
    bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())), fold_case=True
)

_powers = np.ones(1, U64), np.ones(1, U64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of them."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, U64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=U64))
        if size > 4 * BLOCK:  # one giant word: use once, don't keep
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


@dataclass
class Words:
    """Words of a batch of texts. Word ``i`` covers ``data[starts[i]:ends[i]]``; text ``d``
    has the words ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    letters: Alphabet

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        return run_hashes(self.data, self.starts, self.ends, self.letters.codes, prefix)


def run_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray, prefix: int | None = None
) -> np.ndarray:
    """A 64-bit hash of each run ``data[start:end]`` of letters that ``codes`` numbers."""
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(out):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, lo + BLOCK)))
        hi = ends[j - 1]
        power, inverse = _power_tables(int(hi - lo) + 1)
        run = np.zeros(hi - lo + 1, U64)
        np.cumsum(codes[data[lo:hi]] * power[: hi - lo], out=run[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        if prefix is not None:
            e = np.minimum(e, s + prefix)
        out[i:j] = mix((run[e] - run[s]) * inverse[s] + (e - s).astype(U64) * _LENGTH)
        i = j
    return out


def find_words(texts: pa.Array, letters: Alphabet) -> Words:
    """The words of each text; a null text has none."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or bounds[0] == bounds[-1]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64), letters)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = letters.is_word[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(raw))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return Words(raw, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds), letters)


def ngram_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``width`` consecutive entries, by its first entry. Runs may
    cross from one text into the next: callers mask those."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    entries = mix(hashes + U64(seed)) if seed else hashes
    out = entries[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += entries[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``max_bytes`` of text, one row at least."""
    column_data = batch.column(column).cast(pa.large_binary())
    if not batch.num_rows:
        return
    ends = np.frombuffer(column_data.buffers()[1], np.int64)[
        column_data.offset : column_data.offset + batch.num_rows + 1
    ]
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + max_bytes, side="right")) - 1)
        yield batch.slice(i, min(j, batch.num_rows) - i)
        i = min(j, batch.num_rows)
