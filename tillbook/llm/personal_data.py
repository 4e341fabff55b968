"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the well-formed ones. A semi-Markov conditional random field looks
through the rest of each text for others. It scores whole candidate spans, not single
tokens: how many digits a span has, whether they pass the card checksum, what it begins
with. Dynamic programming over spans of at most ``MAX_TOKENS`` tokens then chooses
boundaries and kinds jointly. The field learns from what the strict patterns find in a
bounded sample of documents (``TRAIN_DOCUMENTS``).
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 20
TRAIN_DOCUMENTS = 8_000
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits: one that begins at its start would do as well.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT, _CUE = re.compile("[0-9]"), re.compile("[0-9@]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|.", re.DOTALL)

Span = tuple[int, int, int]  # start, number of the kind, end


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the next address may begin
    at = text.find("@")
    while at >= 0:
        name = text[max(free, at - 65536) : at]
        size = len(name) - len(name.rstrip(_LOCAL))
        while size == len(name) and at - size > free:  # a local part beyond the window
            name = text[max(free, at - 2 * len(name)) : at]
            size = len(name) - len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def strict_matches(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and without overlaps within a kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() < 38 and 14 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(digits_of(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _regions(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches of neighbouring words with digits or ``@``, outside the spans ``taken``."""
    walls = sorted((a, b) for a, _, b in taken) + [(len(text), len(text))]
    low = 0
    for wall, after in walls:
        while low < wall and (cue := _CUE.search(text, low, wall)):
            start = cue.start()
            while start > low and not text[start - 1].isspace():
                start -= 1
            end = cue.end()
            while end < wall:
                if not text[end].isspace():
                    end += 1
                    continue
                word = end + 1
                while word < wall and not text[word].isspace():
                    word += 1
                if text[end] != " " or not _CUE.search(text, end, word):
                    break
                end = word
            yield start, end
            low = end
        low = max(low, after)


def _boundaries(text: str, start: int, end: int) -> np.ndarray:
    """Where the tokens of a region begin, and its end."""
    return np.fromiter(chain((m.start() for m in _TOKEN.finditer(text, start, end)), (end,)), np.int64)


def _candidates(text: str, cuts: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidate spans that begin at the boundaries ``low`` to ``high`` (exclusive) of a region, as first
    and last boundary, and their features. A candidate has seven digits or an ``@`` and doesn't cut a word.

    What a span holds is read from running counts over the stretch of text, so a span costs the same
    however long it is."""
    top = min(high + MAX_TOKENS, len(cuts) - 1)
    base, part = int(cuts[low]), text[cuts[low] : cuts[top]]
    at = cuts[low : top + 1] - base
    code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = np.minimum(code, 128)
    letter = _ASCII_LETTERS[plain]
    for k in np.flatnonzero(code > 127):
        letter[k] = part[k].isalpha()
    digit = (code >= 48) & (code <= 57)
    word = letter | digit
    for k in np.flatnonzero(code > 127):
        word[k] = part[k].isalnum()

    # a boundary inside a word is none for spans, but at the ends of the region
    free = np.ones(len(at), bool)
    free[1:-1] = ~(word[at[1:-1] - 1] & word[at[1:-1]])
    if low:
        free[0] = not (text[base - 1].isalnum() and word[0])
    if top < len(cuts) - 1:
        free[-1] = not (word[-1] and text[cuts[top]].isalnum())
    begins = np.flatnonzero(free[: high - low])
    begins = begins[[not part[k].isspace() for k in at[begins]]]
    first = np.repeat(begins, MAX_TOKENS)
    last = first + np.tile(np.arange(1, MAX_TOKENS + 1), len(begins))
    inside = last < len(at)
    first, last = first[inside], last[inside]

    digits, ats = _running(digit), _running(code == 64)
    a, b = at[first], at[last]
    fits = free[last] & ((digits[b] - digits[a] >= 7) | (ats[b] > ats[a]))
    first, last, a, b = first[fits], last[fits], a[fits], b[fits]

    def count(mask: np.ndarray) -> np.ndarray:
        total = _running(mask)
        return total[b] - total[a]

    n, n_at = digits[b] - digits[a], ats[b] - ats[a]
    space, dot, dash = count(code == 32), count(code == 46), count(code == 45)
    other = b - a - n
    # Card checksum: every second digit from the right counts double, so it depends on how many
    # digits follow. One running sum for each of the two ways to begin.
    value = np.where(digit, code.astype(np.int64) - 48, 0)
    double = 2 * value - 9 * (value > 4)
    odd = digits[:-1] % 2 == 1
    sums = [_running(np.where(odd == way, value, double)) for way in (False, True)]
    # the last digit of the span has the number digits[b] - 1 and counts once
    single = (digits[b] - 1) % 2 == 1
    luhn = np.where(single, sums[1][b] - sums[1][a], sums[0][b] - sums[0][a]) % 10 == 0
    long_card = (n >= 14) & (n <= 19)
    card_text = other == space + dash
    head, clean_end = code[a], word[b - 1]
    address = np.zeros(len(a), bool)
    for k in np.flatnonzero((dot == 3) & (other == 3) & (n <= 12)):
        numbers = part[a[k] : b[k]].split(".")
        address[k] = all(0 < len(x) < 4 and int(x) < 256 for x in numbers)
    mailbox = np.zeros(len(a), bool)
    for k in np.flatnonzero(n_at == 1):
        name, _, domain = part[a[k] : b[k]].partition("@")
        mailbox[k] = bool(name) and "." in domain.strip(".")
    features = [
        np.ones(len(a), bool),
        clean_end,
        word[a],
        n < 10,
        (n >= 10) & (n <= 12),
        n > 15,
        long_card & card_text & luhn,
        long_card & ~luhn,
        card_text,
        other == space + dash + dot + count((code == 40) | (code == 41) | (code == 43)),
        head == 43,
        ((head == 43) | (head == 40)) & (n >= 10) & (n <= 15) & clean_end,
        address,
        mailbox,
        (n_at > 0) & (space == 0),
        n_at > 1,
        count(letter) > 0,
        space > 0,
    ]
    return np.stack([first, last], axis=1) + low, np.stack(features, axis=1).astype(float)


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


_ASCII_LETTERS = np.array([chr(c).isalpha() for c in range(128)] + [False])
N_FEATURES = 18
#: Boundaries whose candidate spans are scored at a time.
PIECE = 8192


class SpanField:
    """Weights of span features for each kind. A token outside of spans scores 0."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((N_FEATURES, len(KINDS))) if weights is None else weights

    def worthwhile(self, pairs: np.ndarray, features: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Candidates that score above 0, as first and last boundary, kind and score. No others can be
        part of a best segmentation."""
        scores = features @ self.weights
        kinds = scores.argmax(axis=1)
        best = scores[np.arange(len(scores)), kinds]
        good = best > 0
        return zip(*pairs[good].T.tolist(), kinds[good].tolist(), best[good].tolist())

    def best(self, spans: Iterable[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
        """The best segmentation of a region into ``spans`` (``worthwhile``) and single tokens, as
        (first, last boundary, kind). ``spans`` come by first boundary."""
        # totals change only where a span ends; each is final once all spans that end there have begun
        ends, totals, choices = [0], [0.0], [None]
        open_: dict[int, tuple[float, tuple[int, int, int]]] = {}
        at = -1
        for i, j, kind, score in chain(spans, [(sys.maxsize, 0, 0, 0.0)]):
            for end in sorted(e for e in open_ if e <= i) if i > at else ():
                total, span = open_.pop(end)
                if total > totals[-1]:
                    ends.append(end)
                    totals.append(total)
                    choices.append(span)
            at = i  # all totals up to here are known
            total = totals[-1] + score
            if j not in open_ or total > open_[j][0]:
                open_[j] = total, (i, j, kind)
        out, k = [], len(ends) - 1
        while k > 0:
            out.append(choices[k])
            k = bisect_right(ends, choices[k][0]) - 1
        return out[::-1]

    def gradient(self, n: int, pairs: list[tuple[int, int]], features: np.ndarray, gold: set) -> np.ndarray:
        """Slope of the log-likelihood of the spans ``gold``: observed less expected features."""
        scores = np.exp(np.clip(features @ self.weights, -30, 30))
        ahead, back = np.zeros(n + 1), np.zeros(n + 1)
        ahead[0] = back[n] = 1
        spans = sorted(range(len(pairs)), key=lambda k: pairs[k][1])
        at = 0
        for j in range(1, n + 1):
            ahead[j] = ahead[j - 1]
            while at < len(spans) and pairs[spans[at]][1] == j:
                ahead[j] += ahead[pairs[spans[at]][0]] * scores[spans[at]].sum()
                at += 1
        spans.sort(key=lambda k: -pairs[k][0])
        at = 0
        for i in reversed(range(n)):
            back[i] = back[i + 1]
            while at < len(spans) and pairs[spans[at]][0] == i:
                back[i] += back[pairs[spans[at]][1]] * scores[spans[at]].sum()
                at += 1
        first, last = np.array(pairs).T
        expected = scores * (ahead[first] * back[last] / ahead[n])[:, None]
        observed = np.array([[(i, j, kind) in gold for kind in range(len(KINDS))] for i, j in pairs], float)
        return features.T @ (observed - expected)


def train(
    texts: list[str], rounds: int = 80, max_boundaries: int = 200, max_patterns: int = 600, max_times: int = 50
) -> SpanField:
    """Learn span weights from what the strict patterns find. Regions that look alike count
    together, up to ``max_times``. Training leaves out regions of ``max_boundaries`` places where a span
    may begin or end, or more, and all but the ``max_patterns`` most frequent kinds of region. Searches
    leave out nothing."""
    seen: Counter = Counter()
    for text in texts:
        strict = strict_matches(text)
        for start, end in _regions(text, []):
            cuts = _boundaries(text, start, end)
            if len(cuts) >= max_boundaries:
                continue
            spans, features = _candidates(text, cuts, 0, len(cuts) - 1)
            if len(spans):
                pairs = list(map(tuple, spans.tolist()))
                place = {c: k for k, c in enumerate(cuts.tolist())}
                gold = frozenset((place.get(a), place.get(b), kind) for a, kind, b in strict if start <= a < end)
                seen[len(cuts) - 1, tuple(pairs), features.tobytes(), gold] += 1
    field = SpanField(np.full((N_FEATURES, len(KINDS)), 0.0))
    field.weights[0] = -4.0
    size = np.full_like(field.weights, 1e-3)
    common = seen.most_common(max_patterns)
    for _ in range(rounds if common else 0):
        slope = -0.1 * field.weights
        for (n, pairs, raw, gold), count in common:
            features = np.frombuffer(raw).reshape(-1, N_FEATURES)
            slope += min(count, max_times) * field.gradient(n, list(pairs), features, gold)
        size += slope**2
        field.weights += 0.5 * slope / np.sqrt(size)
    return field


def train_on_documents(docs: DataFrame, limit: int = TRAIN_DOCUMENTS) -> SpanField:
    """Train on at most ``limit`` documents, chosen by a hash of their ids."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(limit)
    with_cue = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    rows = with_cue.join(F.broadcast(chosen), "doc_id", "left_semi").toArrow().sort_by("doc_id")
    return train(rows.column("text").to_pylist())


def all_matches(text: str, field: SpanField) -> list[tuple[int, int, int, bool]]:
    """Strict matches and the field's further finds, by start and kind."""
    if "@" not in text and not _DIGIT.search(text):
        return []
    strict = strict_matches(text)
    found = [(*span, True) for span in strict]
    for start, end in _regions(text, strict):
        cuts = _boundaries(text, start, end)
        pieces = ((low, min(low + PIECE, len(cuts) - 1)) for low in range(0, len(cuts) - 1, PIECE))
        spans = chain.from_iterable(field.worthwhile(*_candidates(text, cuts, *piece)) for piece in pieces)
        found += [(int(cuts[i]), kind, int(cuts[j]), False) for i, j, kind in field.best(spans)]
    return sorted(found)


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` with a column ``spans``: kind, character range (``end`` exclusive), and ``base``,
    whether a strict pattern found it. Null and empty texts have none. A column of ``docs``
    with this name is replaced."""
    docs = docs.drop("spans")
    fields = docs.schema.fieldNames()
    shared = docs.sparkSession.sparkContext.broadcast(field)
    result = docs.select("*", F.array().cast(SPANS).alias("spans")).schema
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans = [
                    [
                        {"kind": KINDS[k], "start": a, "end": b, "base": base}
                        for a, k, b, base in all_matches(text or "", shared.value)
                    ]
                    for text in part.column("text").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(spans, pa.list_(kind))], names=[*fields, "spans"]
                )

    return docs.mapInArrow(find, result)
