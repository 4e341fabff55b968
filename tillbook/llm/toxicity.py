"""Toxic spans in documents, tagged by a linear-chain conditional random field.

The labels say which documents are toxic, not where. So training first finds the words and
word beginnings that mark toxic documents far beyond chance, and labels their occurrences
in toxic documents as toxic tokens. The random field learns from these token labels: each
token is clean or toxic, by its own features and its neighbours' states. Forward-backward
marginals then give every token of a text a probability. Spans are tokens at 0.5 and above,
and their weight in a text, calibrated on documents that the field did not see, gives the
document's score.

Training runs on a bounded sample of labelled documents, drawn from toxic and clean ones
separately (``TRAIN_TOXIC``, ``TRAIN_CLEAN``), so that rare toxic ones aren't lost in it.
Clean documents then count by how many they stand for. Scoring covers every word of every
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import stored
from tillbook.llm.words import ALNUM, U64, Words, find_words, slices

TRAIN_TOXIC, TRAIN_CLEAN = 1_500, 5_500
#: Bytes of text collected for training: at most so many for each document of these bounds.
TRAIN_BYTES = 4096
THRESHOLD = 0.7
FEATURE_BITS = 18
#: A token's features: the word, and its first bytes. Shorter words repeat the first feature.
PREFIXES = (None, 4, 6, 8)
#: A document is worked through in chains of so many tokens, side by side. What each chain
#: passes on to its neighbours is found first, so the cuts don't show in the result.
CHAIN = 64
RESULTS = ("score", "toxic_spans")


def _features(words: Words) -> np.ndarray:
    """Feature numbers of each token, one row per kind of feature."""
    return np.stack([(words.hashes(p) >> U64(64 - FEATURE_BITS)).astype(np.int32) for p in PREFIXES])


def _chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text into chains: a (step, chain) table of token numbers, which are real, each
    column's place among all chains in the order of the texts, and the number of chains of each text."""
    counts = np.diff(bounds)
    n = -(-counts // CHAIN)
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first = np.repeat(bounds[:-1], n) + k * CHAIN
    size = np.minimum(CHAIN, np.repeat(bounds[1:], n) - first)
    order = np.argsort(-size, kind="stable")  # similar lengths together
    steps = np.arange(CHAIN)[:, None]
    real = steps < size[order]
    return np.where(real, first[order] + steps, 0), real, order, n


def _entering(through: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each chain from its text's other chains: the probability of the toxic state
    before it, and the weights of both states after it. ``through[i, j]``: of leaving a chain in
    state j when it is entered from state i."""
    first = np.cumsum(counts) - counts
    ahead, back = np.zeros(through.shape[2]), np.ones(through.shape[1:])
    longest = counts.max(initial=0)
    for k in range(1, longest):
        at = first[counts > k] + k
        clean, toxic = (1 - ahead[at - 1]) * through[0, :, at - 1].T + ahead[at - 1] * through[1, :, at - 1].T
        ahead[at] = toxic / (toxic + clean)
    for k in reversed(range(1, longest)):
        at = first[counts > k] + k
        before = through[:, 0, at] * back[0, at] + through[:, 1, at] * back[1, at]
        back[:, at - 1] = before / before.sum(axis=0)
    return ahead, back


@dataclass
class ToxicField:
    """``weights``: of each feature for the toxic state. ``moves[i, j]``: of state j after i."""

    weights: np.ndarray
    moves: np.ndarray
    calibration: np.ndarray = None

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each token's probability of being toxic."""
        out = np.zeros(features.shape[1], np.float32)
        table, real, order, counts = _chains(bounds)
        emission = sum(self.weights[row] for row in features)
        wide = 8192  # chains at a time

        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
            for c in range(0, table.shape[1], wide):
                at, ok = table[:, c : c + wide], real[:, c : c + wide]
                steps = int(ok.sum(axis=0).max())
                odds = np.exp(np.clip(emission[at[:steps]], -30, 30))
                odds[~ok[:steps]] = 1
                yield order[c : c + wide], at[:steps], ok[:steps], odds

        through = np.ones((2, 2, table.shape[1]))
        if counts.max(initial=0) > 1:
            for chains, _, ok, odds in blocks():
                through[:, :, chains] = self._through(odds, ok)
        ahead, back = _entering(through, counts)
        for chains, at, ok, odds in blocks():
            out[at[ok]] = self._pass(odds, ok, ahead[chains], back[:, chains])[ok]
        return out

    def _through(self, odds: np.ndarray, real: np.ndarray) -> np.ndarray:
        """The weight of leaving each chain in state j when it is entered from state i."""
        move = np.exp(self.moves)
        out = np.repeat(np.eye(2)[:, :, None], odds.shape[1], axis=2)
        for now, ok in zip(odds, real, strict=True):
            clean = out[:, 0] * move[0, 0] + out[:, 1] * move[1, 0]
            toxic = (out[:, 0] * move[0, 1] + out[:, 1] * move[1, 1]) * now
            new = np.stack([clean, toxic], axis=1)
            out = np.where(ok, new / new.sum(axis=(0, 1)), out)
        return out

    def _pass(self, odds: np.ndarray, real: np.ndarray, now: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Marginals of chains, given the probability of the toxic state before each (``now``) and
        the weights of both states after it (``back``)."""
        move = np.exp(self.moves)
        steps, n = odds.shape
        ahead = np.empty((steps, n))  # probability of the toxic state, given the tokens up to here
        for t in range(steps):
            toxic = ((1 - now) * move[0, 1] + now * move[1, 1]) * odds[t]
            clean = (1 - now) * move[0, 0] + now * move[1, 0]
            now = toxic / (toxic + clean)
            ahead[t] = now
        back0, back1 = back
        out = np.empty((steps, n))
        for t in reversed(range(steps)):
            toxic, clean = ahead[t] * back1, (1 - ahead[t]) * back0
            out[t] = toxic / (toxic + clean)
            weigh1, weigh0 = odds[t] * back1, back0
            new0, new1 = (move[i, 0] * weigh0 + move[i, 1] * weigh1 for i in range(2))
            scale = new0 + new1
            back0 = np.where(real[t], new0 / scale, 1)  # chains end at different steps
            back1 = np.where(real[t], new1 / scale, 1)
        return out

    def score(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A probability for each text that it is toxic; texts without words get that of a text
        without toxic tokens."""
        return 1 / (1 + np.exp(-np.clip(_summary(marginals, bounds) @ self.calibration, -30, 30)))


def _summary(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What a text's score depends on: its toxic tokens, counted by squared probability, so that
    the many tokens of a long clean text that are barely suspicious don't add up, and its length,
    where all texts of one chain or less count alike."""
    total = np.concatenate([[0], np.cumsum(marginals.astype(np.float64) ** 2)])
    toxic = np.maximum(total[bounds[1:]] - total[bounds[:-1]], 0)
    length = np.log(np.maximum(np.diff(bounds), CHAIN))
    return np.stack([np.ones(len(toxic)), np.log(toxic + 0.02), length], axis=1)


def _token_labels(features: np.ndarray, words: Words, toxic: np.ndarray, clean_weight: float) -> np.ndarray:
    """Tokens of toxic texts with a feature that marks toxic texts beyond chance."""
    rate = max(toxic.mean(), 1e-6)
    owners = words.owners()
    marked = np.zeros(features.shape[1], bool)
    for row in features:
        once = np.unique(row.astype(np.int64) * len(toxic) + owners)
        feature, text = once // len(toxic), once % len(toxic)
        hits = np.bincount(feature, weights=toxic[text], minlength=1 << FEATURE_BITS)
        all_ = np.bincount(feature, minlength=1 << FEATURE_BITS)
        with np.errstate(divide="ignore", invalid="ignore"):
            surprise = hits * np.log(hits / (all_ * rate))
        strong = (hits >= 4) & (hits > 0.75 * (hits + clean_weight * (all_ - hits))) & (surprise > 7.5)
        marked |= strong[row]
    return marked & toxic[owners].astype(bool)


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 20, clean_weight: float = 1.0) -> ToxicField:
    """Fit the field on two thirds of the texts and its calibration on the rest. Without both
    toxic and clean texts, all scores are low. ``clean_weight``: how many clean texts each one
    stands for, if toxic texts are overrepresented."""
    field = ToxicField(np.zeros(1 << FEATURE_BITS, np.float32), np.log([[0.98, 0.02], [0.5, 0.5]]))
    fit = np.arange(len(texts)) % 3 != 0
    words = find_words(texts.filter(pa.array(fit)), ALNUM)
    features = _features(words)
    labels = _token_labels(features, words, toxic[fit], clean_weight) if fit.any() else np.zeros(0, bool)
    if labels.any():
        follows = np.ones(len(labels), bool)
        follows[words.bounds[:-1][words.counts() > 0]] = False
        before = np.where(follows, np.roll(labels, 1), False)
        seen = np.array([[(before == i)[labels == j].sum() for j in (0, 1)] for i in (0, 1)], float)
        field.moves = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True))
        size = np.full(1 << FEATURE_BITS, 1e-3)
        for _ in range(rounds):
            error = labels - field.marginals(features, words.bounds)
            slope = sum(np.bincount(row, weights=error, minlength=len(size)) for row in features)
            slope -= 0.05 * field.weights
            size += slope**2
            field.weights += (1.0 * slope / np.sqrt(size)).astype(np.float32)
    held = find_words(texts.filter(pa.array(~fit)), ALNUM)
    x = _summary(field.marginals(_features(held), held.bounds), held.bounds)
    weight = np.where(toxic[~fit] > 0, 1.0, clean_weight)
    field.calibration = _logistic(x, toxic[~fit], weight)
    if field.calibration[2] > 0:  # length alone never makes a text toxic
        field.calibration = np.append(_logistic(x[:, :2], toxic[~fit], weight), 0.0)
    return field


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method, with steps of bounded length."""
    w = np.zeros(x.shape[1])
    w[0] = -3.0
    start = w.copy()
    if len(y) and 0 < y.sum() < len(y):
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
            step = np.linalg.solve(curve, x.T @ (weight * (y - p)) - penalty * (w - start))
            w += step / max(1.0, np.abs(step).max())
    return w


def train_on_labels(
    docs: DataFrame, labels: DataFrame, n_toxic: int = TRAIN_TOXIC, n_clean: int = TRAIN_CLEAN, mean_bytes: int = TRAIN_BYTES
) -> ToxicField:
    """Train on documents of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers: at most
    ``n_toxic`` toxic and ``n_clean`` clean ones, chosen by a hash of their ids. Their texts hold at
    most ``mean_bytes`` times these numbers of bytes; a document that doesn't fit is passed over."""
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = {row["toxic"]: row["n"] for row in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    toxic, clean = (labels.where(F.col("toxic") == k).orderBy(*order).limit(n) for k, n in ((1, n_toxic), (0, n_clean)))
    chosen = F.broadcast(toxic.union(clean))
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")
    room, left_out = {1: n_toxic * mean_bytes, 0: n_clean * mean_bytes}, []
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    for doc_id, label, n in sample.select("doc_id", "toxic", size).orderBy(*order).collect():
        if n <= room[label]:
            room[label] -= n
        else:
            left_out.append(doc_id)
    rows = sample.where(~F.col("doc_id").isin(left_out)).toArrow().sort_by("doc_id")
    texts = rows.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks or [pa.array([], pa.string())])
    is_toxic = rows.column("toxic").to_numpy().astype(float)
    hits = is_toxic.sum()
    both = 0 < hits < len(is_toxic)
    clean_weight = known[0] / (len(is_toxic) - hits) * hits / known[1] if both else 1.0
    return train(texts, is_toxic, clean_weight=clean_weight)


def tag_toxicity(docs: DataFrame, field: ToxicField) -> DataFrame:
    """``docs`` with two more columns: ``score``, the probability that the text is toxic, and
    ``toxic_spans``, the character ranges (``start``, ``end`` exclusive) of toxic tokens.

    Null and empty texts have no spans and the low score of a text without toxic tokens.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop(*RESULTS)
    fields = docs.schema.fieldNames()
    shared = docs.sparkSession.sparkContext.broadcast(field)
    result = docs.select(
        "*",
        F.lit(0.0).alias("score"),
        F.array().cast("array<struct<start:int,end:int>>").alias("toxic_spans"),
    ).schema

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                words = find_words(part.column("text"), ALNUM)
                marginals = field.marginals(_features(words), words.bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array(field.score(marginals, words.bounds)),
                        _spans(words, np.flatnonzero(marginals >= 0.5), part.column("text")),
                    ],
                    names=[*fields, *RESULTS],
                )

    return docs.mapInArrow(tag, result)


def _spans(words: Words, toxic: np.ndarray, texts: pa.Array) -> pa.Array:
    """Character ranges of words within their texts."""
    of = np.searchsorted(words.bounds, toxic, side="right") - 1
    sizes = np.array([x or 0 for x in pc.binary_length(texts).to_pylist()], np.int64)
    first = np.cumsum(sizes) - sizes
    whole = (words.data & 0xC0) != 0x80  # bytes that begin a character
    before = np.concatenate([[0], np.cumsum(whole)])
    ranges = [(before[x[toxic]] - before[first[of]]).astype(np.int32) for x in (words.starts, words.ends)]
    offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in ranges], ["start", "end"]))
