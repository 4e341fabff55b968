"""Token alignment, byte-context scores and whitening against plain versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import plain
from tillbook.llm import exact_eigen, ppm, token_alignment, whitening
from tillbook.llm.piece_encoder import PieceEncoder
from tillbook.llm.queries import piece_model_file, tokenizer_file
from tillbook.llm.spaced_encoder import SpacedEncoder

# made-up texts, with what trips encoders: white space, controls, marks, emoji, foreign letters
TEXTS = [
    None, "", " ", "  two  spaces ", "plain words, plain words.", "it's they'll WE'RE", "tab\tand\n\nlines\r\n", "a▁b",
    "<|endoftext|> quoted <s> </s> <0x41>", "smile \U0001f600\U0001f680 now", "русский текст 日本語のテキスト", "é é ﬁ",
    "\x00 null", "x" * 3000, "plain words, plain words.", "﻿bom ​ zero", "12 345 6789", "Ᲊ's Ɤ'll",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice(TEXTS[4:]) for _ in range(4)) for _ in range(20)] + ["again and again"] * 30
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return frame.withColumns({c: F.lit("x") for c in ("n", "key", "groups", "score", "copies")})


def test_encoders_give_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids, counts = PieceEncoder(tokenizer.to_str()).encode(pa.array(TEXTS))
    want = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in TEXTS]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
    model = SentencePieceProcessor(model_file=piece_model_file())
    encoder = SpacedEncoder(model.serialized_model_proto())
    exact = [x for x in TEXTS if x and "▁" not in x]
    ids, counts = encoder.encode(pa.array(exact))
    want = model.encode(exact)
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
    assert encoder.lossy in encoder.encode(pa.array(["a▁b"]))[0]


def _tokens(text, tokenizer, model):
    """(id, bytes) of both tokenizers, or nothing where a side loses bytes."""
    to_byte = {c: b for b, c in enumerate(_byte_letters())}
    if not text:
        return [[], []]
    a = [(i, bytes(to_byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text).ids]
    b = []
    for i in model.encode(text):
        name = model.id_to_piece(i)
        b.append((i, bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()))
    right = all(b"".join(x for _, x in side) == (" " + text).encode() for side in (a, b))
    return [a, b] if right else [[], []]


def _byte_letters():
    """The letters by which a byte-level vocabulary writes the bytes 0 to 255."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def test_token_alignment(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=piece_model_file())
    sides = {row.doc_id: _tokens(row.text, tokenizer, model) for row in docs.collect()}
    groups = {k: plain.token_groups(side) for k, side in sides.items()}
    links = Counter((a[-1], b[-1]) for some in groups.values() for a, b in some)
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    found, pairs = token_alignment.align_documents(docs, tokenizer_file(), piece_model_file())
    want = {}
    for k, some in groups.items():
        counts = [links[a[-1], b[-1]] for a, b in some]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in some)
        best = sum(n == most[b[-1]] for n, (_, b) in zip(counts, some, strict=True))
        want[k] = (*map(len, sides[k]), len(some), len(some), best, sum(counts), text)
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == want
    assert {(r.a_id, r.b_id): (r.links, r.best) for r in pairs.collect()} == {k: (n, n == most[k[1]]) for k, n in links.items()}
    assert token_alignment.align_documents(docs.where("false"), tokenizer_file(), piece_model_file())[0].count() == 0


@pytest.mark.parametrize("common", [10**6, 40, 0])
def test_byte_context_scores(docs, common):
    """The same scores whether all, some or no entries are sent to the tasks."""
    order = 3
    texts = {row.doc_id: row.text for row in docs.collect()}
    train = [x for k, x in texts.items() if k % 3]
    seen = plain.byte_contexts(train, order)
    words = {k: [*plain.WORD.findall((x or "").translate(plain.LOWER)), None] for k, x in texts.items()}
    counts = Counter(w for k in texts if k % 3 for w in words[k])
    total = sum(counts.values())
    model = ppm.train(docs.where("doc_id % 3 != 0"), order)
    assert (model.tokens, model.vocabulary) == (total, len(counts))
    for row in ppm.score(docs, model, common, common).collect():
        data = b"\xff" * order + (texts[row.doc_id] or "").encode() + b"\xff"
        score = sum(math.log10(plain.byte_chance(seen, data[i - order : i], data[i])) for i in range(order, len(data)))
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(words[row.doc_id]), sum(counts[w] > 0 for w in words[row.doc_id]))
        assert row.score == pytest.approx(score) and row.base_score == pytest.approx(base)


def test_byte_chances_add_up_to_one():
    seen = plain.byte_contexts(["abracadabra", "abba", None], 3)
    for context in (b"abr", b"xab", b"zzz", b"\xff\xff\xff"):
        assert sum(plain.byte_chance(seen, context, b) for b in range(256)) == pytest.approx(1)


def test_byte_contexts_without_training(docs):
    model = ppm.train(docs.where("false"))
    scores = {r.doc_id: r.score for r in ppm.score(docs, model).collect()}
    assert scores[0] == pytest.approx(-math.log10(256))
    assert ppm.score(docs.where("false"), model).count() == 0


def test_long_texts_are_scored_in_blocks(monkeypatch):
    texts = pa.array(["abcdef" * 50, None, "", "xyz" * 99])
    whole = [np.concatenate(x) for x in zip(*ppm.run_keys(texts, 4), strict=True)]
    monkeypatch.setattr(ppm, "_BLOCK", 37)
    parts = [np.concatenate(x) for x in zip(*ppm.run_keys(texts, 4), strict=True)]
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))
    assert np.bincount(whole[1]).tolist() == [301, 1, 1, 298]


def _vectors(spark, rows):
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    return frame.withColumn("component", F.lit("x")).repartition(3)


def test_whitening(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(60, 5)) * [3, 1, 1, 0.2, 5]).tolist()
    bad = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    frame = _vectors(spark, [*good, *bad, *[good[7]] * 40])
    model = whitening.fit_whitening(frame)
    x = {k: [math.floor(256 * c) for c in v] for k, v in enumerate([*good, *[good[7]] * 44]) if k < 60 or k >= 64}
    fit = np.array([x[k] for k in range(60)])
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert model.n == 60 and model.identity_error < 1e-9
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum())
    assert np.abs(model.components @ vectors[:, ::-1][:, :4]) == pytest.approx(np.eye(4), abs=1e-9)
    found = whitening.whiten(frame, model).collect()
    assert len(found) == 4 * 100
    for row in found:
        centred = np.array(x[row.vec_id]) - fit.mean(axis=0)
        along = centred @ model.components[row.component - 1] / math.sqrt(model.variances[row.component - 1])
        assert row.whitened == pytest.approx(along, abs=1e-9)
        assert row.deviation == sum((60 * int(a) - int(s)) ** 2 for a, s in zip(x[row.vec_id], fit.sum(axis=0), strict=True))


@pytest.mark.parametrize("rows", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_whitening_without_variance(spark, rows):
    frame = _vectors(spark, rows)
    assert whitening.whiten(frame, whitening.fit_whitening(frame)).count() == 0


def test_whitening_of_equal_variances_and_huge_entries(spark):
    corners = [[a, b, c] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    model = whitening.fit_whitening(_vectors(spark, corners))
    assert model.explained == pytest.approx([1 / 3] * 3) and model.identity_error < 1e-12
    frame = _vectors(spark, [[1e300, 1.0], [-1e12, 3.0], [2.0], [0.5, -7.0]])
    model = whitening.fit_whitening(frame)
    assert model.n == 4 and whitening.whiten(frame, model).count() == 8


def test_characteristic_polynomial_and_roots(spark):
    rng = random.Random(4)
    half = [[rng.randint(-50, 50) for _ in range(6)] for _ in range(6)]
    matrix = np.array([[sum(a * b for a, b in zip(r, s, strict=True)) for s in half] for r in half], object)
    found = exact_eigen.characteristic_polynomial(spark, matrix)
    power, want = np.array([[int(i == j) for j in range(6)] for i in range(6)], object), [1]
    for k in range(1, 7):  # the coefficients from traces, as fractions
        power = matrix @ power
        want.append(Fraction(-sum(power[i, i] for i in range(6)), k))
        power = power + np.array([[want[k] * int(i == j) for j in range(6)] for i in range(6)], object)
    assert found == want
    scale = 2**exact_eigen.ROOT_BITS
    roots = exact_eigen.largest_roots(found, 6)
    assert np.array([r / scale for r in roots]) == pytest.approx(np.linalg.eigvalsh(matrix.astype(float))[::-1], rel=1e-6, abs=1e-3)
    # (x - 3)^2 (x - 1) x
    assert exact_eigen.largest_roots([1, -7, 15, -9, 0], 9) == [3 * scale, 3 * scale, scale, 0]


def test_digest_of_groups(docs):
    found, _ = token_alignment.align_documents(docs, tokenizer_file(), piece_model_file(), F.sha2("groups", 256))
    full, _ = token_alignment.align_documents(docs, tokenizer_file(), piece_model_file())
    texts = {r.doc_id: r.groups for r in full.collect()}
    assert all(r.groups == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found.collect())
    assert re.fullmatch(r"[0-9,|;]*", "".join(texts.values()))
