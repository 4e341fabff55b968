"""Corpus operators against plain one-text-at-a-time versions, on small made-up corpora."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import plain
from tillbook.llm import (
    bucket_links,
    chat_format,
    decontamination,
    line_runs,
    near_duplicates,
    personal_data,
    quality_ledger,
    repeated_passages,
    source_mix,
    token_shards,
    toxicity,
)
from tillbook.llm.components import connected_components
from tillbook.llm.piece_encoder import PieceEncoder
from tillbook.llm.queries import tokenizer_file
from tillbook.session import work_dir

ALPHABET = ["the", "The", "sea", "is", "é", "blue.", "42", "x", "y", "\n", "\t", "  ", "\nFooter line \n", "###"]
PASSAGE = " ".join(f"word{i}" for i in range(40))


def corpus() -> dict:
    """Made-up texts with copies, near copies, shared passages and lines, and odd rows."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "one two", "One  two", PASSAGE, f"{PASSAGE}\nend", "a " * 3000]
    for _ in range(60):
        words = [rng.choice(ALPHABET) for _ in range(rng.randint(1, 150))]
        if rng.random() < 0.3:
            words.insert(rng.randint(0, len(words)), PASSAGE)
        texts.append(" ".join(words))
    for text in texts[12:30]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = rng.choice(ALPHABET)
        texts += [text, " ".join(words)]
    ids = rng.sample(range(-50, 1000), len(texts))
    return dict(zip(ids, texts, strict=True))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "a" if k % 3 else None) for k, text in corpus().items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    # columns that clash with result columns
    return frame.withColumn("n_words", F.lit("x")).withColumn("spans", F.lit(1)).withColumn("score", F.lit("y"))


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(frame, *columns):
    return {row[0]: tuple(row[1:]) for row in frame.select("doc_id", *columns).collect()}


def test_repeated_passages(docs, no_docs):
    found = repeated_passages.remove_repeated_passages(docs)
    assert by_id(found, "n_words", "n_removed", "kept_text") == plain.without_repeats(corpus())
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_with_a_full_sketch(docs):
    found = repeated_passages.remove_repeated_passages(docs, sketch_cells=1 << 20)
    assert by_id(found, "n_words", "n_removed", "kept_text") == plain.without_repeats(corpus())


def test_common_lines(docs, no_docs):
    found = line_runs.remove_common_lines(docs)
    want = plain.without_common_lines(corpus())
    assert sum(dropped for _, dropped, _ in want.values())
    assert by_id(found, "n_lines", "n_dropped", "kept_text") == want
    assert line_runs.remove_common_lines(no_docs).count() == 0


def test_quality_ledger(docs, no_docs):
    entries = quality_ledger.ledger(docs)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert by_id(entries, *columns) == {k: plain.quality(text) for k, text in corpus().items()}
    assert quality_ledger.ledger(no_docs).count() == 0
    failed = [row.failed for row in entries.collect()]
    for row in quality_ledger.ablations(entries, "basic-1").collect():
        bit = 1 << list(quality_ledger.RULES).index(row.rule)
        assert row.n_failed == sum(bool(x & bit) for x in failed)
        assert row.n_only == sum(x & quality_ledger.policy_bits("basic-1") == bit for x in failed)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, no_docs, width):
    found = near_duplicates.near_duplicate_groups(docs, width=width)
    want = plain.groups(corpus(), width)
    assert sum(k != head for k, (_, head) in want.items()) >= 10
    assert by_id(found, "n_shingles", "component_id") == want
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_near_duplicates_of_one_large_group(spark, monkeypatch):
    """Copies of one text with more or fewer changes: many are nearly, but not quite, alike
    enough. Small blocks deal each bucket to many cells."""
    monkeypatch.setattr(bucket_links, "BLOCK", 700)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(180)]
    texts = {}
    for k in range(120):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3, 4])):
            words[rng.randrange(180)] = f"new{rng.randrange(10**6)}"
        texts[k] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(frame)
    want = plain.groups(texts, 5)
    assert 2 < len({head for _, head in want.values()}) < 100
    assert by_id(found, "n_shingles", "component_id") == want


def test_sketches_keep_pairs_at_the_threshold():
    """The exact chance that a pair at the least similarity differs in too many sketch bits."""
    samples, bits = near_duplicates.BANDS * near_duplicates.ROWS, near_duplicates.SKETCH_BITS
    may_link = near_duplicates._may_link(near_duplicates.SIMILARITY, samples)
    odd, lost = np.eye(1, bits + 1)[0], 0.0  # how many bits differ after some differing samples
    for n in range(samples + 1):
        chance = math.comb(samples, n) * (1 - near_duplicates.SIMILARITY) ** n * near_duplicates.SIMILARITY ** (samples - n)
        lost += chance * odd[~may_link].sum()
        for _ in range(2):  # each differing sample flips a bit in either sketch
            more, fewer = odd * (bits - np.arange(bits + 1)) / bits, odd * np.arange(bits + 1) / bits
            odd = np.append(0, more[:-1]) + np.append(fewer[1:], 0)
    assert lost < 1e-6


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 90), (90, 95), (100, 90)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
    assert {row.id: row.component for row in found.collect()} == want


def test_benchmark_passages(spark, docs, no_docs, monkeypatch):
    items = [(1, PASSAGE), (10, "sea is blue"), (2, "One two"), (3, None), (None, "the"), (4, "!"), (5, "x y")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain.contamination(corpus(), [x for x in items if x[0] is not None])
    for block_words in (decontamination.MAX_PHRASE_WORDS, 50):  # one block of items, and several
        monkeypatch.setattr(decontamination, "MAX_PHRASE_WORDS", block_words)
        found = decontamination.with_contamination(decontamination.find_benchmark_passages(docs, benchmark))
        assert by_id(found, "n_words", "n_hit", "items") == want
        assert found.where("contaminated != (n_hit > 0 and 20 * n_hit >= n_words)").count() == 0
    assert decontamination.find_benchmark_passages(no_docs, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.where("false")).where("size(spans) > 0").count() == 0


def test_token_shards_round_trip(spark, docs, no_docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want, start = {}, 0
    for k, text in sorted(corpus().items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[k] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    for rows, expected in ((docs, want), (no_docs, {})):
        path = work_dir(spark, "test-shards")
        token_shards.write_token_shards(rows, tokenizer_file(), path, block_ids=500)
        assert by_id(token_shards.read_token_shards(spark, path), "start", "n_tokens", "ids_crc32") == expected


def test_token_ids_of_texts_that_quote_control_strings():
    # made-up texts
    texts = ["a word", "ends <|endoftext|> and goes on", None, "<|endoftext|><|endoftext|>", "a <|endoftext> b", "a word"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = PieceEncoder(tokenizer.to_str())
    for some in (texts[3:4], texts, [*texts, "\U0001f600"]):
        want = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in some]
        ids, counts = encoder.encode(pa.array(some, pa.string()))
        assert counts.tolist() == [len(x) for x in want]
        assert ids.tolist() == sum(want, [])


def test_conversations_round_trip(spark):
    # made-up turns, some of which look like the template's own markup
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nno"),
        (1, 2, "assistant", r"back<\|slash <\\\| end<"),
        (2, None, None, None),
        (2, 0, "a\nb%0A%", "text"),
        (2, 0, "assistant", ""),
        (3, 0, "assistant", "same"),
        (3, 0, "assistant", "same"),
        (4, 1, "user", r"plain <\| text"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("mask", F.lit(1))
    written = chat_format.format_conversations(frame)
    back = {row.conv_id: row for row in chat_format.read_conversations(written).collect()}
    for k in {row[0] for row in rows}:
        turns = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == k)
        assert [(t.role, t.text) for t in back[k].turns] == [turn[2:] for turn in turns]
        assert "".join(back[k].loss_texts) == "".join(x for *_, r, x in turns if r == "assistant")
    assert {row.conv_id for row in written.where("escaped").collect()} == {1, 2, 4}
    assert chat_format.format_conversations(frame.where("false")).count() == 0


# made-up addresses and numbers
PRIVATE = [
    "write to a.b@c.example.org, or x@y or @z.com",
    "p@q@r.s.t 1.2.3.4.5.6.7.8 300.1.1.1 10.0.0.255",
    "4111 1111 1111 1111 4111-1111-1111-1112 +1 (555) 010-9999 +12",
    "4111111111111111 4111111111111111",
    "é" * 20 + "m@n.oo",
    "9" * 5000,
    "@" * 300,
]


def test_personal_data(spark, no_docs):
    texts = [None, "", *PRIVATE]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = personal_data.train(PRIVATE * 5)
    found = by_id(personal_data.find_personal_data(rows, field), "spans")
    for k, text in enumerate(texts):
        strict = [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in found[k][0] if s.base]
        assert strict == plain.personal_data(text)
    assert personal_data.find_personal_data(no_docs, field).count() == 0


def test_personal_data_beside_strict_matches():
    """Two card numbers with a space between are one run of digits, which the strict pattern drops."""
    text = "pay 4111111111111111 4012888888881881 now"  # public test numbers
    cards = [f"card {n} here" for n in ("4111111111111111", "4012888888881881", "5555555555554444", "4242424242424242")]
    field = personal_data.train(cards * 20 + ["no 1234567890123456 here", "in 1999 2000"] * 10)
    assert personal_data.strict_matches(text) == []
    assert [text[a:b] for a, _, b, _ in personal_data.all_matches(text, field)] == text.split()[1:3]


def test_personal_data_segmentation_is_the_best_of_all():
    """Against every way to choose spans without overlaps, with made-up scores."""
    rng = random.Random(2)
    for _ in range(200):
        spans = sorted({(i, i + rng.randint(1, 4)) for i in rng.choices(range(8), k=7)})
        scored = [(i, j, 0, rng.random()) for i, j in spans]
        value = {(i, j): score for i, j, _, score in scored}

        def top(start: int) -> float:
            return max([0.0, *(v + top(j) for (i, j), v in value.items() if i >= start)])

        chosen = personal_data.SpanField().best(scored)
        assert all(a[1] <= b[0] for a, b in zip(chosen, chosen[1:], strict=False))
        assert sum(value[i, j] for i, j, _ in chosen) == pytest.approx(top(0))


def test_personal_data_in_a_long_table_of_numbers(monkeypatch):
    """Long stretches are searched piece by piece, with the same result for every length of piece."""
    field = personal_data.train(PRIVATE * 5)
    text = "12 34.5 " * 3000 + "x@y@z.org 4111 1111 1111 1111 " + "7-" * 500  # made up
    found = personal_data.all_matches(text, field)
    for piece in (3, 100, 10**6):
        monkeypatch.setattr(personal_data, "PIECE", piece)
        assert personal_data.all_matches(text, field) == found


def test_toxicity_on_unseen_documents(spark, no_docs):
    rng = random.Random(3)
    bad = ["vilewort", "grimslur", "foulmouth"]  # made-up insults

    def text(toxic: bool) -> str:
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(20, 200))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    rows = [(k, text(k % 5 == 0), int(k % 5 == 0)) for k in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.select("doc_id", "toxic")
    field = toxicity.train_on_labels(frame.drop("toxic"), labels.where("doc_id < 600"))
    tagged = toxicity.tag_toxicity(frame.where("doc_id >= 600"), field).collect()
    right = sum((row.score >= toxicity.THRESHOLD) == bool(row.toxic) for row in tagged)
    assert right >= 0.97 * len(tagged)
    assert {row.text[s.start : s.end] for row in tagged for s in row.toxic_spans} == set(bad)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "é " * 5000)], "doc_id long, text string")
    assert all(0 <= row.score < 0.5 and not row.toxic_spans for row in toxicity.tag_toxicity(odd, field).collect())
    assert toxicity.tag_toxicity(no_docs, field).count() == 0


def test_toxicity_training_keeps_rare_toxic_documents(spark, monkeypatch):
    frame = spark.range(9000).selectExpr("id as doc_id", "repeat('word ', 20) as text", "int(id % 200 = 0) as toxic")
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic, **more: seen.append((len(texts), toxic.sum(), more)))
    toxicity.train_on_labels(frame.drop("toxic"), frame.drop("text"))
    assert seen[0][1] == 45
    assert seen[0][2]["clean_weight"] == pytest.approx(8955 / toxicity.TRAIN_CLEAN)
    toxicity.train_on_labels(frame.drop("toxic"), frame.drop("text"), n_toxic=40, n_clean=60, mean_bytes=50)
    assert seen[1][:2] == (50, 20)  # texts of 100 bytes: half as many fit


def test_toxic_marginals_depend_on_the_whole_text():
    rng = np.random.default_rng(4)
    field = toxicity.ToxicField(rng.normal(0, 1, 50), np.log([[0.9, 0.1], [0.05, 0.95]]))
    sizes = [0, 1, toxicity.CHAIN, 300, 5, 2 * toxicity.CHAIN + 1, 0]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    features = rng.integers(0, 50, (2, bounds[-1]))
    want = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        odds = np.exp(field.weights[features[:, start:end]].sum(axis=0))
        steps = [np.exp(field.moves) * [1, x] for x in odds]
        ahead, back = [np.array([1.0, 0.0])], [np.ones(2)]
        for step in steps:
            ahead.append(ahead[-1] @ step / (ahead[-1] @ step).sum())
        for step in reversed(steps):
            back.append(step @ back[-1] / (step @ back[-1]).sum())
        both = [a * b for a, b in zip(ahead[1:], back[-2::-1], strict=True)]
        want += [x[1] / x.sum() for x in both]
    assert field.marginals(features, bounds) == pytest.approx(np.array(want), abs=1e-6)


def test_source_mix(spark, no_docs):
    rng = random.Random(9)
    rows = [(k, "w " * rng.randint(0, 90), rng.choice(["a", "a", "a", "a", "b", "c", None])) for k in range(3000)]
    frame = spark.createDataFrame([*rows, (9999, None, "b")], "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(frame)
    found = mixed.join(frame, "doc_id").groupBy("source").agg(
        F.sum("size"), F.first("source_size"), F.first("target"), F.sum("taken"), F.max("copies")
    )
    found = {row[0]: row[1:] for row in found.collect()}
    total = sum(row[0] for row in found.values())
    left, caps, weight = total, {}, {"a": 5, "b": 2, "c": 1, None: 5}
    while full := [s for s in weight if left * weight[s] / sum(weight.values()) > 3 * found[s][0]]:
        for source in full:
            caps[source] = 3 * found[source][0]
        left = total - sum(caps.values())
        weight = {s: w for s, w in weight.items() if s not in caps}
    targets = caps | {s: left * w / sum(weight.values()) for s, w in weight.items()}
    for source, (size, source_size, target, taken, copies) in found.items():
        assert source_size == size and copies <= 3
        assert target == pytest.approx(targets[source])
        assert abs(taken - target) <= 1
    assert mixed.exceptAll(source_mix.mix_sources(frame.repartition(7))).count() == 0
    assert source_mix.mix_sources(no_docs).count() == 0


def test_source_mix_follows_a_plain_ranking(spark):
    """Of one source that gives a part of its words, the ranks taken are the first ones of all documents,
    but for the last document, which fits best."""
    rng = random.Random(4)
    sizes = {k: rng.choice([1, 60, 200, 3000]) for k in range(400)}
    rows = [(k, "w " * n, "a") for k, n in sizes.items()] + [(1000, "w " * sum(sizes.values()), "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in source_mix.mix_sources(frame, weights=[1, 3]).collect()}
    taken = {k for k in sizes if found[k].copies}
    draws = spark.range(400).select("id", F.shiftrightunsigned(F.xxhash64("id", F.lit(17)), 11)).collect()
    target, weight = found[0].target, {k: 0.5 if n < 50 else 1.0 for k, n in sizes.items()}
    factor = target / sum(sizes[k] * weight[k] for k in sizes)

    def rank(k: int, bits: int) -> float:
        u, chance = (bits + 0.5) / 2**53, factor * weight[k]
        return u / (1 - u) / (chance / (1 - chance))

    order = [k for _, k in sorted((rank(k, bits), k) for k, bits in draws)]
    first = next(n for n in range(400) if sum(sizes[k] for k in order[: n + 1]) > target)
    assert set(order[:first]) <= taken and len(taken) <= first + 1
    missing = target - sum(sizes[k] for k in order[:first])
    nearest = min(abs(sizes[k] - missing) for k in order[first:])
    assert abs(sum(sizes[k] for k in taken) - target) == pytest.approx(min(missing, nearest))


@pytest.mark.parametrize("weight", [5, 0.1])
def test_source_mix_ranks_no_source_that_whole_copies_fill(spark, monkeypatch, weight):
    tables = {}
    stored = source_mix.stored
    monkeypatch.setattr(source_mix, "stored", lambda df, purpose: tables.setdefault(purpose, stored(df, purpose)))
    frame = spark.range(500).selectExpr("id as doc_id", "repeat('w ', int(id % 90)) as text", "'a' as source")
    mixed = source_mix.mix_sources(frame, weights=[weight])
    assert mixed.where("taken != size").count() == 0
    assert tables["mix-bins"].count() == 0
