"""The corpus queries and the pipeline on a folder of small made-up tables, against plain versions."""

from __future__ import annotations

import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import plain
from tests.llm.test_corpus import PASSAGE, PRIVATE, corpus
from tillbook.llm import queries, toxicity

ITEMS = [("a", PASSAGE), ("b", "sea is blue"), ("c", None)]


def _texts() -> dict:
    texts = corpus()
    return texts | dict(zip(range(2000, 2100), PRIVATE, strict=False))


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of tables. Some columns are called like those that the stages compute."""
    folder = tempfile.mkdtemp(prefix="tillbook-corpus-")
    rows = [(k, text, "x" if k % 3 else None) for k, text in _texts().items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("copies", "copy", "score", "spans", "n_words"):
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("false").write.parquet(f"{folder}/none/documents.parquet")
    labels = docs.select("doc_id", F.lit(0).alias("quality"), (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"))
    for to in (folder, f"{folder}/none"):
        labels.write.parquet(f"{to}/labels.parquet")
        spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{to}/benchmark.parquet")
    return folder


def _rows(frame) -> dict:
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_token_query(spark, tables):
    tokenizer, want, start = Tokenizer.from_file(queries.tokenizer_file()), {}, 0
    for k, text in sorted(_texts().items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[k] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert _rows(queries.document_tokens(spark, tables)) == want


def test_contamination_query(spark, tables):
    want = {}
    for k, (n, hit, items) in plain.contamination(_texts(), ITEMS).items():
        want[k] = n, hit, len(items), plain.sha(",".join(items)), hit > 0 and 20 * hit >= n
    assert _rows(queries.benchmark_contamination(spark, tables)) == want


def test_personal_data_query(spark, tables):
    kinds = list(plain.PATTERNS)
    for k, row in _rows(queries.personal_data_spans(spark, tables)).items():
        strict = plain.personal_data(_texts()[k])
        listed = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in strict]
        assert row[:4] == tuple(sum(x[1] == i for x in strict) for i in range(4))
        assert row[4] == plain.sha(",".join(listed)) and set(listed) <= set(row[5].split(","))


def test_passage_and_line_queries(spark, tables):
    want = {k: (n, gone, plain.sha(kept)) for k, (n, gone, kept) in plain.without_repeats(_texts()).items()}
    assert _rows(queries.passages_removed(spark, tables)) == want
    want = {k: (n, gone, plain.sha(kept)) for k, (n, gone, kept) in plain.without_common_lines(_texts()).items()}
    assert _rows(queries.common_lines_removed(spark, tables)) == want


def test_quality_query(spark, tables):
    for k, row in _rows(queries.document_quality(spark, tables)).items():
        n, *_, repeated = want = plain.quality(_texts()[k])
        failed = n < 50 or 100 * repeated > 50 * n
        assert row[:6] == (*want, failed) and not (failed and row[6])


def test_group_query(spark, tables):
    want = {k: (n, head, k == head) for k, (n, head) in plain.groups(_texts(), 2).items()}
    assert _rows(queries.document_groups(spark, tables)) == want


def test_toxicity_and_mix_queries(spark, tables):
    scored = _rows(queries.document_toxicity(spark, tables))
    assert scored.keys() == _texts().keys()
    for k, (held_out, score, predicted, _) in scored.items():
        assert held_out == (zlib.crc32(str(k).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= toxicity.THRESHOLD)
    for k, (size, _, _, taken) in _rows(queries.mixed_documents(spark, tables)).items():
        assert size == len(plain.WORD.findall(_texts()[k] or "")) and taken in (0, size, 2 * size, 3 * size)


def test_pipeline_keeps_whole_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    want = {tuple(row) for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = queries.stored(stage(spark, docs, tables), "test-stage")
        assert docs.columns == spark.read.parquet(f"{tables}/documents.parquet").columns, name
        rows = [tuple(row) for row in docs.collect()]
        assert rows and set(rows) <= want, name
        want = set(rows)
    hits = plain.contamination({row[0]: row[1] for row in want}, ITEMS)
    assert all(not hit or 20 * hit < n for n, hit, _ in hits.values())
    assert corpus_pipeline.run(spark, f"{tables}/none").count() == 0
