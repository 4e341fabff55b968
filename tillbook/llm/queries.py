"""The corpus operators as queries: functions of a session and a folder of tables.

Each returns one row per document or conversation, with checksums of long results, so that
runs can be compared. Texts, spans and files are what the operators themselves return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    chat_format,
    decontamination,
    line_runs,
    near_duplicates,
    personal_data,
    ppm,
    quality_ledger,
    repeated_passages,
    source_mix,
    token_alignment,
    token_shards,
    toxicity,
    whitening,
)
from tillbook.llm.tables import stored
from tillbook.session import work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into token shards and read every document's place and checksum back."""
    path = work_dir(spark, "token-shards")
    token_shards.write_token_shards(_table(spark, tables, "documents"), tokenizer_file(), path)
    return token_shards.read_token_shards(spark, path)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, _table(spark, tables, "benchmark"))
    return decontamination.with_contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join(F.sort_array("items"), ",")).alias("items_sha256"),
        "contaminated",
    )


def conversation_checksums(rows: DataFrame) -> DataFrame:
    """Format conversations, and describe what is read back from the stored result."""
    written = stored(chat_format.format_conversations(rows), "conversations")
    back = chat_format.read_conversations(written)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(turns, "")).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        _sha256(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    docs = _table(spark, tables, "documents")
    model = personal_data.train_on_documents(docs)
    found = personal_data.find_personal_data(docs.select("doc_id", "text"), model)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, _sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the passages that already stand earlier in the corpus."""
    docs = _table(spark, tables, "documents")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger of quality rules with the verdict of the web policy."""
    entries = quality_ledger.ledger(_table(spark, tables, "documents"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.passes("basic-1")).alias("base_failed"),
        quality_ledger.passes("web-1").alias("kept"),
        "failed",
    )


def common_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that ten documents or more share."""
    docs = _table(spark, tables, "documents")
    return line_runs.remove_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("kept_text")).alias("kept_sha256")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents by word pairs; the first of each group is kept."""
    docs = _table(spark, tables, "documents")
    groups = near_duplicates.near_duplicate_groups(docs, width=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document. A third of the documents, by a checksum of their ids, is held
    out: their labels are never learned, so they measure the model."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    field = toxicity.train_on_labels(docs, _table(spark, tables, "labels").where(~held_out))
    return toxicity.tag_toxicity(docs, field).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_spans").alias("n_spans"),
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of each document."""
    mixed = source_mix.mix_sources(_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding along the four directions in which they vary most."""
    vectors = _table(spark, tables, "embeddings")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*map(F.lit, model.explained.tolist() if model else []))
    return whitening.whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("component") - 1).cast("double").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    docs = _table(spark, tables, "documents")
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256(F.col("groups")))
    aligned, _ = token_alignment.align_documents(docs, tokenizer_file(), piece_model_file(), digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is, by byte contexts and by words alone. A fifth of the documents,
    by a checksum of their ids, is held out of the training, so they measure the model."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = ppm.train(docs.where(~held_out))
    return ppm.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
