"""From raw documents to token shards, in five stages.

Each stage reads what the one before it wrote. All but the last return whole rows of documents, with
the columns and values they came with, whatever the columns are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontamination, near_duplicates, source_mix, token_shards, toxicity
from tillbook.llm.queries import tokenizer_file
from tillbook.llm.tables import stored
from tillbook.session import work_dir


def numbered_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` called by number, so that none is called like
    a column that a stage adds."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    field = toxicity.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain = numbered_columns(docs)
    kept = toxicity.tag_toxicity(plain, field).where(F.col("score") < toxicity.THRESHOLD)
    return kept.select(plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages in a twentieth of their words or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    plain = numbered_columns(docs)
    found = decontamination.with_contamination(decontamination.find_benchmark_passages(plain, benchmark))
    return found.where("not contaminated").select(plain.columns).toDF(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mix of sources, each as often as the mix takes it."""
    mixed = source_mix.mix_sources(docs.select("doc_id", "text", "source"))
    taken = mixed.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc_id")
    return docs.join(taken, "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards, described document by document."""
    path = work_dir(spark, "token-shards")
    token_shards.write_token_shards(docs, tokenizer_file(), path)
    return token_shards.read_token_shards(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token shards", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
