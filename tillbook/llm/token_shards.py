"""Token ids as shards for training, with Elias-Fano document boundaries.

Documents are encoded in ascending id order. A shard file (one Parquet part) holds blocks:

===========  ==================================================================
shard        number of the shard; shards follow each other in document order
block        number of the block within its shard
n_ids        ids in the block
doc_ids      ids of its documents, little-endian 64-bit integers
boundaries   Elias-Fano code of where in the block each document begins
ids          all token ids, one after another, little-endian, ``width`` bytes each
===========  ==================================================================

A reader maps ``ids`` into memory as one array and finds document i at
``boundaries.select(i)``, without a table of 64-bit offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import elias_fano
from tillbook.llm.piece_encoder import PieceEncoder
from tillbook.llm.tables import stored
from tillbook.llm.words import slices

BLOCK_IDS = 4_000_000
SHARDS = (
    "shard int, block int, n_ids long, width int, doc_ids binary, boundaries binary, ids binary"
)
_encoders: dict[int, PieceEncoder] = {}


def write_token_shards(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, block_ids: int = BLOCK_IDS
) -> None:
    """Encode the whole ``text`` of every row of ``docs`` and write the shards to the new folder
    ``path``. Each document ends with ``end_id``.

    A null or empty text is a document of the end id alone. Rows with equal ``doc_id`` stay
    next to each other. Other columns are ignored. A block holds one document at least, so a
    document is never split.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(settings.value)
        if key not in _encoders:  # kept between the tasks of a worker
            _encoders.clear()
            _encoders[key] = PieceEncoder(settings.value)
        encoder = _encoders[key]
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        shard, block, held, size = TaskContext.get().partitionId(), 0, [], 0

        def packed() -> pa.RecordBatch:
            doc_ids, ids, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            row = {
                "shard": shard,
                "block": block,
                "n_ids": len(ids),
                "width": width,
                "doc_ids": doc_ids.astype("<i8").tobytes(),
                "boundaries": elias_fano.encode(np.cumsum(counts) - counts),
                "ids": ids.astype(f"<u{width}").tobytes(),
            }
            schema = pa.schema(
                [("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("width", pa.int32())]
                + [(c, pa.binary()) for c in ("doc_ids", "boundaries", "ids")]
            )
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, counts = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((part.column("doc_id").to_numpy(zero_copy_only=False), ids, counts + 1))
                size += len(ids)
                if size >= block_ids:
                    yield packed()
                    block, held, size = block + 1, [], 0
        if held:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARDS).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards at ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` with the end id, and ``ids_crc32``, the checksum of its ids as
    little-endian 32-bit integers."""
    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        shards.select("shard", "block", "n_ids")
        .join(sizes.select("shard", before.alias("before")), "shard")
        .select("shard", "block", (F.col("before") + F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0))).alias("first")),
        "token-offsets",
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                boundaries = elias_fano.EliasFano(row["boundaries"])
                starts = boundaries.select(np.arange(len(boundaries)))
                ends = np.append(starts[1:], row["n_ids"])
                ids = memoryview(np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    [
                        pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                        pa.array(starts + row["first"]),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards.join(offsets, ["shard", "block"]).mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
