"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text before it
falls into groups, and the two tokens that end there are linked. Links counted over a corpus show
which token of one vocabulary does the work of which in the other, as needed to carry embeddings or
distilled probabilities over.

Equal texts are encoded once: documents are shuffled by their whole text, each distinct text is
encoded and aligned, its links count as often as the text occurs, and the results go back to the
documents by a checksum of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.piece_encoder import PieceEncoder
from tillbook.llm.spaced_encoder import SpacedEncoder
from tillbook.llm.tables import stored
from tillbook.llm.words import slices
from tillbook.operators.joins import salted_join

#: Texts that make up more than this share of the documents are spread over several tasks when
#: joined back; there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
#: Bits of an id inside the number of a pair.
ID_BITS = 20
_SLICE_BYTES = 2 << 20
_aligners: dict[int, "TokenAligner"] = {}


class TokenAligner:
    """``settings``: JSON of a byte-level BPE tokenizer (side a), whose control strings are ordinary
    text here; ``model``: bytes of a sentencepiece model (side b). Both encode a space and the text."""

    def __init__(self, settings: str, model: bytes):
        self.a = PieceEncoder(settings, controls_as_text=True)
        self.b = SpacedEncoder(model)
        vocabulary = self.a.tokenizer.get_vocab()
        self.sizes_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes_a[list(vocabulary.values())] = [len(name) for name in vocabulary]  # one character a byte
        self.sizes_b = np.array([len(x) for x in self.b.pieces], np.int64)
        if max(len(self.sizes_a), len(self.sizes_b)) >> ID_BITS:
            raise ValueError(f"ids of more than {ID_BITS} bits")
        # each token as text, first followed by a comma, then as the last one of its group
        self.names = np.array(
            [f"{i}{end}" for size, last in ((len(self.sizes_a), "|"), (len(self.sizes_b), ";")) for i in range(size) for end in (",", last)],
            object,
        )

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """Per text: numbers of tokens and groups, the groups as text, and its links: ``pairs``
        (id a times 2**ID_BITS, plus id b) with ``times``, of which each text has ``n_pairs``. Texts that the
        tokens don't give back have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        n_bytes = pc.binary_length(texts).to_numpy()
        ids_a, n_a = self.a.encode(pa.array([" " + x for x in texts.to_pylist()], pa.large_string()))
        ids_b, n_b = self.b.encode(texts)
        rows = np.arange(len(texts))
        right = n_bytes > 0
        for ids, counts, sizes in ((ids_a, n_a, self.sizes_a), (ids_b, n_b, self.sizes_b)):
            given = np.bincount(np.repeat(rows, counts), sizes[ids], len(texts))
            right &= given == n_bytes + 1
        lossy = np.repeat(rows, n_b)[ids_b == self.b.lossy]
        right[lossy] = False
        ids_a, ids_b = ids_a[np.repeat(right, n_a)].astype(np.int64), ids_b[np.repeat(right, n_b)].astype(np.int64)
        n_a, n_b = n_a * right, n_b * right
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        shared = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, np.int8)
        shared[ends_a] += 1
        shared[ends_b] += 1
        last_a, last_b = shared[ends_a] == 2, shared[ends_b] == 2
        owner = np.repeat(rows, n_a)[last_a]
        n_groups = np.bincount(owner, minlength=len(texts))
        # the tokens of a group stand together: those of a, then those of b
        closes_a, closes_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        opens_b = np.concatenate([[0], closes_b])
        merged = np.empty(len(ids_a) + len(ids_b), np.int64)
        merged[np.arange(len(ids_a)) + opens_b[np.cumsum(last_a) - last_a]] = 2 * ids_a + last_a
        merged[np.arange(len(ids_b)) + closes_a[np.cumsum(last_b) - last_b]] = 2 * (len(self.sizes_a) + ids_b) + last_b
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        groups = ["".join(self.names[merged[i:j]].tolist())[:-1] for i, j in zip(cuts, cuts[1:])]
        linked = (owner << 2 * ID_BITS) + (ids_a[last_a] << ID_BITS) + ids_b[last_b]
        links, times = np.unique(linked, return_counts=True)
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "groups": groups,
            "pairs": links & ((1 << 2 * ID_BITS) - 1),
            "times": times,
            "n_pairs": np.bincount(links >> 2 * ID_BITS, minlength=len(texts)),
        }


def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The values as little-endian bytes, ``sizes`` of them in each row."""
    raw, width = values.tobytes(), values.itemsize
    ends = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    return pa.array([raw[width * i : width * j] for i, j in zip(ends, ends[1:])], pa.binary())


def align_distinct_texts(docs: DataFrame, tokenizer_file: str, model_file: str, groups: Column) -> DataFrame:
    """Each distinct text of ``docs`` once, by its checksum ``text_sha256``: ``copies``, token and group
    counts, its links, and ``groups``, an expression of the column of that name."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file, open(model_file, "rb") as other:
        files = spark.sparkContext.broadcast((file.read(), other.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(files.value)
        if key not in _aligners:  # kept between the tasks of a worker
            _aligners.clear()
            _aligners[key] = TokenAligner(*files.value)
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                found = _aligners[key].align(part.column("text"))
                columns = [part.column("text_sha256"), part.column("copies")]
                columns += [pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups")]
                columns += [pa.array(found["groups"], pa.string())]
                columns += [_binaries(found["pairs"].astype("<i8"), found["n_pairs"])]
                columns += [_binaries(found["times"].astype("<i4"), found["n_pairs"])]
                yield pa.record_batch(columns, names=names)

    names = ["text_sha256", "copies", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]
    schema = "text_sha256 binary, copies long, n_a long, n_b long, n_groups long, groups string, pairs binary, times binary"
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("copies"))
    aligned = texts.select(_checksum(F.col("text")), "text", "copies").mapInArrow(align, schema)
    return aligned.withColumn("groups", groups)


def _checksum(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_sha256")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked over all documents (``links``).

    Of two linked tokens one is the end of the other, so there are never more pairs than both
    vocabularies have bytes, whatever the corpus."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, pairs, times = batch.columns
            sizes = [len(x) // 8 for x in pairs.to_pylist()]
            keys, place = np.unique(np.frombuffer(b"".join(pairs.to_pylist()), "<i8"), return_inverse=True)
            weights = np.frombuffer(b"".join(times.to_pylist()), "<i4") * np.repeat(copies.to_numpy(), sizes)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, place, weights)
            yield pa.record_batch([pa.array(keys), pa.array(sums)], names=["pair", "n"])

    parts = aligned.select("copies", "pairs", "times").mapInArrow(add, "pair long, n long")
    return parts.groupBy("pair").agg(F.sum("n").alias("links"))


def align_documents(
    docs: DataFrame, tokenizer_file: str, model_file: str, groups: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every document's whole ``text``, and count links over all documents.

    Per document: ``doc_id``; ``n_a``, ``n_b``, the tokens of each side; ``n_groups``; ``n_links``;
    ``n_best``, links of pairs that are the most frequent of their b token; ``count_sum``, the
    frequencies of its links' pairs, added up; and ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``, or what
    the expression ``groups`` makes of them. Null and empty texts, and those that the tokens don't
    give back byte by byte, have no tokens. Other columns are ignored.

    Also returned: ``a_id``, ``b_id``, ``links``, ``best`` for every linked pair of ids.
    """
    spark = docs.sparkSession
    aligned = stored(
        align_distinct_texts(docs, tokenizer_file, model_file, F.col("groups") if groups is None else groups), "aligned-texts"
    )
    b_id = F.col("pair") % (1 << ID_BITS)
    most = F.max("links").over(Window.partitionBy(b_id))
    pairs = stored(count_links(aligned).withColumn("best", F.col("links") == most), "token-links")
    table = pairs.orderBy("pair").toArrow()
    held = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "links", "best")])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, links, best = held.value
        for batch in batches:
            found, times = (batch.column(c).to_pylist() for c in ("pairs", "times"))
            owner = np.repeat(np.arange(len(found)), [len(x) // 8 for x in found])
            at = np.searchsorted(keys, np.frombuffer(b"".join(found), "<i8"))
            n = np.frombuffer(b"".join(times), "<i4").astype(np.int64)
            sums = np.zeros((3, len(found)), np.int64)
            for row, part in zip(sums, (n, n * best[at], n * links[at])):
                np.add.at(row, owner, part)
            kept = [batch.column(c) for c in columns]
            yield pa.record_batch([*kept, *map(pa.array, sums)], names=[*columns, "n_links", "n_best", "count_sum"])

    columns = ["text_sha256", "copies", "n_a", "n_b", "n_groups", "groups"]
    kinds = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in columns)
    measured = aligned.mapInArrow(measure, f"{kinds}, n_links long, n_best long, count_sum long")
    total = aligned.agg(F.sum("copies")).first()[0] or 0
    hot = aligned.where(F.col("copies") > max(1, total * HOT_SHARE)).select("text_sha256")
    keyed = docs.select("doc_id", _checksum(F.coalesce("text", F.lit(""))))
    joined = salted_join(keyed, measured.drop("copies"), "text_sha256", hot, ["doc_id"])
    per_document = joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    ids = pairs.select(F.shiftright("pair", ID_BITS).alias("a_id"), b_id.alias("b_id"), "links", "best")
    return per_document, ids
