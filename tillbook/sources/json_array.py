"""One large JSON array of records, read by many tasks.

A JSON document can't be read from the middle: a brace there may be text. So the file is read twice. The
first time, each task outlines its range of bytes for both cases, starting inside a text and outside:
how deep it leads, and how many objects it opens at which depth. Added up from the front, these few
numbers say for every range whether it starts inside a text, how deep, and how many records come before
it. The second time, each task returns the records that begin in its range, reading on past the end to
complete the last one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.schemas import ORDER

PART_BYTES = 32 << 20
_MORE_BYTES = 1 << 16
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_BEFORE_FIRST = re.compile(rb"\s*\[\s*")
_BETWEEN = re.compile(rb"\s*,\s*")
_AFTER_LAST = re.compile(rb"\s*\]\s*")
_EMPTY = re.compile(rb"\s*\[\s*\]\s*")
_QUOTE, _OPEN, _CLOSE = b'"{}'


class _File:
    def __init__(self, path: str):
        files, inner = fs.FileSystem.from_uri(path)
        info = files.get_file_info(inner)
        if info.type != fs.FileType.File:
            raise FileNotFoundError(f"missing input file {path}")
        self.size, self.data = info.size, files.open_input_file(inner)

    def read(self, start: int, end: int) -> bytes:
        return self.data.read_at(max(0, min(end, self.size) - start), start)

    def cut(self, at: int) -> int:
        """The first place from ``at`` on that doesn't follow a backslash, so that no escape is cut."""
        while 0 < at < self.size:
            block = self.read(at - 1, at + _MORE_BYTES)
            rest = block.lstrip(b"\\")
            if rest:
                return min(self.size, at + len(block) - len(rest))
            at += len(block)
        return min(at, self.size)


def _braces(data: bytes, inside: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of the braces that aren't text, 1 for opening and -1 for closing ones, and the number of
    quotes. ``inside``: whether the data begins inside a text."""
    signs = np.frombuffer(_ESCAPE.sub(b"__", data), np.uint8)
    at = np.flatnonzero((signs == _QUOTE) | (signs == _OPEN) | (signs == _CLOSE))
    kind = signs[at]
    quotes = np.cumsum(kind == _QUOTE)
    real = (kind != _QUOTE) & ((quotes + inside) % 2 == 0)
    return at[real], np.where(kind[real] == _OPEN, 1, -1), int(quotes[-1]) if len(quotes) else 0


def _outlines(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file = _File(path)
    for batch in batches:
        for row in batch.to_pylist():
            start, end = file.cut(row["start"]), file.cut(row["end"])
            data = file.read(start, end)
            for inside in (False, True):
                _, steps, quotes = _braces(data, inside)
                depth = np.cumsum(steps)
                levels, counts = np.unique((depth - steps)[steps > 0], return_counts=True)
                found = [start, end, inside, quotes % 2, int(steps.sum()), levels.tolist(), counts.tolist()]
                yield pa.RecordBatch.from_pylist([dict(zip(_OUTLINE.names, found, strict=True))], _OUTLINE)


_OUTLINE = pa.schema(
    [("start", pa.int64()), ("end", pa.int64()), ("inside", pa.bool_()), ("turns", pa.int64()), ("deeper", pa.int64())]
    + [("levels", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
)


def _records(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the records that begin in each range, with their positions."""
    file = _File(path)

    def fail(place: int) -> None:
        raise ValueError(f"{path} is not one JSON array of objects: see byte {place}")

    for batch in batches:
        for start, end, inside, depth, position in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            stop = min(file.size, end + _MORE_BYTES)
            while True:  # until the last record and what follows it are complete
                data = file.read(start, stop)
                at, steps, _ = _braces(data, inside)
                after = depth + np.cumsum(steps)
                begins = at[(steps > 0) & (after == 1)]
                ends = at[(steps < 0) & (after == 0)] + 1
                ends = ends if depth == 0 else ends[1:]  # without the end of an earlier range's record
                own = int(np.searchsorted(begins, end - start))
                if len(begins) > own or stop >= file.size or own == 0:
                    break
                stop = min(file.size, stop + max(_MORE_BYTES, stop - end))
            if own and len(ends) < own:
                fail(start + int(begins[own - 1]))
            begins, ends = begins[: own + 1].tolist(), ends[:own].tolist()
            if own and position == 0 and not _BEFORE_FIRST.fullmatch(file.read(0, start + begins[0])):
                fail(0)
            for k in range(own):
                last = k + 1 == len(begins)
                gap = data[ends[k] :] if last else data[ends[k] : begins[k + 1]]
                if not (_AFTER_LAST if last else _BETWEEN).fullmatch(gap):
                    fail(start + ends[k])
            texts = [data[a:b].decode() for a, b in zip(begins, ends)]
            yield pa.record_batch([pa.array(range(position, position + own), pa.int64()), pa.array(texts, pa.string())], names=["position", "text"])


def _tasks(spark: SparkSession, parts: int, size: int) -> int:
    """How many tasks share ``parts`` ranges: all cores get some, and with a large file each task takes about
    ``PART_BYTES`` of it, range by range, so that starting tasks costs little beside reading."""
    return max(1, min(parts, max(spark.sparkContext.defaultParallelism, size // PART_BYTES)))


def read_json_array(spark: SparkSession, path: str, schema: T.StructType = ORDER, part_bytes: int = PART_BYTES) -> DataFrame:
    """The objects of the JSON array that is the whole file at ``path``, one row each: ``position`` in the
    array, from 0, then the fields of ``schema``. Result and order are the same for any ``part_bytes``.

    Fails, naming the file, when it is missing, cut short, anything but one array of objects, or holds
    a value that doesn't fit its field. ``path`` is a path or URI that executors and driver can open."""
    size = _File(path).size
    n = max(1, -(-size // part_bytes))
    ranges = spark.range(n, numPartitions=_tasks(spark, n, size)).select(
        (F.col("id") * part_bytes).alias("start"), ((F.col("id") + 1) * part_bytes).alias("end")
    )
    kinds = "start long, end long, inside boolean, turns long, deeper long, levels array<long>, counts array<long>"
    outlines = {(r.start, r.inside): r for r in ranges.mapInArrow(lambda rows: _outlines(path, rows), kinds).collect() if r.end > r.start}
    parts, inside, depth, position = [], False, 0, 0
    for start in sorted({start for start, _ in outlines}):
        outline = outlines[start, inside]
        parts.append((start, outline.end, inside, depth, position))
        position += sum(n for level, n in zip(outline.levels, outline.counts, strict=True) if level == -depth)
        inside, depth = inside != bool(outline.turns), depth + outline.deeper
    if inside or depth or (not position and not (size < PART_BYTES and _EMPTY.fullmatch(_File(path).read(0, size)))):
        raise ValueError(f"{path} is cut short, or not one JSON array of objects")
    starts = spark.createDataFrame(parts, "start long, end long, inside boolean, depth long, position long")
    shared = starts.repartitionByRange(_tasks(spark, len(parts), size), "start")
    texts = shared.mapInArrow(lambda rows: _records(path, rows), "position long, text string")
    with_rest = T.StructType([*schema.fields, T.StructField("unread", T.StringType())])
    read = texts.select("position", F.from_json("text", with_rest, {"columnNameOfCorruptRecord": "unread"}).alias("record"))
    checked = F.when(F.col("record.unread").isNull(), F.col("record")).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable record in {path} at position "), F.col("position").cast("string")))
    )
    return read.select("position", checked.alias("record")).select("position", *[F.col("record")[f.name].alias(f.name) for f in schema.fields])
