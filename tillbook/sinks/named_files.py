"""Text files under exactly the names their receivers expect.

Spark's own writers name files ``part-…`` inside a folder. This sink is a Python data source whose tasks
write every file in full, in the encoding asked for, into a hidden folder beside the target. Only
when all tasks have succeeded are the files moved to their names, so a receiver never sees half a
file, and a task that failed or ran twice leaves nothing behind. Files of other names stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class _Written(WriterCommitMessage):
    folder: str
    names: list[str] = field(default_factory=list)


class _NamedFileWriter(DataSourceWriter):
    def __init__(self, target: str, encoding: str):
        self.target, self.encoding = target.rstrip("/"), encoding
        self.staging = f"{self.target}/_writing-{uuid.uuid4().hex}"

    def write(self, rows: Iterator[Row]) -> _Written:
        files, _ = fs.FileSystem.from_uri(self.target)
        written = _Written(f"{self.staging}/{uuid.uuid4().hex}")  # a folder for each attempt
        out = None
        for name, line in rows:
            if not written.names or written.names[-1] != name:
                if out:
                    out.close()
                else:
                    files.create_dir(self._path(written.folder))
                if "/" in name or name in written.names:
                    raise ValueError(f"{name!r} is no file name, or its lines don't stand together")
                out = files.open_output_stream(self._path(f"{written.folder}/{name}"))
                written.names.append(name)
            out.write((line + "\n").encode(self.encoding))
        if out:
            out.close()
        return written

    def commit(self, messages: list[_Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.target)
        names = [name for m in messages if m for name in m.names]
        if len(names) != len(set(names)):
            self.abort(messages)
            raise ValueError("two tasks wrote a file of the same name")
        files.create_dir(self._path(self.target))
        for message in filter(None, messages):
            for name in message.names:
                files.move(self._path(f"{message.folder}/{name}"), self._path(f"{self.target}/{name}"))
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        """Remove what this run has put into its own hidden folder."""
        files, _ = fs.FileSystem.from_uri(self.target)
        if files.get_file_info(self._path(self.staging)).type == fs.FileType.Directory:
            files.delete_dir(self._path(self.staging))

    @staticmethod
    def _path(uri: str) -> str:
        return fs.FileSystem.from_uri(uri)[1]


class NamedTextFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_text_files"

    def writer(self, schema: StructType, overwrite: bool) -> _NamedFileWriter:
        return _NamedFileWriter(self.options["path"], self.options["encoding"])


def write_named_files(lines: DataFrame, folder: str, encoding: str = "UTF-8") -> None:
    """Write ``file_name, line_no, line`` as text files in ``folder``, replacing files of the same name.
    Each line ends in one LF. ``encoding`` is a Python codec name; one that names its byte order, such
    as UTF-16LE, puts no mark in front. A file is written by one task, so it may be no larger than one
    task can write; ``folder`` is a path or URI that executors and driver share."""
    lines.sparkSession.dataSource.register(NamedTextFiles)
    placed = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
    placed.write.format("named_text_files").mode("append").option("encoding", encoding).save(folder)
