"""Labelled text files in a folder tree ``<root>/<split>/<topic>/<post_id>``, read and written as tables.

Spark's own file sources pass over empty files and over folders whose names
begin with a dot or a low line, so these files have a source of their own.
It names the files on the Spark driver, packs small ones into tasks and reads
their text there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "post_id bigint, split string, topic string, content string"
#: A task reads files of so many bytes together; each one counts as some more, for opening it.
TASK_BYTES, OPEN_BYTES = 32 << 20, 16 << 10


def find_files(root: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return pa.fs.FileSystem.from_uri(root) if urlparse(root).scheme else (pa.fs.LocalFileSystem(), root)


def write_text_folder(posts: DataFrame, root: str) -> int:
    """Write ``content`` of each row (split, topic, post_id, content) as a UTF-8 file of its own; returns their number.

    ``root`` is a folder that all executors reach, best a new one: files that
    are already there stay.  Null content counts as empty.  A task that runs
    twice writes the same files again.  Split and topic must be names that a
    folder can have: not empty, "." or "..", and without "/".
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = find_files(root)
        made = set()
        for batch in batches:
            for split, topic, post_id, content in zip(*[c.to_pylist() for c in batch.columns]):
                for name in (split, topic):
                    if not name or name in (".", "..") or "/" in name:
                        raise ValueError(f"no folder can be called {name!r}")
                folder = f"{base}/{split}/{topic}"
                if folder not in made:
                    files.create_dir(folder, recursive=True)
                    made.add(folder)
                with files.open_output_stream(f"{folder}/{post_id}") as out:
                    out.write(content or b"")
            yield pa.record_batch([pa.array([batch.num_rows])], names=["n"])

    rows = posts.select("split", "topic", "post_id", F.col("content").cast("binary"))
    return rows.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


@dataclass
class SomeFiles(InputPartition):
    paths: list[str]


class FolderReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def listed(self) -> list[tuple[int, str, int]]:
        """(time of change, path, size) of all files three levels below the root."""
        files, base = find_files(self.root)
        depth = base.rstrip("/").count("/") + 3
        return sorted((f.mtime_ns, f.path, f.size) for f in files.get_file_info(pa.fs.FileSelector(base, recursive=True))
                      if f.type == pa.fs.FileType.File and f.path.count("/") == depth)

    def packed(self, found: list[tuple[int, str, int]]) -> list[SomeFiles]:
        tasks, room = [], 0
        for _, path, size in sorted(found, key=lambda f: f[1]):
            if not tasks or room < size + OPEN_BYTES:
                tasks.append(SomeFiles([]))
                room = TASK_BYTES
            tasks[-1].paths.append(path)
            room -= size + OPEN_BYTES
        return tasks

    def partitions(self) -> list[SomeFiles]:
        return self.packed(self.listed()) or [SomeFiles([])]

    def read(self, partition: SomeFiles) -> Iterator[tuple]:
        files, _ = find_files(self.root)
        for path in partition.paths:
            split, topic, post_id = path.split("/")[-3:]
            with files.open_input_file(path) as text:
                yield int(post_id), split, topic, text.read().decode("utf-8", "replace")


class FolderStreamReader(FolderReader, DataSourceStreamReader):
    """New files since the last batch, in order of their time of change."""

    def initialOffset(self) -> dict:
        return {"time": -1, "path": ""}

    def latestOffset(self) -> dict:
        found = self.listed()
        return {"time": found[-1][0], "path": found[-1][1]} if found else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[SomeFiles]:
        place = lambda offset: (offset["time"], offset["path"])
        return self.packed([f for f in self.listed() if place(start) < f[:2] <= place(end)])


class LabelledTextFolder(DataSource):
    @classmethod
    def name(cls) -> str:
        return "labelled_text_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])

    def streamReader(self, schema) -> FolderStreamReader:
        return FolderStreamReader(self.options["path"])


def read_text_folder(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """(post_id, split, topic, content) of each file below ``root``, as a table or as a stream of new files.

    The text comes back as it is, line breaks and empty files included.
    Bytes that aren't UTF-8 become replacement characters.
    """
    spark.dataSource.register(LabelledTextFolder)
    return (spark.readStream if stream else spark.read).format(LabelledTextFolder.name()).load(root)
