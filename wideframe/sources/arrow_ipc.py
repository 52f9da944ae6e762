"""Arrow IPC (``.arrow`` / ``.feather``) files as a Spark data source.

Spark has no built-in reader for Arrow IPC files, so this registers one
with PySpark's Python data source API. A file has one input partition per
``PART_BYTES`` of its size; the k-th of n reads every n-th record batch, so no
task holds more than a batch, large files are read by many tasks, and planning
lists the folder but opens only one file, for the schema. Columns are taken by
name, whatever their order in a file. Batches reach Spark as Arrow data,
with no per-row conversion.

Options: ``path`` (a file or a folder of such files; local or a URI).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema

FORMAT = "arrow_ipc"
PART_BYTES = 128 * 1024 * 1024


_SUFFIXES = (".arrow", ".feather", ".ipc")


def _fs(path: str):
    """File system and path inside it (local paths or URIs such as ``s3://``, ``hdfs://``)."""
    return pafs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


def _files(path: str) -> list[tuple[str, int]]:
    """Paths and sizes of the file or of all such files in the folder."""
    fs, p = _fs(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.Directory:
        sel = pafs.FileSelector(p, recursive=False)
        found = sorted((i.path, i.size) for i in fs.get_file_info(sel) if i.path.endswith(_SUFFIXES))
    elif info.type == pafs.FileType.File:
        found = [(p, info.size)]
    else:
        found = []
    if not found:
        raise FileNotFoundError(path)
    prefix = path.split("://", 1)[0] + "://" if "://" in path else ""
    return [(prefix + f if prefix and "://" not in f else f, size) for f, size in found]


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    fs, p = _fs(path)
    return pa.ipc.open_file(fs.open_input_file(p))


class _Reader(DataSourceReader):
    def __init__(self, files: list[tuple[str, int]], columns: list[str]):
        self.files = files
        self.columns = columns

    def partitions(self) -> list[InputPartition]:
        parts = [(f, max(1, -(-size // PART_BYTES))) for f, size in self.files]
        return [InputPartition((f, k, n)) for f, n in parts for k in range(n)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, k, n = partition.value
        file = _open(path)
        for i in range(k, file.num_record_batches, n):
            yield file.get_batch(i).select(self.columns)


class ArrowIpcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return from_arrow_schema(_open(_files(self.options["path"])[0][0]).schema)

    def reader(self, schema) -> _Reader:
        return _Reader(_files(self.options["path"]), schema.names)


def register_arrow_source(spark: SparkSession) -> None:
    """Make ``spark.read.format("arrow_ipc")`` available in this session."""
    spark.dataSource.register(ArrowIpcSource)
