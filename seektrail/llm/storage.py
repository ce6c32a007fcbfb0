"""Direct file I/O on shared storage from tasks, such as for formats Spark can't write."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which resolves identically on every node."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def read_batches(folder_uri: str) -> Iterator[pa.RecordBatch]:
    """Yield record batches from a folder's Parquet files, for tasks that need multiple passes."""
    file_system, folder = _resolve_filesystem(folder_uri)
    for path in sorted(
        file.path for file in file_system.get_file_info(FileSelector(folder))
    ):
        if path.endswith(".parquet"):
            with file_system.open_input_file(path) as source:
                yield from ParquetFile(source).iter_batches(use_threads=False)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    file_system, folder = _resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    tmp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            yield sink
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(tmp_path)
        raise
    file_system.move(tmp_path, f"{folder}/{name}")
