"""Streaming binary file I/O for Spark tasks, on any shared file system supported by PyArrow."""

import io
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from launchodds.errors import UnmanagedOutputError, MissingInputError, TooLargeError
from launchodds.sources import storage

MAX_MODEL_BYTES = 2**26

_BUFFER_BYTES = 2**20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def read_model(path: str) -> bytes:
    """Read a vocabulary file of at most ``MAX_MODEL_BYTES``. Paths without a scheme are treated as local."""
    fs, fs_path = _resolve_filesystem(
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    size = fs.get_file_info(fs_path).size
    if size is None:
        raise MissingInputError(f"The vocabulary is missing: there is no file {path}.")
    if size > MAX_MODEL_BYTES:
        raise TooLargeError(f"The vocabulary {path} exceeds {MAX_MODEL_BYTES:,} bytes.")
    with fs.open_input_file(fs_path) as file:
        return file.read()


def ensure_empty_directory(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its fully qualified path. Raise if it exists and isn't empty."""
    if storage.children(spark, output_dir):
        raise UnmanagedOutputError(
            f"{output_dir} isn't empty; choose another output folder."
        )
    storage.make_folder(spark, output_dir)
    return storage.qualify_path(spark, output_dir)


@contextmanager
def open_atomic_writer(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success.

    A failed attempt leaves at most a hidden temporary file, and a retry overwrites the previous attempt's output.
    """
    fs, path = _resolve_filesystem(uri)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def open_sequential(uri: str) -> BinaryIO:
    """Open a file for buffered sequential reads."""
    return io.BufferedReader(open_seekable(uri), _BUFFER_BYTES)


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing into as many partitions as it has rows."""
    return files_df.repartition(max(1, files_df.count()))
