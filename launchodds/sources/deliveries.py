"""Write, list and stream files in landing folders.

Spark cannot write a file with a given name, detect an empty file, or split a file across tasks when its header
determines how to parse it. These folders are therefore accessed through PyArrow and must be on a file system it
supports: a local mount, HDFS, S3, GCS or Azure.
"""

import io
import json
import uuid
from collections.abc import Iterator
from typing import TextIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, replace, url_decode

from launchodds.errors import MissingInputError
from launchodds.session import shuffle_partitions
from launchodds.sources import storage

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest.removeprefix("//")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _escape_file_name(file_name: str) -> str:
    """Percent-encode a file name to prevent path traversal and keep Spark from treating it as hidden."""
    escaped = quote(file_name, safe="") or "%00"
    return f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped


def land_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``body`` to its ``file_name`` on the executors. A null body produces an empty file.

    Files are renamed into place only once fully written, which is safe for streaming readers and task retries.
    """
    storage.make_folder(files_df.sparkSession, folder)
    folder_uri = storage.qualify_path(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_filesystem(folder_uri)
        for batch in batches:
            for file in batch.to_pylist():
                temp_path = f"{base_path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write((file["body"] or "").encode("utf-8"))
                file_system.move(
                    temp_path, f"{base_path}/{_escape_file_name(file['file_name'])}"
                )
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "body").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def open_delivery(path: str) -> tuple[str, TextIO]:
    """Return a delivered file's unescaped name and a text stream of its content. Invalid UTF-8 is replaced."""
    folder, _, name = path.rpartition("/")
    file_system, base_path = _resolve_filesystem(folder)
    stream = file_system.open_input_stream(f"{base_path}/{name}", compression=None)
    return unquote(name.replace("%00", "")), io.TextIOWrapper(
        stream, "utf-8", "replace", newline=""
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    return paths_df.repartition(shuffle_partitions(paths_df.sparkSession))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each non-hidden file in the folder, including empty ones. Listing runs on an executor."""
    if not storage.exists(spark, folder):
        raise MissingInputError(
            f"The folder of deliveries is missing: there is nothing at {folder}."
        )
    folder_uri = storage.qualify_path(spark, folder)

    def list_paths(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_filesystem(folder_uri)
        names = (
            file.base_name
            for file in file_system.get_file_info(fs.FileSelector(base_path))
            if file.is_file
        )
        visible_paths = [
            f"{folder_uri}/{name}" for name in names if not name.startswith((".", "_"))
        ]
        yield from pa.table({"path": pa.array(visible_paths, pa.string())}).to_batches(
            10_000
        )

    return _repartition_paths(
        spark.range(0, 1, numPartitions=1).mapInArrow(list_paths, "path string")
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    """Stream all files that land in the folder. The default ``maxFileAge`` would skip files over a week old."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.load(str(folder), file_format, schema, **options)


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the paths of arriving files in micro-batches. Use ``list_batch_files`` for a batch's full file list."""
    return watch_folder(
        spark, folder, "binaryFile", _FILE_SCHEMA, files_per_batch
    ).select("path")


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of each file in a ``watch_files`` micro-batch.

    Empty files produce no rows, but the checkpoint's source log records them, so the folder need not be listed again.
    Spark periodically compacts a log file with all earlier ones, and after a restart a batch may span two log offsets.
    """

    def read_log_offset(target_batch_id: int) -> int:
        offset_log = storage.read_text(
            spark, storage.join(checkpoint, "offsets", str(target_batch_id))
        )
        return (
            json.loads(offset_log.splitlines()[-1])["logOffset"]
            if target_batch_id >= 0
            else -1
        )

    offsets = list(
        range(read_log_offset(batch_id - 1) + 1, read_log_offset(batch_id) + 1)
    )
    log_paths = [
        storage.join(checkpoint, "sources", "0", str(offset)) for offset in offsets
    ]
    lines = spark.read.text(
        [
            path if storage.exists(spark, path) else f"{path}.compact"
            for path in log_paths
        ]
    )
    log_df = lines.select(
        from_json("value", "path string, batchId long").alias("entry")
    )
    decoded = url_decode(replace("entry.path", lit("+"), lit("%2B")))
    return _repartition_paths(
        log_df.where(col("entry.batchId").isin(offsets))
        .select(decoded.alias("path"))
        .distinct()
    )
