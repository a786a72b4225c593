"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A records directory contains:

- ``part-NNNNNN.records``: one frame (see ``framing``) per document, sorted by ascending ``doc_id`` within and across
  files. A payload holds the id (8 bytes), a not-null flag (1 byte), the token byte width (1 byte), and the tokens.
- ``index.parquet``: ``doc_id``, ``file``, the frame's ``offset`` and ``length``, ``n_tokens``, and ``start``,
  the total number of tokens in all preceding documents.
- ``files.parquet``: a manifest of each ``file`` with its ``records``, ``tokens`` and ``start``. It is written last,
  and readers open only the files it lists.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from launchodds.llm import chunks, files
from launchodds.llm.batches import (
    WorkerSingleton,
    arrow_schema,
    to_list_array,
    batched,
    map_batches,
    lengths_to_offsets,
    slices,
    text_or_empty,
)
from launchodds.llm.bpe import Encoder, read_tokenizer
from launchodds.llm.framing import CorruptRecordError, Framer
from launchodds.operators.joins import LookupTable
from launchodds.operators.running import running_totals
from launchodds.operators.sampling import uniform
from launchodds.sources import storage
from launchodds.sources.scratch import materialize_parquet
from launchodds.sources.tables import read_parquet

_PREFIX_FORMAT = "<q?B"
_INDEX_SCHEMA = (
    "doc_id long, file int, offset long, length long, n_tokens long, start long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, ids array<int>"
_PACKED_DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


def _file_path(directory: str, file_id: int) -> str:
    return storage.join(directory, f"part-{file_id:06d}.records")


def _serialize(
    doc_ids: Sequence[int | None], ids: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    return [
        struct.pack(_PREFIX_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids[start:stop].tobytes()
        for doc_id, (start, stop) in zip(doc_ids, pairwise(offsets), strict=True)
    ]


def _deserialize(
    payloads: Sequence[bytes],
) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    doc_ids, sequences = [], []
    for payload in payloads:
        doc_id, has_id, width = struct.unpack_from(_PREFIX_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_PREFIX_FORMAT))
        )
    return (
        doc_ids,
        np.concatenate(sequences).astype(np.int32),
        lengths_to_offsets([len(ids) for ids in sequences]),
    )


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        ids[start:stop].astype("<u4").tobytes() for start, stop in pairwise(offsets)
    ]


def write_records(
    docs: DataFrame, directory: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize the full ``text`` of every row, append ``eos_id``, and write the records to an empty directory.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task streams its partition to one file.
    Null or empty text is encoded as just ``eos_id``. Every row gets a record: null ``doc_id`` values sort first, and
    duplicate ids are ordered by text hash. Other columns are ignored; empty input gives an empty index and no files.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    schema = arrow_schema(_INDEX_SCHEMA)
    directory = files.ensure_empty_directory(spark, directory)
    worker_state = WorkerSingleton(spark, lambda: (Encoder(definition), Framer()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], chunks.SLICE_BYTES)
        )
        if (first := next(sub_batches, None)) is None:
            return
        encoder, framer = worker_state.get()
        file_id = TaskContext.get().partitionId()
        bytes_written = 0
        tokens_written = 0
        with files.open_atomic_writer(_file_path(directory, file_id)) as file:
            for sub_batch in chain([first], sub_batches):
                ids, offsets = encoder.encode(sub_batch["text"])
                ids = ids.astype(
                    "<u2" if max(encoder.largest_id, eos_id) < 2**16 else "<u4"
                )
                ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                    len(offsets)
                )
                frames = framer.frames(
                    _serialize(sub_batch["doc_id"].to_pylist(), ids, offsets)
                )
                file.write(b"".join(frames))
                byte_offsets, token_offsets = (
                    bytes_written
                    + lengths_to_offsets([len(frame) for frame in frames]),
                    tokens_written + offsets,
                )
                bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
                columns = [
                    [file_id] * len(sub_batch),
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    np.diff(token_offsets),
                    token_offsets[:-1],
                ]
                yield pa.record_batch([sub_batch["doc_id"], *columns], schema=schema)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = [col("doc_id"), xxhash64("text")]
    local_index = materialize_parquet(
        map_batches(
            texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            write_partition,
            _INDEX_SCHEMA,
        )
    )
    file_stats = local_index.groupBy("file").agg(
        count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )
    manifest = running_totals(
        file_stats.withColumn("all", lit(0)),
        ["all"],
        [col("file")],
        {"before": col("tokens")},
    )
    file_starts = LookupTable(manifest.drop("all"), ["file"])
    index = file_starts.join_to(local_index, ["offset"]).withColumn(
        "start", col("before") + col("start")
    )
    index.select(*local_index.columns).write.parquet(
        storage.join(directory, "index.parquet")
    )
    file_starts.table.withColumnRenamed("before", "start").write.parquet(
        storage.join(directory, "files.parquet")
    )


def read_records(
    spark: SparkSession, directory: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all records, streaming each file in a single task.

    If ``packed``, ids are returned as bytes (little-endian 32-bit integers) ready for a training loop, not as a list.
    The job fails on a checksum mismatch or if a file's record count differs from the manifest.
    """
    schema_ddl, to_column = (
        (_PACKED_DOCUMENT_SCHEMA, _pack_token_ids)
        if packed
        else (_DOCUMENT_SCHEMA, to_list_array)
    )
    directory, schema = storage.qualify_path(spark, directory), arrow_schema(schema_ddl)
    manifest = read_parquet(
        spark, storage.join(directory, "files.parquet"), "list of record files"
    )
    framer = WorkerSingleton(spark, Framer)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            path = _file_path(directory, file["file"])
            start = file["start"]
            num_records = 0
            with files.open_sequential(path) as stream:
                for frames in batched(framer.get().split(stream, path), len):
                    doc_ids, ids, offsets = _deserialize(
                        framer.get().payloads(frames, path)
                    )
                    yield pa.record_batch(
                        [doc_ids, start + offsets[:-1], to_column(ids, offsets)],
                        schema=schema,
                    )
                    start, num_records = start + offsets[-1], num_records + len(frames)
            if num_records != file["records"]:
                raise CorruptRecordError(
                    f"{path} has {num_records} records instead of {file['records']}."
                )

    return files.repartition_by_file(manifest).mapInArrow(read_partition, schema_ddl)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the offset index."""
    return read_parquet(
        spark, storage.join(directory, "index.parquet"), "index of the records"
    )


def fetch_records(index_entries: DataFrame, directory: str) -> DataFrame:
    """Fetch ``doc_id``, ``start`` and ``ids`` for the given index entries in order, reading only their byte ranges."""
    spark = index_entries.sparkSession
    directory, schema, framer = (
        storage.qualify_path(spark, directory),
        arrow_schema(_DOCUMENT_SCHEMA),
        WorkerSingleton(spark, Framer),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["length"],
        ):
            indices_by_file = defaultdict(list)
            frames = [b""] * len(entries)
            for i, row in enumerate(entries):
                indices_by_file[row["file"]].append(i)
            for file_id, indices in indices_by_file.items():
                with files.open_seekable(_file_path(directory, file_id)) as file:
                    for i in indices:
                        frames[i] = file.read_at(
                            entries[i]["length"], entries[i]["offset"]
                        )
            doc_ids, ids, offsets = _deserialize(
                framer.get().payloads(frames, directory)
            )
            yield pa.record_batch(
                [
                    doc_ids,
                    [row["start"] for row in entries],
                    to_list_array(ids, offsets),
                ],
                schema=schema,
            )

    return index_entries.select("file", "offset", "length", "start").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def read_shuffled(spark: SparkSession, directory: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by ``seed``. Spark shuffles only the index, not the tokens."""
    sort_key = uniform(seed, "epoch", "file", "offset")
    return fetch_records(
        read_index(spark, directory).orderBy(sort_key, "file", "offset"), directory
    )
