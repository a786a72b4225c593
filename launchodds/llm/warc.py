"""Convert legacy ARC archives to WARC 1.1 and read WARC files.

Archives are passed as a DataFrame with a ``path`` column and an optional ``content`` column. Without ``content``,
tasks stream the files, so archives can be of any size. Both uncompressed and gzip archives are supported.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from launchodds.errors import InputError
from launchodds.llm import arc, files
from launchodds.llm.batches import arrow_schema, batched, map_batches, slices
from launchodds.operators.joins import LookupTable
from launchodds.sources import storage
from launchodds.sources.scratch import materialize_parquet

# The standard WARC profile for a record that duplicates another record's payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"

_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in ["path", *_HEADER_FIELDS])
    + ", http_head binary, payload binary"
)
_CAPTURE_SCHEMA = _RECORD_SCHEMA + ", offset long, damage string"
_MANIFEST_SCHEMA = "path string, records long"
_DOUBLE_CRLF = b"\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


class MalformedArchiveError(InputError):
    """A WARC file is truncated, malformed or fails digest verification."""


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with the ``sha1:`` prefix used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (status line, headers and trailing blank line) and its payload."""
    separator = re.search(rb"\n\r?\n", block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def http_header(name: str) -> Column:
    """Extract the value of an HTTP header from a record, or null if it is missing or empty."""
    value = regexp_extract(
        decode("http_head", "ISO-8859-1"),
        rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)",
        1,
    )
    return nullif(value, lit(""))


def list_archives(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of every file whose name matches a glob such as ``*.arc.gz``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path")


@contextmanager
def _open_archive(archive: dict) -> Iterator[BinaryIO]:
    is_inline = "content" in archive or archive["path"] is None
    with (
        io.BytesIO(archive.get("content") or b"")
        if is_inline
        else files.open_sequential(archive["path"])
    ) as stream:
        is_compressed = stream.read(2) == b"\x1f\x8b"
        stream.seek(0)
        yield gzip.GzipFile(fileobj=stream) if is_compressed else stream


def _scan(
    archives: DataFrame,
    parse: Callable[[BinaryIO, str], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    schema = arrow_schema(schema_ddl)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            with _open_archive(archive) as stream:
                yield from (
                    {"path": archive["path"], **record}
                    for record in parse(stream, archive["path"])
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(
            iter_records(batches), lambda record: 1024 + len(record.get("payload", b""))
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    if "content" in archives.columns:
        return map_batches(
            archives.select("path", col("content").cast("binary")),
            scan_partition,
            schema_ddl,
        )
    return files.repartition_by_file(archives.select("path").distinct()).mapInArrow(
        scan_partition, schema_ddl
    )


def _arc_to_warc_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    """Convert each ARC record to a WARC record. IDs are derived from the source, so they are stable across retries."""
    for capture in arc.parse(stream):
        if isinstance(capture, arc.CorruptSegment):
            yield {"offset": capture.offset, "damage": capture.reason}
            continue
        is_http = capture.block.startswith(b"HTTP/")
        head, payload = _split_http(capture.block) if is_http else (b"", capture.block)
        non_http_type = "metadata" if capture.is_description else "resource"
        has_mime_type = (
            "/" in capture.content_type and capture.content_type.isprintable()
        )
        content_type = (
            capture.content_type if has_mime_type else "application/octet-stream"
        )
        payload_digest = digest(payload)
        source_key = f"{path}#{capture.offset} {capture.url} {payload_digest}"
        yield {
            "record_type": "response" if is_http else non_http_type,
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source_key)}>",
            "date": capture.date.isoformat() + "Z",
            "url": quote(capture.url, safe=_URL_SAFE_CHARS),
            "ip": None if capture.ip in ("-", "0", "0.0.0.0") else capture.ip,
            "content_type": HTTP_RESPONSE if is_http else content_type,
            "payload_digest": payload_digest,
            "http_head": head,
            "payload": payload,
            "offset": capture.offset,
        }


def _deduplicate_as_revisits(records: DataFrame, precedence: Column) -> DataFrame:
    """Convert all but the highest-precedence response per payload to revisits. Only narrow rows are aggregated."""
    is_response = col("record_type") == "response"
    canonical = F.max(
        struct(precedence.alias("precedence"), "record_id", "url", "date")
    ).alias("original")
    payloads = (
        records.where(is_response)
        .groupBy("payload_digest")
        .agg(canonical, F.count("*").alias("copies"))
    )
    originals = LookupTable(
        payloads.where("copies > 1").drop("copies"), ["payload_digest"]
    )
    is_duplicate = is_response & (col("original.record_id") != col("record_id"))
    updates = {
        "record_type": when(is_duplicate, "revisit").otherwise(col("record_type")),
        "payload": when(is_duplicate, lit(b"")).otherwise(col("payload")),
        "refers_to": when(is_duplicate, col("original.record_id")),
        "refers_to_url": when(is_duplicate, col("original.url")),
        "refers_to_date": when(is_duplicate, col("original.date")),
    }
    return originals.join_to(records, ["record_id"], "left").withColumns(updates)


def _serialize_record(record: dict) -> bytes:
    block = record["http_head"] + record["payload"]
    headers = {
        header: record[name]
        for name, header in _HEADER_FIELDS.items()
        if record[name] is not None
    }
    if record["refers_to"]:
        headers["WARC-Profile"] = REVISIT_PROFILE
    headers |= {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{header}: {value}" for header, value in headers.items())]
    return b"".join(("\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF))


def convert_arc_to_warc(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    level: int = 3,
) -> DataFrame:
    """Convert ARC archives to WARC files in an empty directory and return each file's ``path`` and ``records`` count.

    HTTP captures become ``response`` records, archive descriptions ``metadata``, and everything else ``resource``.
    Responses are deduplicated by payload, including empty payloads. The one with the highest ``precedence`` (by
    default the earliest) keeps its payload, with ties going to the larger record ID. The rest become ``revisit``
    records that refer to it. Each record is written as a separate gzip member, compressed at ``level``.

    Corrupt segments are listed in ``damage.parquet`` and output files in ``manifest.parquet``. Null or empty archives
    yield no records, and an empty DataFrame yields no WARC files. Duplicate paths are read once, but duplicate inline
    content is converted each time. Other columns are ignored.
    """
    spark = archives.sparkSession
    schema = arrow_schema(_MANIFEST_SCHEMA)
    output_dir = files.ensure_empty_directory(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        if (first := next(rows, None)) is None:
            return
        path = storage.join(
            output_dir, f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        count = 0
        with files.open_atomic_writer(path) as file:
            for record in chain([first], rows):
                file.write(
                    zlib.compress(
                        _serialize_record(record), level, wbits=16 + zlib.MAX_WBITS
                    )
                )
                count += 1
        yield pa.record_batch([[path], [count]], schema=schema)

    parsed = materialize_parquet(_scan(archives, _arc_to_warc_records, _CAPTURE_SCHEMA))
    corrupt_segments = parsed.where("damage IS NOT NULL").select(
        "path", "offset", "damage"
    )
    corrupt_segments.write.parquet(storage.join(output_dir, "damage.parquet"))
    earliest_first = -regexp_replace("date", r"\D", "").cast("long")
    records = _deduplicate_as_revisits(
        parsed.where("damage IS NULL"),
        earliest_first if precedence is None else precedence,
    )
    manifest_path = storage.join(output_dir, "manifest.parquet")
    map_batches(
        records.select(*_HEADER_FIELDS, "http_head", "payload"),
        write_partition,
        _MANIFEST_SCHEMA,
    ).write.parquet(manifest_path)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)


def _parse_warc_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    while version := stream.readline():
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        unfolded = re.sub(
            r"\r?\n[ \t]+", " ", b"".join(lines).decode("utf-8", "replace")
        )
        headers = {
            name.lower(): value.strip()
            for name, value in re.findall(r"(?m)^([^:\n]+):(.*)", unfolded)
        }
        if (
            not version.startswith(b"WARC/1.")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise MalformedArchiveError(
                f"{path} holds something other than WARC records."
            )
        block = stream.read(int(headers["content-length"]))
        expected = headers.get("warc-block-digest", "")
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF or (
            re.fullmatch(r"sha1:\w{32}", expected) and expected != digest(block)
        ):
            raise MalformedArchiveError(
                f"A record of {path} is cut off or differs from its digest."
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        head, payload = _split_http(block) if is_http else (b"", block)
        yield {
            name: headers.get(header.lower()) for name, header in _HEADER_FIELDS.items()
        } | {
            "http_head": head,
            "payload": payload,
        }


def read_warc(archives: DataFrame) -> DataFrame:
    """Read WARC records with their main headers, ``http_head`` and ``payload``. A corrupt file fails the job."""
    return _scan(archives, _parse_warc_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add or replace ``original``, a struct of ``columns`` from the record a revisit refers to (null otherwise)."""
    records = records.drop("original")
    revisits = records.where("refers_to IS NOT NULL")
    candidates = records.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    originals = candidates.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    resolved = LookupTable(originals, ["refers_to"]).join_to(
        revisits, ["record_id"], "left"
    )
    return records.where("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )
