"""Ingest delivered CSV exports as typed catalogue rows.

Tasks stream each file's records in bounded chunks, so a file may be larger than any executor's memory. Spark
then parses, validates and casts the records in a single pass, without a shuffle.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    explode,
    expr,
    format_string,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from launchodds.functions import csv_text
from launchodds.functions.constants import string_array
from launchodds.functions.numbers import parse_boolean, parse_decimal, parse_integer
from launchodds.sources import schemas
from launchodds.sources.deliveries import open_delivery
from launchodds.sources.scratch import materialize_parquet

REQUIRED_COLUMNS = ["appid", "positive", "negative"]
EMPTY_FILE_REASON = "the file is empty"

_CHUNK_CHARS = 2**20
_CHUNK_SCHEMA = (
    "file_name string, header string, first_no bigint, records array<string>"
)
_TYPE_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "boolean": parse_boolean,
    "string": lambda text: text,
}


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting a delivery. Every record of an accepted file is either loaded or quarantined."""

    files: DataFrame
    refused: DataFrame
    quarantined: DataFrame
    loaded: DataFrame


def _file_rejection_reason(header: Column) -> Column:
    missing = array_except(lit(REQUIRED_COLUMNS), header)
    return when(header.isNull(), EMPTY_FILE_REASON).when(
        size(missing) > 0, concat(lit("the header lacks "), array_join(missing, ", "))
    )


def _get_field(name: str) -> Column:
    """Return a record's field by its name in the declared schema, or null if the file has no such column."""
    return expr(f"get(fields, layout[{list(schemas.GAMES).index(name)}])")


def _quarantine_reason() -> Column:
    actual = size("fields")
    expected = col("width")
    return when(
        actual != expected, format_string("%d fields instead of %d", actual, expected)
    ).when(parse_integer(_get_field("appid")).isNull(), "appid is no 64-bit integer")


def _evaluate_once(value: Column) -> Column:
    """Wrap the expression in a single-row generator so that downstream filters don't re-evaluate it."""
    return explode(array(value))


def _read_file_chunks(file: dict) -> Iterator[dict]:
    """Yield a file's records in chunks, each with the header. An empty file still yields one chunk."""
    name, stream = (
        open_delivery(file["path"])
        if "path" in file
        else (file["file_name"], io.StringIO(file["body"], ""))
    )
    with stream:
        records = csv_text.stream_records(stream)
        chunk = {
            "file_name": name,
            "header": next(records, None),
            "first_no": 1,
            "records": [],
            "chars": 0,
        }
        for record in records:
            if chunk["chars"] >= _CHUNK_CHARS:
                yield chunk
                chunk = chunk | {
                    "first_no": chunk["first_no"] + len(chunk["records"]),
                    "records": [],
                    "chars": 0,
                }
            chunk["records"].append(record)
            chunk["chars"] += len(record)
        yield chunk


def _read_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_type = pa.string()
    schema = pa.schema(
        {
            "file_name": string_type,
            "header": string_type,
            "first_no": pa.int64(),
            "records": pa.list_(string_type),
        }
    )
    buffer, buffered_chars = [], 0
    for chunk in (
        chunk
        for batch in batches
        for file in batch.to_pylist()
        for chunk in _read_file_chunks(file)
    ):
        buffer.append(chunk)
        buffered_chars += chunk["chars"] + len(chunk["header"] or "")
        if buffered_chars >= _CHUNK_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def ingest(files: DataFrame) -> IngestResult:
    """Parse files, given by ``path`` or as ``file_name`` and ``body``, and validate them against the catalogue schema."""
    header = col("header")
    field_indices = transform(
        string_array(schemas.GAMES),
        lambda name: (array_position(header, name) - 1).cast("int"),
    )
    validated = (
        files.mapInArrow(_read_chunk_batches, _CHUNK_SCHEMA)
        .withColumn("header", _evaluate_once(csv_text.fields(header)))
        .withColumns(
            {
                "refusal": _file_rejection_reason(header),
                "layout": field_indices,
                "width": size(header),
            }
        )
        .select(
            "*",
            posexplode_outer(when(col("refusal").isNull(), col("records"))).alias(
                "place", "record"
            ),
        )
        .withColumn("fields", _evaluate_once(csv_text.fields(col("record"))))
        .withColumns(
            {
                "record_no": expr("first_no + coalesce(place, 0)"),
                "reason": _quarantine_reason(),
            }
        )
    )
    typed_columns = [
        _TYPE_PARSERS[data_type](_get_field(name)).alias(name)
        for name, data_type in schemas.GAMES.items()
    ]
    bad_record = when(col("reason").isNotNull(), col("record")).alias("record")
    rows = materialize_parquet(
        validated.select(
            "file_name", "refusal", "record_no", "reason", bad_record, *typed_columns
        )
    )
    file_statuses = rows.where("record_no = 1").select("file_name", "refusal")
    return IngestResult(
        files=file_statuses,
        refused=file_statuses.where("refusal IS NOT NULL").toDF("file_name", "reason"),
        quarantined=rows.where("record IS NOT NULL").select(
            "file_name", "record_no", "reason", "record"
        ),
        loaded=rows.where("reason IS NULL").select("file_name", *schemas.GAMES),
    )
