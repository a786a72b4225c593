"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from launchodds import plain_sql
from launchodds.sources import schemas
from launchodds.sources.tables import conform_to_schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in schemas.TABLES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dictionaries using the named table's schema. Missing columns are null."""
    schema = schemas.TABLES[table_name]
    return conform_to_schema(
        spark.createDataFrame(_to_arrow_table(table_name, rows), schemas.ddl(schema)),
        schema,
    )


def games(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a games DataFrame, defaulting each appid to its 1-based row number."""
    return table(
        spark,
        "games",
        [{"appid": appid, **row} for appid, row in enumerate(rows, start=1)],
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables to a data directory as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        write_parquet_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    pq.write_table(_to_arrow_table(table_name, rows), path)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(
    key_col: str, rows: DataFrame | Iterable[dict], value_col: str | None = None
) -> dict:
    """Map each key to its row, or to the row's `value_col` value if given. Keys must be unique."""
    rows = collect_records(rows) if isinstance(rows, DataFrame) else list(rows)
    by_key = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(by_key) == len(rows), f"{key_col} isn't unique"
    return by_key


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 7) for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: DataFrame | pa.Table | Sequence[dict]
) -> None:
    """Assert that columns, types and values match, ignoring row order. Floats use a 1e-9 tolerance."""
    if isinstance(expected, pa.Table):
        assert (
            not isinstance(actual, DataFrame) or actual.columns == expected.column_names
        )
        expected = expected.to_pylist()
    actual, expected = (
        collect_records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(row) == list(expected_row)
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
