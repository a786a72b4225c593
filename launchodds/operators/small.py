"""Helpers for small DataFrames. All collects to the driver go through this module, which enforces a row limit."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchodds.errors import TooLargeError

MAX_ROWS = 100_000


def _check_row_limit(limit: int, row_count: int, df: DataFrame) -> None:
    if row_count > limit:
        raise TooLargeError(
            f"The table with the columns {', '.join(df.columns)} exceeds {limit:,} rows."
        )


def collect_small(df: DataFrame, limit: int = MAX_ROWS) -> list[Row]:
    """Collect a DataFrame of bounded size. Raise ``TooLargeError`` rather than truncate if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    _check_row_limit(limit, len(rows), df)
    return rows


def collect_arrow(df: DataFrame, limit: int = MAX_ROWS) -> pa.Table:
    """Collect a DataFrame as an Arrow table, with the same row limit check as ``collect_small``."""
    table = df.limit(limit + 1).toArrow()
    _check_row_limit(limit, table.num_rows, df)
    return table


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame on the driver, preserving row order, so reusing it triggers no Spark job."""
    return df.sparkSession.createDataFrame(collect_arrow(df), df.schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of literals that is embedded in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
