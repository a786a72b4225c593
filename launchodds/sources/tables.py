"""Read input tables from a data folder."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, isnan, when

from launchodds.errors import MissingColumnError, MissingInputError
from launchodds.functions.numbers import parse_scientific, parse_boolean, parse_integer
from launchodds.sources import schemas, storage

_TEXT_PARSERS = {
    "bigint": parse_integer,
    "double": parse_scientific,
    "boolean": lambda c: parse_boolean(initcap(c)),
}


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Validate that the DataFrame has the required columns and return it unchanged."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"The {description} lacks the column(s) {', '.join(missing)}."
        )
    return df


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table, raising ``MissingInputError`` if the path doesn't exist."""
    if not storage.exists(spark, path):
        raise MissingInputError(
            f"The {description} is missing: there is nothing at {path}."
        )
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read RFC 4180 files that share a header, with all columns as strings.

    An empty field is null and ``""`` is an empty string, matching ``Output.csv``. Spark distinguishes the two
    only if ``nullValue`` is not itself the empty string.
    """
    return spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue="\0")


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    column = col(name)
    if source_type == "string" and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](column)
    if source_type in ("float", "double"):
        column = when(~isnan(column), column)
    return column.try_cast(target_type)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types. NaN and values that cannot be cast become null."""
    return df.withColumns(
        {
            name: _cast_column(name, source_type, schema[name])
            for name, source_type in df.dtypes
            if name in schema
            and (source_type != schema[name] or source_type == "double")
        }
    )


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet_path, csv_path = (
        storage.join(data_dir, f"{name}.{extension}")
        for extension in ("parquet", "csv")
    )
    for path in (parquet_path, csv_path):
        if storage.exists(spark, path):
            return path
    raise MissingInputError(
        f"The table {name} is missing: there is neither {parquet_path} nor {csv_path}."
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<name>.parquet``, falling back to ``<name>.csv``."""
    path = _table_path(spark, data_dir, name)
    return conform_to_schema(
        read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path),
        schemas.TABLES[name],
    )


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files_df = spark.read.format("binaryFile").load(
        _table_path(spark, data_dir, name), recursiveFileLookup=True
    )
    count, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{name}: {count} files, {digest}"


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the games catalog."""
    return read_table(spark, data_dir, "games")
