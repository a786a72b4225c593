"""Reshaping operators: unpivot columns, keep the latest row per key and fill in missing groups."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, max_by, struct

from launchodds.operators.small import literal_table


def stack_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Build a generator for ``select`` that unpivots each expression into a (name, value) row."""
    return inline(
        array(
            *[
                struct(lit(key).alias(name_col), expr.alias(value_col))
                for key, expr in columns.items()
            ]
        )
    )


def get_latest_rows(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Return the latest row per key. Uses an aggregate, not a window, to reduce hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def fill_missing_groups(
    df: DataFrame, grid: Iterable[Sequence], key_schema: str, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key in ``grid``, in order. Missing groups get 0 in ``count_cols`` and null elsewhere.

    ``key_schema`` is the DDL schema of the grid, such as ``"band string"``.
    """
    grid_rows = [(*key, position) for position, key in enumerate(grid)]
    grid_df = literal_table(df.sparkSession, grid_rows, f"{key_schema}, _position int")
    filled = grid_df.join(df, grid_df.columns[:-1], "left").fillna(
        0, subset=list(count_cols)
    )
    return filled.orderBy("_position").drop("_position")
