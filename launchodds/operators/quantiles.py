"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in a single task's memory. These operators pre-aggregate to
value counts, which reduces shuffle size for discrete data, and derive ranks from running totals of the counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode, when

from launchodds.operators.running import running_totals
from launchodds.sources.scratch import materialize


def value_counts(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute and materialize the count ``n`` and any extra aggregates for each non-null ``value`` per group."""
    grouped = df.where("value IS NOT NULL").groupBy(*keys, "value")
    return materialize(grouped.agg(count("*").alias("n"), *aggregates))


def ranked_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``below`` (the count of smaller values in the group) and ``size`` (the group total) to value counts."""
    return running_totals(
        counts, keys, [col("value")], {"below": col("n")}, {"size": col("n")}
    )


def quantile(probability: float, value_col: str = "value") -> Column:
    """Build an aggregate over ``ranked_values`` that computes a quantile with linear interpolation.

    ``value_col`` can be any column that increases monotonically with the ranked values, such as their logarithm.
    """
    rank = f"({probability!r}D * (size - 1))"
    low = f"min(if(below + n > floor({rank}), double({value_col}), NULL))"
    high = f"min(if(below + n > ceil({rank}), double({value_col}), NULL))"
    return expr(
        f"if({low} = {high}, {low}, {low} + ({high} - {low}) * max({rank} - floor({rank})))"
    )


def weighted_mean(value: Column) -> Column:
    """Build an aggregate over value counts that computes the mean of an expression weighted by ``n``."""
    return F.sum(value * col("n")) / F.sum("n")


def quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has a non-null ``value``, with a column for each named quantile."""
    ranked = ranked_values(value_counts(df, keys), keys)
    return ranked.groupBy(*keys).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )


def medians(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with the median of each named measure, ignoring nulls."""
    exploded = df.select(
        *keys, posexplode(array(*[m.cast("double") for m in measures.values()]))
    )
    measure_medians = quantiles(
        exploded.withColumnRenamed("col", "value"), [*keys, "pos"], {"median": 0.5}
    )
    return measure_medians.groupBy(*keys).agg(
        *[
            F.max(when(col("pos") == i, col("median"))).alias(name)
            for i, name in enumerate(measures)
        ]
    )
