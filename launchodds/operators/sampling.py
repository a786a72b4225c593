"""Deterministic sampling. Random values are hashes of a seed and the row key, so they are stable across retries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64


def uniform(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1). Values in different namespaces are independent."""
    return shiftrightunsigned(xxhash64(lit(f"{namespace}:{seed}"), *keys), 11) / float(
        2**53
    )


def exact_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement (or all, if there are fewer) by taking the lowest random values.

    Rows are pre-filtered by a threshold on the random value so that the final top-k doesn't receive ``size`` rows
    from every task. The threshold is raised in the rare case that too few rows pass.
    """
    random_value = uniform(seed, "sample", key)
    threshold = (size + 6 * math.sqrt(size) + 10) / max(df.count(), 1)
    while threshold < 1 and df.where(random_value < threshold).count() < size:
        threshold *= 2
    return df.where(random_value < threshold).orderBy(random_value, key).limit(size)


def random_split(df: DataFrame, key: str, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into subsets of roughly equal size. Every row belongs to exactly one."""
    split_index = floor(uniform(0, "part", key) * num_splits)
    return [df.where(split_index == i) for i in range(num_splits)]
