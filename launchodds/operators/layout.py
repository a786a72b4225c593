"""Repartitioning helpers for compute-heavy or order-dependent transformations."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

MAX_PARTITION_ROWS = 500_000

_FEW_PARTITIONS = 8
_BYTES_PER_PARTITION = 2**18
_ROW_GROUP_BYTES = 2**25


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file-backed DataFrame if its files are too few and too small to use all cores.

    A scan can't split a Parquet row group, so a modest catalogue would be parsed by a single core. Large inputs
    are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_PARTITION)
    if size_bytes > num_cores * _ROW_GROUP_BYTES or num_partitions <= 2 * max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions, key)


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Repartition across all cores before an explode or expensive step. A large ``row_count`` adds partitions.

    Adaptive query execution would otherwise coalesce the partitions based on their current size.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_cores, math.ceil(row_count / MAX_PARTITION_ROWS)), *keys
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], min_rows: int, row_count: int | None = None
) -> DataFrame:
    """Repartition and sort by a unique key, regardless of input order or file layout.

    The partitioning depends only on the data, so seeded algorithms that sample per partition give the same result
    on any cluster. Small inputs get a few partitions, roughly one per ``min_rows`` rows, and ``MAX_PARTITION_ROWS``
    is a soft limit on partition size. Pass ``row_count``, if known, to avoid an extra scan.
    """
    row_count = df.count() if row_count is None else row_count
    num_partitions = max(
        1,
        math.ceil(row_count / MAX_PARTITION_ROWS),
        min(_FEW_PARTITIONS, math.ceil(row_count / min_rows)),
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
