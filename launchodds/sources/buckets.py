"""Hash-partition a table by key so that key lookups can use partition pruning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, pmod, xxhash64

from launchodds.operators.small import collect_small

BUCKET = "bucket"


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec that hashes the ``key`` column into ``count`` partitions named ``bucket=N``."""

    key: str
    count: int

    def _number(self) -> Column:
        """Return the bucket ID. The key is cast to string so that its hash is the same for any integer type."""
        return pmod(xxhash64(col(self.key).cast("string")), lit(self.count)).cast("int")

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer partitioned by bucket. Rebalancing spreads a skewed bucket across several tasks."""
        return (
            df.withColumn(BUCKET, self._number())
            .hint("rebalance", BUCKET)
            .write.partitionBy(BUCKET)
        )

    def touched(self, bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune the table to the buckets that the given keys hash to."""
        bucket_rows = collect_small(
            keys_df.select(self._number()).distinct(), self.count
        )
        return bucketed_df.where(
            col(BUCKET).isin([bucket_id for (bucket_id,) in bucket_rows])
        ).drop(BUCKET)
