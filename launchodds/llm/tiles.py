"""Skew-resistant pairwise comparison of two DataFrames within buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, greatest, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from launchodds.operators.joins import LookupTable


def cogroup_by_tile(
    left: DataFrame, right: DataFrame, salt_col: str, row_weight: Column
) -> PandasCogroupedOps:
    """Cogroup two DataFrames so that each left-right pair of rows in a ``bucket`` appears in exactly one tile.

    ``row_weight`` is the fraction of a block that a row occupies. Each side of a bucket is salted by a hash of
    ``salt_col`` into as many blocks as its total weight requires, and a tile pairs one block from each side. This
    splits a skewed bucket into many tasks of bounded size without dropping rows.
    """
    weights = left.select(
        "bucket", row_weight.alias("left"), lit(0.0).alias("right")
    ).union(right.select("bucket", lit(0.0), row_weight))
    block_counts = weights.groupBy("bucket").agg(
        *[ceil(F.sum(side)).alias(f"{side}_blocks") for side in ("left", "right")]
    )
    skewed_buckets = LookupTable(
        block_counts.where("left_blocks > 1 OR right_blocks > 1"), ["bucket"]
    )

    def group_by_tile(df: DataFrame, this_side: str, other_side: str):
        num_blocks, num_other_blocks = (
            greatest(f"{side}_blocks", lit(1)) for side in (this_side, other_side)
        )
        salted = skewed_buckets.join_to(df, [salt_col], "left").select(
            *df.columns,
            pmod(xxhash64(salt_col), num_blocks).alias(f"{this_side}_block"),
            explode(sequence(lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return salted.toDF(*salted.columns).groupBy(
            "bucket", "left_block", "right_block"
        )

    return group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
