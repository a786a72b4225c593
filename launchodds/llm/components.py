"""Connected components by hooking and pointer jumping, without collecting tables to the driver.

Each component hooks onto the adjacent component with the smallest id, then pointer jumping halves the paths until
every node points to its root. Both take a number of iterations logarithmic in the component size. Minima are
pre-aggregated and lookups are salted to handle skew, so one component can safely contain most of the nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from launchodds.operators.joins import LookupTable
from launchodds.session import shuffle_partitions
from launchodds.sources.scratch import materialize


class UnionFind:
    """Disjoint sets of nodes, each identified by its smallest node. Every node starts in its own component."""

    def __init__(self):
        self._roots: LookupTable | None = None

    def label(
        self, df: DataFrame, node_col: str, output_col: str, salt_col: str | None = None
    ) -> DataFrame:
        """Add the component id of ``node_col`` as ``output_col``; ``salt_col`` salts the join for skewed nodes."""
        if self._roots is None:
            return df.withColumn(output_col, col(node_col))
        joined_df = self._roots.join_to(
            df.withColumn("_member", col(node_col)), [salt_col or node_col], "left"
        )
        return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop(
            "_member", "_root"
        )

    def connect(self, edges_df: DataFrame) -> None:
        """Merge the components of nodes ``a`` and ``b`` for every edge."""
        while True:
            edges_df = self.label(
                self.label(edges_df, "a", "a", "b"), "b", "b", "a"
            ).where("a != b")
            edges_df = materialize(
                edges_df.select(
                    least("a", "b").alias("a"), greatest("a", "b").alias("b")
                ).distinct()
            )
            if edges_df.count() == 0:
                return
            parents_df = edges_df.groupBy(col("b").alias("_member")).agg(
                F.min("a").alias("_root")
            )
            if self._roots is not None:
                parents_df = parents_df.union(self._roots.table).coalesce(
                    shuffle_partitions(edges_df.sparkSession)
                )
            self._flatten(parents_df)

    def _flatten(self, parents_df: DataFrame) -> None:
        while True:
            self._roots = LookupTable(parents_df, ["_member"])
            grandparents_df = self.label(
                self._roots.table.toDF("child", "parent"),
                "parent",
                "grandparent",
                "child",
            )
            if grandparents_df.where("parent != grandparent").count() == 0:
                return
            parents_df = grandparents_df.select("child", "grandparent").toDF(
                "_member", "_root"
            )
