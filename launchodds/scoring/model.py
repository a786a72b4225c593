"""Boosted tree model: persistence, plus scores and feature attributions as Spark columns.

A model directory contains two tables. ``model_inputs`` lists the features in order, with the defaults for missing
inputs, and ``model_trees`` lists the nodes. Exported and deployed models use the same format.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from launchodds.catalog.labels import BASE_RATE
from launchodds.errors import InputError, MissingInputError, TooLargeError
from launchodds.functions.conditions import first_matching_key
from launchodds.functions.numbers import sigmoid
from launchodds.operators.arrays import from_matrix, to_matrix
from launchodds.operators.small import collect_arrow, collect_small, literal_table
from launchodds.scoring.trees import Tree
from launchodds.sources import schemas
from launchodds.sources.output import Output
from launchodds.sources.tables import read_table

log = logging.getLogger(__name__)

# Maximum number of nodes to collect and broadcast; enough for 600 full trees of depth 10.
MAX_NODES = 2_000_000
# Models up to this size are inlined as a single SQL expression, so scoring needs no Python worker.
MAX_INLINED_NODES = 4_000

# Minimum probability (inclusive) for each decision band.
BANDS = {
    "strong": 0.5,
    "above_average": 0.3,
    "slightly_above": BASE_RATE,
    "below_base": 0.0,
}

_EXPLAIN_BATCH_SIZE = 4096


def load_defaults(spark: SparkSession, model_dir: str) -> dict[str, float]:
    """Load each feature's default value for missing inputs, in the model's feature order."""
    inputs = collect_small(read_table(spark, model_dir, "model_inputs"))
    if not inputs:
        raise MissingInputError(f"The model in {model_dir} has an empty feature list.")
    return {
        row.feature: row.default_value or 0.0
        for row in sorted(inputs, key=lambda row: row.feature_order)
    }


@dataclass(frozen=True)
class Model:
    """A tree ensemble with its ordered features and their defaults. Leaf values sum to the log-odds of success."""

    trees: Sequence[Tree]
    defaults: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        """Feature names, in the order expected in the ``features`` array column."""
        return list(self.defaults)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Model":
        """Load a model from ``model_dir``."""
        defaults = load_defaults(spark, model_dir)
        nodes = (
            collect_arrow(read_table(spark, model_dir, "model_trees"), MAX_NODES)
            .sort_by("node_id")
            .to_pylist()
        )
        if not nodes:
            raise MissingInputError(f"The model in {model_dir} has no trees.")
        return cls(_read_trees(nodes, list(defaults)), defaults)

    def save(self, output: Output) -> None:
        """Write the ``model_inputs`` and ``model_trees`` tables."""
        inputs = [
            (name, order, self.defaults.get(name))
            for order, name in enumerate(self.features, start=1)
        ]
        for name, rows in (("model_inputs", inputs), ("model_trees", self._nodes())):
            output.parquet(
                name,
                literal_table(output.spark, rows, schemas.ddl(schemas.TABLES[name])),
            )

    def _nodes(self) -> Iterator[tuple]:
        id_offset = 1
        for tree_id, tree in enumerate(self.trees, start=1):
            columns = [
                array.tolist()
                for array in (
                    tree.feature,
                    tree.threshold,
                    tree.left,
                    tree.value,
                    tree.cover,
                )
            ]
            for node, (feature, threshold, left, value, cover) in enumerate(
                zip(*columns, strict=True)
            ):
                if left == node:
                    yield id_offset + node, tree_id, None, None, None, None, value, cover
                else:
                    left_id = id_offset + left
                    yield id_offset + node, tree_id, self.features[
                        feature
                    ], threshold, left_id, left_id + 1, None, cover
            id_offset += len(tree.left)

    def expected_margin(self) -> float:
        """Return the expected log-odds when no feature values are known (the SHAP base value)."""
        return math.fsum(tree.expected_value() for tree in self.trees)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``band`` to a batch or streaming DataFrame with a ``features`` array."""
        band = first_matching_key(
            {name: col("probability") >= threshold for name, threshold in BANDS.items()}
        )
        scored = df.withColumn("margin", self._margin(df.sparkSession))
        return scored.withColumn("probability", sigmoid(col("margin"))).withColumn(
            "band", band
        )

    def _margin(self, spark: SparkSession) -> Column:
        if sum(len(tree.left) for tree in self.trees) <= MAX_INLINED_NODES:
            trees_sql = ", ".join(map(_tree_to_sql, self.trees))
            return expr(
                f"aggregate(array({trees_sql}), 0D, (total, leaf) -> total + leaf)"
            )
        broadcast_trees = self._broadcast(spark)

        @arrow_udf("double")
        def predict_margin(features: pa.Array) -> pa.Array:
            matrix = to_matrix(features)
            return pa.array(
                sum(Tree(*arrays).predict(matrix) for arrays in broadcast_trees.value)
            )

        return predict_margin("features")

    def explain(self, df: DataFrame) -> DataFrame:
        """Add an ``attributions`` array column with each feature's Shapley value in log-odds."""
        broadcast_trees = self._broadcast(df.sparkSession)

        @arrow_udf("array<double>")
        def compute_attributions(features: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(to_matrix(features).T)
            shap_values = np.zeros_like(columns)
            for start in range(0, len(features), _EXPLAIN_BATCH_SIZE):
                batch = slice(start, start + _EXPLAIN_BATCH_SIZE)
                for arrays in broadcast_trees.value:
                    Tree(*arrays).add_shapley_values(
                        columns[:, batch], shap_values[:, batch]
                    )
            return from_matrix(shap_values.T)

        return df.withColumn("attributions", compute_attributions("features"))

    def _broadcast(self, spark: SparkSession):
        if sum(len(tree.left) for tree in self.trees) > MAX_NODES:
            raise TooLargeError(f"The model has more than {MAX_NODES:,} nodes.")
        return spark.sparkContext.broadcast([tuple(tree) for tree in self.trees])


def _tree_to_sql(tree: Tree, node: int = 0) -> str:
    if tree.is_leaf(node):
        return f"{float(tree.value[node])!r}D"
    threshold = float(tree.threshold[node])
    left, right = (_tree_to_sql(tree, child) for child, _ in tree.children(node))
    if math.isinf(threshold):
        return left if threshold > 0 else right
    return f"CASE WHEN features[{tree.feature[node]}] < {threshold!r}D THEN {left} ELSE {right} END"


def _read_trees(nodes: list[dict], features: Sequence[str]) -> list[Tree]:
    """Build a tree from each root node (a node that is never referenced as a child).

    Incomplete nodes are accepted with a warning: a missing threshold is treated as negative infinity, and a missing
    child or leaf value contributes zero.
    """
    nodes_by_id = {node["node_id"]: node for node in nodes}
    feature_indices = {name: index for index, name in enumerate(features)}
    child_ids = {node[side] for node in nodes for side in ("left_id", "right_id")}
    split_fields = ("feature", "threshold", "left_id", "right_id")
    num_incomplete = sum(
        node["leaf_value"] is None and any(node[name] is None for name in split_fields)
        for node in nodes
    )
    if num_incomplete:
        log.warning(
            "%d nodes of the model are neither a whole split nor a leaf; its scores may be off.",
            num_incomplete,
        )

    def get_children(parent: dict) -> list[dict]:
        children = [nodes_by_id.get(parent[side]) for side in ("left_id", "right_id")]
        remaining_cover = parent["cover"] - sum(
            child["cover"] for child in children if child
        )
        return [
            child or {"feature": None, "leaf_value": None, "cover": remaining_cover}
            for child in children
        ]

    def build_tree(root: dict) -> Tree:
        queue, rows = [(root, 0)], []
        for index, (node, depth) in enumerate(queue):
            cover = max(node["cover"], 1e-12)
            if node["feature"] in feature_indices:
                threshold = (
                    -math.inf if node["threshold"] is None else node["threshold"]
                )
                rows.append(
                    (
                        feature_indices[node["feature"]],
                        threshold,
                        len(queue),
                        0.0,
                        cover,
                    )
                )
                queue += [(child, depth + 1) for child in get_children(node)]
            else:
                rows.append((0, math.nan, index, node["leaf_value"] or 0.0, cover))
            if len(queue) > 2 * len(nodes) + 1:
                raise InputError(f"The nodes of tree {root['tree_id']} form a loop.")
        feature, threshold, left, value, cover = map(np.array, zip(*rows, strict=True))
        return Tree(feature, threshold, left, queue[-1][1], value, cover)

    return [build_tree(node) for node in nodes if node["node_id"] not in child_ids]
