"""Tests for cross-validation folds, oversampling and the three learners on synthetic data."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col

from launchodds.features.matrix import Matrix
from launchodds.operators.small import literal_table
from launchodds.scoring.trees import Tree
from launchodds.training.splits import stratified_folds, training_set
from tests.support import assert_same_rows, collect_by_key, collect_records

FEATURE_NAMES = ["count", "flag", "level", "constant", "long_tail", "noise"]


@pytest.fixture(scope="module")
def sample():
    """Low-cardinality features and an imbalanced label that depends partly on a feature interaction."""
    rng, size = np.random.default_rng(8), 2400
    count = rng.integers(0, 12, size)
    flag = rng.random(size) < 0.7
    level = rng.integers(-3, 4, size) / 2
    long_tail = 4.0 ** rng.poisson(1, size)
    noise = rng.integers(0, 5, size)
    features = np.column_stack([count, flag, level, np.ones(size), long_tail, noise])
    log_odds = 0.5 * count + np.where(flag, 1.5, -1.5) * level - 5
    return features, (rng.random(size) < 1 / (1 + np.exp(-log_odds))).astype(int)


@pytest.fixture(scope="module")
def data(spark, sample):
    rows = zip(range(2400), sample[1].tolist(), sample[0].tolist(), strict=True)
    return training_set(
        Matrix(
            literal_table(
                spark, rows, "appid bigint, success int, features array<double>"
            ),
            FEATURE_NAMES,
        )
    )


def collect_sorted_by_appid(df, column):
    return np.array(
        [value for _, value in sorted(collect_by_key("appid", df, column).items())]
    )


def test_folds_are_balanced_randomized_and_independent_of_partitioning(spark, request):
    labelled_df = spark.range(5003).selectExpr(
        "id AS appid", "int(id % 7 = 0) AS success"
    )
    folds = stratified_folds(labelled_df).toArrow().to_pandas()
    for _, sizes in folds.groupby(["success", "fold"]).size().groupby("success"):
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert folds.groupby("fold").appid.mean().to_numpy() == pytest.approx(
        2501, rel=0.06
    )
    assert collect_by_key(
        "appid", stratified_folds(labelled_df, seed=1), "fold"
    ) != dict(zip(folds.appid, folds.fold, strict=True))
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        stratified_folds(labelled_df.repartition(3)), folds.to_dict("records")
    )


def test_training_set_partition_count_depends_on_size_not_shuffle_partitions(
    spark, data
):
    assert (
        data.rows.rdd.getNumPartitions()
        <= 2
        < int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_training_set_evaluates_matrix_at_most_twice(spark, as_if_large):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(0, 900, numPartitions=2).selectExpr(
        "id AS appid", "int(id % 3 = 0) AS success"
    )
    df = df.mapInArrow(count_rows, df.schema).withColumn(
        "features", array(col("appid") / 2)
    )
    assert (
        training_set(Matrix(df, ["half"])).rows.count() == 900
        and row_counter.value <= 2 * 900
    )


def test_deep_tree_traversal_skips_rows_already_at_a_leaf(monkeypatch):
    rows_per_call = []
    original_descend = Tree.descend
    nodes = np.arange(81)

    def spy_descend(self, matrix, at, *rows):
        rows_per_call.append(len(at))
        return original_descend(self, matrix, at, *rows)

    monkeypatch.setattr(Tree, "descend", spy_descend)
    is_split = (nodes % 2 == 0) & (nodes < 80)
    values = np.append(np.zeros(1000), np.arange(41))
    skewed_tree = Tree(
        0 * nodes, np.where(is_split, nodes / 2 + 1, np.nan), nodes + is_split, depth=40
    )
    assert (skewed_tree.leaves(values[:, None]) == np.minimum(2 * values + 1, 80)).all()
    assert sum(rows_per_call) < 10 * len(values)
