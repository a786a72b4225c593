"""Train/test splits and cross-validation folds. All models share the same folds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct

from launchodds.features.matrix import Matrix
from launchodds.functions.conditions import as_flag
from launchodds.operators.layout import repartition_deterministically
from launchodds.operators.running import running_totals
from launchodds.operators.sampling import uniform
from launchodds.session import SEED
from launchodds.sources.scratch import materialize

NUM_FOLDS = 5
SPLIT_FEATURE_KEYS = ["split_no", "feature_no"]

# Below this many games, startup overhead dominates a training task's run time.
MIN_GAMES_PER_TASK = 1_200


@dataclass(frozen=True, eq=False)
class Split:
    """Predicates that select the ``train`` and ``test`` rows. ``fold`` labels the test scores."""

    fold: int
    train: Column
    test: Column


def stratified_folds(
    labelled: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return ``appid``, ``success`` and ``fold``, assigning folds round-robin in hash order within each class."""
    order_by = [uniform(seed, "fold", "appid"), col("appid")]
    ranked = running_totals(
        labelled.select("appid", "success"), ["success"], order_by, {"rank": lit(1)}
    )
    return ranked.select(
        "appid", "success", (col("rank") % num_folds + 1).cast("int").alias("fold")
    )


def training_set(matrix: Matrix, seed: int = SEED) -> Matrix:
    """Add each game's ``fold`` to the matrix, then repartition and materialize it for repeated passes."""
    # Fold assignment scans the labels several times, so materialize them to avoid recomputing the upstream joins.
    # Re-aliasing the columns with toDF avoids ambiguous references in the self-join.
    labels = materialize(
        matrix.rows.select("appid", "success").toDF("appid", "success")
    )
    df = matrix.rows.join(stratified_folds(labels, seed=seed).drop("success"), "appid")
    return Matrix(
        materialize(
            repartition_deterministically(
                df, ["appid"], MIN_GAMES_PER_TASK, labels.count()
            )
        ),
        matrix.names,
    )


def fold_splits() -> list[Split]:
    """Return the k-fold cross-validation splits, each testing on one fold and training on the rest."""
    return [
        Split(fold, col("fold") != fold, col("fold") == fold)
        for fold in range(1, NUM_FOLDS + 1)
    ]


def split_by_condition(condition: Column) -> Split:
    """Return a single split that trains on rows matching the condition and tests on the rest."""
    return Split(0, condition, ~condition)


def class_sizes(df: DataFrame, splits: Sequence[Split]) -> list[tuple[int, int]]:
    """Return the (unsuccessful, successful) training row counts for each split."""
    sizes = [
        struct(*[count_if(split.train & (col("success") == label)) for label in (0, 1)])
        for split in splits
    ]
    return [tuple(pair) for pair in df.agg(*sizes).first()]


def training_value_counts(matrix: Matrix, splits: Sequence[Split]) -> DataFrame:
    """Count the occurrences (``n``) of each feature ``value`` in each split's training rows, in a single pass."""
    split_bitmask = sum(
        as_flag(split.train) * 2**split_no for split_no, split in enumerate(splits)
    )
    counts_by_bitmask = (
        matrix.values(split_bitmask.alias("membership"))
        .groupBy("membership", "feature_no", "value")
        .count()
    )
    return materialize(
        counts_by_bitmask.withColumn("split_no", explode(lit(list(range(len(splits))))))
        .where("bit_get(membership, split_no) = 1")
        .groupBy(*SPLIT_FEATURE_KEYS, "value")
        .agg(F.sum("count").alias("n"))
    )
