"""Tune a model's decision threshold for each goal and evaluate it on held-out folds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from launchodds.evaluation.metrics import (
    CURVE_KEYS,
    class_counts,
    with_cumulative_counts,
)
from launchodds.functions.constants import string_array
from launchodds.functions.numbers import ratio_or_zero
from launchodds.operators.reshape import stack_columns
from launchodds.operators.small import collect_small, materialize_small
from launchodds.sources.scratch import materialize

# Beta squared in each goal's F-beta score: the weight of a false negative relative to a false positive.
BETA_SQUARED_BY_GOAL = {"precision": 0.25, "balanced": 1.0, "recall": 4.0}
MAX_FOLDS = 1000

_NO_FOLD = "none"


def _find_best_thresholds(score_counts: DataFrame) -> DataFrame:
    """Return the threshold that maximizes F-beta for each model, goal and ``left_out`` fold (or no held-out fold)."""
    folds = [
        str(fold)
        for (fold,) in collect_small(score_counts.select("fold").distinct(), MAX_FOLDS)
    ]
    pooled_counts = (
        score_counts.withColumn(
            "left_out",
            explode(
                array_remove(
                    string_array([*folds, _NO_FOLD]), col("fold").cast("string")
                )
            ),
        )
        .groupBy("model", "left_out", "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    tp, fp = (col(f"{name}_above") + col(name) for name in ("positives", "negatives"))
    beta_squared = col("weight")
    f_beta = (
        (1 + beta_squared)
        * tp
        / ((1 + beta_squared) * tp + beta_squared * (col("all_positives") - tp) + fp)
    )
    return materialize_small(
        with_cumulative_counts(pooled_counts, ["model", "left_out"])
        .where("all_positives > 0")
        .select(
            "*",
            stack_columns(
                {goal: lit(value) for goal, value in BETA_SQUARED_BY_GOAL.items()},
                "goal",
                "weight",
            ),
        )
        .groupBy("model", "goal", "left_out")
        .agg(F.max(struct(f_beta, "score"))["score"].alias("threshold"))
    )


def choose_thresholds(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each fold's confusion counts at thresholds tuned on the other folds, and thresholds tuned on all folds."""
    score_counts = materialize(
        scores.groupBy(*CURVE_KEYS, "score").agg(*class_counts())
    )
    best_thresholds = _find_best_thresholds(score_counts)
    fold_thresholds = best_thresholds.withColumn(
        "fold", col("left_out").try_cast("int")
    )
    is_predicted = col("score") >= col("threshold")
    cells = {
        "tp": (is_predicted, "positives"),
        "fp": (is_predicted, "negatives"),
        "tn": (~is_predicted, "negatives"),
        "fn": (~is_predicted, "positives"),
    }
    counts = [
        F.sum(when(condition, col(count_column)).otherwise(0)).alias(cell)
        for cell, (condition, count_column) in cells.items()
    ]
    metrics = {
        "precision": ratio_or_zero("tp", expr("tp + fp")),
        "recall": ratio_or_zero("tp", expr("tp + fn")),
    }
    holdout_counts = (
        score_counts.join(broadcast(fold_thresholds), CURVE_KEYS)
        .groupBy("model", "goal", "fold", "threshold")
        .agg(*counts)
    )
    deployment_thresholds = (
        best_thresholds.where(col("left_out") == _NO_FOLD)
        .drop("left_out")
        .orderBy("model", "goal")
    )
    return holdout_counts.withColumns(metrics), deployment_thresholds
