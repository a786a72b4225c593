"""Classification metrics over a table of scores: ``model``, ``fold``, ``success`` and ``score``.

Games are first aggregated by score, giving one row per step of the ROC curve. All exact metrics are derived from
cumulative counts over these rows, so no fold is ever sorted in a single task.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from launchodds.functions.conditions import as_flag, null_as_false
from launchodds.functions.numbers import quantize_for_ranking, percent, ratio_or_zero
from launchodds.operators.reshape import stack_columns, fill_missing_groups
from launchodds.operators.running import running_totals
from launchodds.operators.small import materialize_small
from launchodds.sources.scratch import materialize

METRICS = ("roc_auc", "f1", "precision", "recall", "accuracy")
CURVE_KEYS = ["model", "fold"]
THRESHOLD = 0.5


def class_counts() -> list[Column]:
    return [
        count_if(col("success") == 1).alias("positives"),
        count_if(col("success") == 0).alias("negatives"),
    ]


def with_cumulative_counts(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    positives = col("positives")
    negatives = col("negatives")
    cumulative_sums = {
        "positives_above": positives,
        "negatives_above": negatives,
        "steps_above": lit(1),
    }
    group_totals = {"all_positives": positives, "all_negatives": negatives}
    return running_totals(
        materialize(score_counts), keys, [-col("score")], cumulative_sums, group_totals
    )


def compute_score_counts(
    scores: DataFrame, keys: Sequence[str] = CURVE_KEYS
) -> DataFrame:
    """Return each group's distinct scores, with the class counts at that score, above it and in total."""
    return with_cumulative_counts(
        scores.groupBy(*keys, "score").agg(*class_counts()), keys
    )


def _pair_fraction(pair_count: Column) -> Column:
    return try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_auc() -> Column:
    """Aggregate score counts into ROC AUC: the share of correctly ranked positive-negative pairs, ties counting half."""
    return _pair_fraction(
        col("negatives") * (col("positives_above") + col("positives") / 2)
    )


def compute_metrics(
    score_counts: DataFrame, is_predicted: Column, keys: Sequence[str] = CURVE_KEYS
) -> DataFrame:
    """Return each group's game count and five metrics. ``is_predicted`` is true where ``score`` predicts success."""
    tp, fp = (
        F.sum(when(is_predicted, col(name)).otherwise(0))
        for name in ("positives", "negatives")
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return score_counts.groupBy(*keys).agg(
        (positives + negatives).alias("games"),
        roc_auc().alias("roc_auc"),
        ratio_or_zero(2 * tp, tp + fp + positives).alias("f1"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, positives).alias("recall"),
        ((tp + negatives - fp) / (positives + negatives)).alias("accuracy"),
    )


def summarize_folds(fold_metrics: DataFrame) -> DataFrame:
    """Return the mean and sample standard deviation of each model's metrics across folds."""
    values = fold_metrics.unpivot("model", list(METRICS), "metric", "value")
    return values.groupBy("model", "metric").agg(
        count("value").cast("int").alias("folds"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )


def compare_to_baseline(summary: DataFrame, baseline: str) -> DataFrame:
    """Add each mean's gain over the baseline model, and a best-per-metric flag, to the ``summarize_folds`` output."""
    mean = col("mean_value")
    metric_window = Window.partitionBy("metric")
    baseline_mean = F.max(when(col("model") == baseline, mean)).over(metric_window)
    return summary.withColumns(
        {
            "delta": mean - baseline_mean,
            "delta_pct": percent(mean - baseline_mean, baseline_mean),
            "is_best": null_as_false(
                quantize_for_ranking(mean)
                == F.max(quantize_for_ranking(mean)).over(metric_window)
            ),
        }
    )


def _drop_single_class_groups(score_counts: DataFrame) -> DataFrame:
    return score_counts.where("all_positives > 0 AND all_negatives > 0")


def compute_roc_curves(score_counts: DataFrame) -> DataFrame:
    """Return all ROC curve points, including the origin, for each model and fold that has both classes."""
    # The first step yields the origin as well as its own end point.
    point_offset = explode(
        when(col("steps_above") == 0, lit([0, 1])).otherwise(lit([1]))
    )
    true_positives = col("positives_above") + col("taken") * col("positives")
    false_positives = col("negatives_above") + col("taken") * col("negatives")
    return (
        _drop_single_class_groups(score_counts)
        .withColumn("taken", point_offset)
        .select(
            *CURVE_KEYS,
            (col("steps_above") + col("taken")).alias("point_no"),
            when(col("taken") == 1, col("score")).alias("threshold"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            (true_positives / col("all_positives")).alias("tpr"),
            (false_positives / col("all_negatives")).alias("fpr"),
        )
    )


def compute_mean_roc_curves(
    score_counts: DataFrame, grid_points: int = 200
) -> DataFrame:
    """Average each model's ROC curves on a uniform grid of false positive rates, and compute the mean curve's AUC.

    Each step that increases the FPR yields the grid points it spans (left-inclusive), found with integer arithmetic.
    Where a curve is vertical at a grid point, its highest TPR is therefore used.
    """
    last_index = grid_points - 1
    grid_no = col("grid_no")
    start = col("negatives_above")
    width = col("negatives")

    def ceil_grid_index(negatives: str) -> Column:
        return expr(
            f"int((({negatives}) * {last_index} + all_negatives - 1) div nullif(all_negatives, 0))"
        )

    start_index = ceil_grid_index("negatives_above")
    stop_index = ceil_grid_index("negatives_above + negatives")
    grid_indices = when(
        start_index < stop_index, sequence(start_index, stop_index - 1)
    ).otherwise(array())
    ends_curve = (width > 0) & (start + width == col("all_negatives"))
    points = _drop_single_class_groups(score_counts).withColumn(
        "grid_no",
        explode(
            when(ends_curve, array_append(grid_indices, last_index)).otherwise(
                grid_indices
            )
        ),
    )
    step_fraction = (grid_no * col("all_negatives") - start * last_index) / (
        width * last_index
    )
    interpolated_tpr = (
        col("positives_above") + step_fraction * col("positives")
    ) / col("all_positives")
    mean_curves = points.groupBy("model", "grid_no").agg(
        avg(
            when(grid_no == 0, 0.0)
            .when(grid_no == last_index, 1.0)
            .otherwise(interpolated_tpr)
        ).alias("mean_tpr")
    )
    auc = (F.sum("mean_tpr").over(Window.partitionBy("model")) - 0.5) / last_index
    return mean_curves.select(
        "model",
        "grid_no",
        (grid_no / last_index).alias("fpr"),
        "mean_tpr",
        auc.alias("mean_auc"),
    )


def compute_confusion_matrices(
    scores: DataFrame, models: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return all four confusion matrix cells for each model and named decision rule, summed over the folds."""
    predictions = stack_columns(
        {name: as_flag(rule) for name, rule in rules.items()}, "rule", "predicted"
    )
    classified = scores.select("model", col("success").alias("actual"), predictions)
    cells = classified.groupBy(*classified.columns).agg(count("*").alias("games"))
    grid = product(models, rules, (0, 1), (0, 1))
    return fill_missing_groups(
        cells, grid, "model string, rule string, actual int, predicted int", ["games"]
    )


def approximate_roc_auc(
    scores: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.004,
    num_bins: int = 2**14,
) -> DataFrame:
    """Estimate each group's ROC AUC to within ``tolerance`` from score histograms. There must be few groups.

    Only pairs in the same bin can be misranked, which bounds the error. Groups whose error bound exceeds the
    tolerance fall back to the exact computation.
    """

    def aggregate_auc(score_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
        class_totals = [
            F.sum("positives").alias("successful"),
            F.sum("negatives").alias("unsuccessful"),
        ]
        return score_counts.groupBy(*keys).agg(
            *class_totals, roc_auc().alias("approx_auc"), *extra_aggs
        )

    histograms = (
        scores.groupBy(
            *keys, floor(col("score") * num_bins).cast("double").alias("bin")
        )
        .agg(
            *class_counts(), as_flag(F.min("score") < F.max("score")).alias("is_mixed")
        )
        .withColumnRenamed("bin", "score")
    )
    error_bound = _pair_fraction(
        col("is_mixed") / 2 * col("positives") * col("negatives")
    )
    estimates = materialize_small(
        aggregate_auc(
            with_cumulative_counts(histograms, keys),
            null_as_false(error_bound > tolerance).alias("is_doubtful"),
        )
    )
    fallback_groups = estimates.where("is_doubtful").select(*keys)
    valid_estimates = estimates.where("NOT is_doubtful").drop("is_doubtful")
    if fallback_groups.isEmpty():
        return valid_estimates
    return valid_estimates.unionByName(
        aggregate_auc(
            compute_score_counts(
                scores.join(broadcast(fallback_groups), list(keys)), keys
            )
        )
    )
