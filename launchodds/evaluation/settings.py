"""Hyperparameter importance for the boosted model, estimated from the tuning results of all training runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    row_number,
    try_divide,
    var_pop,
    when,
)

from launchodds.evaluation.runs import tuned_settings
from launchodds.functions.numbers import quantize_for_ranking, null_as_zero
from launchodds.operators.quantiles import ranked_values, value_counts
from launchodds.operators.reshape import fill_missing_groups
from launchodds.operators.small import materialize_small
from launchodds.sources.scratch import materialize
from launchodds.training.parameters import FILE_NAMES

NUM_QUANTILES = 5


def compute_hyperparameter_importances(files: DataFrame) -> DataFrame:
    """Rank hyperparameters by the share of variance in tuned ROC AUC explained by the quintiles of their values."""
    values = materialize(tuned_settings(files))
    score = col("score")
    total_sum_of_squares = when(
        F.min(score) < F.max(score), var_pop(score) * count("*")
    )
    score_stats = materialize_small(
        values.groupBy("setting").agg(
            avg(score).alias("mean"), total_sum_of_squares.alias("spread")
        )
    )
    with_stats = values.join(broadcast(score_stats), "setting")
    counts = value_counts(
        with_stats, ["setting", "spread"], F.sum(score - col("mean")).alias("deviation")
    )
    variance_shares = (
        ranked_values(counts, ["setting"])
        .groupBy("setting", "spread", expr(f"{NUM_QUANTILES} * below div size"))
        .agg(
            F.sum("n").alias("n"),
            (F.sum("deviation") ** 2 / F.sum("n")).alias("between"),
        )
        .groupBy("setting")
        .agg(
            F.sum("n").alias("runs"),
            F.sum(try_divide("between", "spread")).alias("variance_share"),
        )
    )
    all_params = fill_missing_groups(
        variance_shares,
        zip(FILE_NAMES.values()),
        "setting string",
        ["runs", "variance_share"],
    )
    total = F.sum("variance_share").over(Window.partitionBy())
    importances = all_params.withColumn(
        "importance", null_as_zero(when(total >= 1e-9, col("variance_share") / total))
    )
    rank_window = Window.orderBy(
        quantize_for_ranking(col("importance")).desc(), "setting"
    )
    return importances.withColumn("place", row_number().over(rank_window))
