"""Outlier detection using the 1.5 IQR rule. The input is scanned once; all statistics derive from value counts."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, when

from launchodds.features.table import unpivot_features
from launchodds.functions.conditions import first_matching_key
from launchodds.functions.numbers import null_as_zero, percent
from launchodds.operators.moments import counted_skewness
from launchodds.operators.quantiles import (
    quantile,
    ranked_values,
    value_counts,
    weighted_mean,
)
from launchodds.operators.small import materialize_small
from launchodds.profiling.distributions import HEAVY_SKEW, LONG_TAILED_FEATURES

IQR_MULTIPLIER = 1.5
CLASS_SKEW_RATIO = 1.5
HIGH_OUTLIER_PCT = 5

_QUANTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75, "p95": 0.95, "p99": 0.99}


def _group_with_fences(features: DataFrame) -> GroupedData:
    """Group value counts by feature, with its quantiles, mean and IQR fences as additional grouping keys."""
    values = unpivot_features(features, LONG_TAILED_FEATURES, ["success"])
    counts = value_counts(values, ["feature"], F.sum("success").alias("successes"))
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = materialize_small(
        ranked_values(counts, ["feature"])
        .groupBy("feature")
        .agg(
            *[
                quantile(probability).alias(name)
                for name, probability in _QUANTILES.items()
            ],
            weighted_mean(col("value")).alias("mean_value"),
        )
        .withColumns(
            {
                "lower_bound": col("q1") - fence_offset,
                "upper_bound": col("q3") + fence_offset,
            }
        )
    )
    return counts.join(broadcast(fences), "feature").groupBy(*fences.columns)


def _sum_if(column: Column, condition: Column) -> Column:
    return F.sum(when(condition, column).otherwise(0))


def outlier_profile(features: DataFrame) -> DataFrame:
    """Compute outlier statistics, class bias and a recommended treatment for each long-tailed feature."""
    value = col("value")
    low = col("lower_bound")
    high = col("upper_bound")
    is_outlier = (value < low) | (value > high)
    population_counts = {
        "pct_outlier": col("n"),
        "pct_in_successful": col("successes"),
        "pct_in_unsuccessful": col("n") - col("successes"),
    }
    profile = _group_with_fences(features).agg(
        _sum_if(col("n"), is_outlier).alias("n_outliers"),
        *[
            null_as_zero(percent(_sum_if(count, is_outlier), F.sum(count))).alias(name)
            for name, count in population_counts.items()
        ],
        weighted_mean(least(greatest(value, low, lit(0.0)), high)).alias("capped_mean"),
        F.max(value).alias("max_value"),
        counted_skewness(col("mean_value")).alias("skewness"),
    )
    pct_in_successful = col("pct_in_successful")
    pct_in_unsuccessful = col("pct_in_unsuccessful")
    bias_rules = {
        "successful": pct_in_successful > CLASS_SKEW_RATIO * pct_in_unsuccessful,
        "unsuccessful": pct_in_unsuccessful > CLASS_SKEW_RATIO * pct_in_successful,
    }
    treatment_rules = {
        "log1p": col("skewness") > HEAVY_SKEW,
        "cap_p99": col("pct_outlier") > HIGH_OUTLIER_PCT,
    }
    return profile.select(
        *[
            "feature",
            "q1",
            "q3",
            "p95",
            "p99",
            "lower_bound",
            "upper_bound",
            "n_outliers",
            *population_counts,
        ],
        first_matching_key(bias_rules, "balanced").alias("signal_bias"),
        *["mean_value", "capped_mean", "max_value"],
        first_matching_key(treatment_rules, "none").alias("treatment"),
    )


def box_plots(features: DataFrame) -> DataFrame:
    """Compute the quartiles, whiskers and outlier (flier) counts of each long-tailed feature."""
    value = col("value")
    low = col("lower_bound")
    high = col("upper_bound")
    aggregations = {
        "whisker_low": least(F.min(when(value >= low, value)), "q1"),
        "whisker_high": greatest(F.max(when(value <= high, value)), "q3"),
        "fliers_low": _sum_if(col("n"), value < low),
        "fliers_high": _sum_if(col("n"), value > high),
    }
    stats = _group_with_fences(features).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return stats.select("feature", "q1", "median_value", "q3", *aggregations)
