"""Univariate feature distributions: skewness, histograms, quantiles and class separability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from launchodds.features.table import unpivot_features
from launchodds.functions.conditions import first_matching_key, null_as_false
from launchodds.functions.numbers import null_as_zero
from launchodds.operators.moments import sample_skewness
from launchodds.operators.quantiles import value_counts
from launchodds.operators.reshape import fill_missing_groups
from launchodds.operators.small import materialize_small

# The features that each profile covers.
LONG_TAILED_FEATURES = (
    "price",
    "achievements",
    "language_count",
    "description_length",
    "developer_game_count",
)
NUMERIC_FEATURES = (
    *LONG_TAILED_FEATURES,
    "audio_language_count",
    "genre_count",
    "platform_count",
)
SEPARABILITY_FEATURES = (
    "price",
    "achievements",
    "language_count",
    "platform_count",
    "description_length",
    "developer_historical_success",
    "developer_game_count",
    "genre_count",
    "tag_count",
    "has_website",
)

HEAVY_SKEW = 2.0
NOTABLE_SKEW = 1.5
PERCENTILES = (25, 50, 75, 95, 99)


def skewness(features: DataFrame) -> DataFrame:
    """Compute the skewness of each numeric feature, plus the skewness after log1p for skewed long-tailed features."""
    value, skew = col("value"), col("skewness")
    stats = (
        unpivot_features(features, NUMERIC_FEATURES)
        .groupBy("feature")
        .agg(
            sample_skewness(value).alias("skewness"),
            when(F.min(value) >= 0, sample_skewness(log1p(value))).alias("after_log"),
        )
    )
    is_log_candidate = col("feature").isin(*LONG_TAILED_FEATURES) & (
        skew > NOTABLE_SKEW
    )
    return fill_missing_groups(
        stats, zip(NUMERIC_FEATURES), "feature string", []
    ).select(
        "feature",
        skew,
        null_as_false(F.abs(skew) > HEAVY_SKEW).alias("needs_log"),
        when(is_log_candidate, col("after_log")).alias("log_skewness"),
    )


def class_histograms(features: DataFrame, bins: int = 30) -> DataFrame:
    """Build equal-width histograms of the numeric features over each class's own range, including empty bins."""
    keys = ["feature", "success"]
    counts = value_counts(
        unpivot_features(features, NUMERIC_FEATURES, ["success"]), keys
    )
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = materialize_small(
        counts.groupBy(*keys).agg(
            (F.min("value") - padding).alias("lo"),
            (F.max("value") + padding).alias("hi"),
            F.sum("n").alias("size"),
        )
    )
    low, span = col("lo"), col("hi") - col("lo")
    bin_index = least(floor(bins * (col("value") - low) / span), lit(bins - 1)).cast(
        "int"
    )
    bin_counts = (
        counts.join(broadcast(ranges), keys)
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    bin_width = span / bins
    game_count = null_as_zero("n")
    lower_edge = low + col("bin") * bin_width
    return all_bins.join(bin_counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        lower_edge.alias("lower_edge"),
        (lower_edge + bin_width).alias("upper_edge"),
        game_count.alias("games"),
        (game_count / (col("size") * bin_width)).alias("density"),
    )


def separability(features: DataFrame) -> DataFrame:
    """Compute each feature's class means and Cohen's d (their absolute difference in pooled standard deviations)."""
    failure_value, success_value = (
        when(col("success") == label, col("value")) for label in (0, 1)
    )
    pooled_variance = try_divide(
        var_samp(failure_value) * count(failure_value)
        + var_samp(success_value) * count(success_value),
        count("value"),
    )
    effect_size = F.abs(avg(success_value) - avg(failure_value)) / greatest(
        sqrt(pooled_variance), lit(0.001)
    )
    stats = (
        unpivot_features(features, SEPARABILITY_FEATURES, ["success"])
        .groupBy("feature")
        .agg(
            avg(failure_value).alias("mean_unsuccessful"),
            avg(success_value).alias("mean_successful"),
            when(pooled_variance.isNotNull(), effect_size).alias("cohens_d"),
        )
    )
    strength = first_matching_key(
        {"Strong": col("cohens_d") > 0.3, "Moderate": col("cohens_d") > 0.15}, "Weak"
    )
    return fill_missing_groups(
        stats, zip(SEPARABILITY_FEATURES), "feature string", []
    ).withColumn("strength", strength)


def approx_quantiles(
    features: DataFrame, columns: list[str], accuracy: int = 5000
) -> DataFrame:
    """Estimate quantiles of ``columns`` with mergeable sketches. Relative rank error is at most 1 / ``accuracy``."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    estimates = (
        unpivot_features(features, columns)
        .groupBy("feature")
        .agg(
            count("value").alias("n"),
            percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
    )
    all_estimates = fill_missing_groups(
        estimates, zip(columns), "feature string", ["n"]
    )
    exploded = all_estimates.select(
        "*", posexplode(lit(list(PERCENTILES))).alias("position", "percent")
    )
    return exploded.select(
        "feature", "percent", "n", get("estimates", "position").alias("estimate")
    )
