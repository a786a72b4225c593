"""Feature correlation, multicollinearity and target leakage from post-launch columns."""

from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from launchodds.features.listing import POST_LAUNCH_FEATURES
from launchodds.functions.conditions import first_matching_key, null_as_false
from launchodds.operators.moments import column_correlations
from launchodds.operators.reshape import fill_missing_groups
from launchodds.operators.small import collect_small, literal_table

# The features that are checked for redundancy.
MAIN_FEATURES = (
    "price",
    "is_free",
    "achievements",
    "platform_count",
    "language_count",
    "audio_language_count",
    "description_length",
    "has_website",
    "developer_historical_success",
    "publisher_historical_success",
    "developer_game_count",
    "genre_count",
    "category_count",
    "tag_count",
    "release_year",
)
CORRELATION_FEATURES = (*MAIN_FEATURES, "years_since_release")

REDUNDANCY_THRESHOLD = 0.7


def _correlations(features: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    return fill_missing_groups(
        column_correlations(features, pairs),
        pairs,
        "first string, second string",
        ["rows"],
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the games where both are non-null."""
    correlations = _correlations(features, list(combinations(CORRELATION_FEATURES, 2)))
    renamed = correlations.toDF("feature_a", "feature_b", "games", "correlation")
    return renamed.withColumn(
        "is_high", null_as_false(F.abs("correlation") > REDUNDANCY_THRESHOLD)
    )


def leakage(features: DataFrame) -> DataFrame:
    """Return each post-launch column's correlation with the label and its target leakage risk."""
    abs_correlation = F.abs("correlation")
    risk = first_matching_key(
        {"HIGH": abs_correlation > 0.3, "moderate": abs_correlation > 0.15}, "low"
    )
    correlations = _correlations(
        features, [(name, "success") for name in POST_LAUNCH_FEATURES]
    )
    return correlations.select(
        col("first").alias("column_name"), "correlation", risk.alias("risk")
    )


def variance_inflation(
    features: DataFrame, feature_cols: tuple[str, ...] = MAIN_FEATURES
) -> DataFrame:
    """Compute each feature's R-squared and variance inflation factor (VIF). Both are null for constant features.

    Regressing each feature on the others only requires the correlation matrix, which is computed in a single pass.
    """
    pairs = list(combinations_with_replacement(feature_cols, 2))
    corr_rows = collect_small(column_correlations(features, pairs), len(pairs))
    corr_by_pair = {
        frozenset((row.first, row.second)): row.correlation for row in corr_rows
    }
    non_constant_cols = [
        name for name in feature_cols if corr_by_pair.get(frozenset([name])) is not None
    ]
    corr_matrix = np.array(
        [
            [corr_by_pair[frozenset((a, b))] for b in non_constant_cols]
            for a in non_constant_cols
        ]
    )

    r_squared = {}
    for i, name in enumerate(non_constant_cols):
        predictor_mask = np.arange(len(non_constant_cols)) != i
        target_corr = corr_matrix[predictor_mask, i]
        coefficients = np.linalg.lstsq(
            corr_matrix[np.ix_(predictor_mask, predictor_mask)],
            target_corr,
            rcond=1e-12,
        )[0]
        r_squared[name] = float(np.clip(coefficients @ target_corr, 0, 1))

    rows = [(name, r_squared.get(name)) for name in feature_cols]
    r_squared_df = literal_table(
        features.sparkSession, rows, "feature string, r_squared double"
    )
    tolerance = 1 - col("r_squared")
    return r_squared_df.withColumn("vif", when(tolerance >= 1e-9, 1 / tolerance))
