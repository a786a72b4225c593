"""Profiling jobs. Each reads its input tables from ``data_dir``; jobs that write output also take ``output_dir``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from launchodds.catalog.labels import positive_ratio, review_total
from launchodds.features.listing import POST_LAUNCH_FEATURES
from launchodds.features.table import engineer_features, compute_game_features
from launchodds.features.vocabulary import GENRES_ONLY
from launchodds.profiling import dependence, distributions, outliers, rates
from launchodds.profiling.report import publish_profiles
from launchodds.profiling.segments import segment_market
from launchodds.sources.output import Output
from launchodds.sources.tables import read_games


def _load_features(
    spark: SparkSession, data_dir: str, feature_names: Iterable[str]
) -> DataFrame:
    return compute_game_features(read_games(spark, data_dir), feature_names)


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all profiles, publish them as tables and a report, and return the key findings."""
    return publish_profiles(read_games(spark, data_dir), Output(spark, output_dir))


def feature_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify skewed features and measure the effect of a log transform."""
    return distributions.skewness(
        _load_features(spark, data_dir, distributions.NUMERIC_FEATURES)
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the numeric features, separately for successful and unsuccessful games."""
    return distributions.class_histograms(
        _load_features(spark, data_dir, distributions.NUMERIC_FEATURES)
    )


def class_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each main feature separates successful from unsuccessful games."""
    return distributions.separability(
        _load_features(spark, data_dir, distributions.SEPARABILITY_FEATURES)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for label thresholds, outlier fences and caps when exact quantiles are too expensive."""
    has_reviews = review_total() > 0
    review_columns = {
        "review_total_calc": when(has_reviews, review_total()),
        "positive_ratio_calc": when(has_reviews, positive_ratio()),
    }
    features = compute_game_features(
        read_games(spark, data_dir),
        distributions.LONG_TAILED_FEATURES,
        **review_columns
    )
    return distributions.approx_quantiles(
        features, [*distributions.LONG_TAILED_FEATURES, *review_columns]
    )


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each long-tailed feature's outliers, compare outlier rates by class, and recommend a treatment."""
    return outliers.outlier_profile(
        _load_features(spark, data_dir, distributions.LONG_TAILED_FEATURES)
    )


def box_plot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts for box plots of the long-tailed features."""
    return outliers.box_plots(
        _load_features(spark, data_dir, distributions.LONG_TAILED_FEATURES)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the main features and flag highly correlated pairs."""
    return dependence.feature_correlations(
        _load_features(spark, data_dir, dependence.CORRELATION_FEATURES)
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main feature's variance inflation factor (VIF) to detect multicollinearity."""
    return dependence.variance_inflation(
        engineer_features(
            read_games(spark, data_dir), dependence.MAIN_FEATURES, {}
        ).rows
    )


def leakage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage as the correlation between each post-launch column and the label."""
    return dependence.leakage(_load_features(spark, data_dir, POST_LAUNCH_FEATURES))


def genre_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the success rates of the encoded genres."""
    return rates.genre_rates(
        engineer_features(read_games(spark, data_dir), [], GENRES_ONLY).rows
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the release count and success rate for each year."""
    return rates.yearly_trend(_load_features(spark, data_dir, ["release_year"]))


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in success rate between early and late release years."""
    return rates.concept_drift(yearly_trend(spark, data_dir))


def success_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates separately by price tier, platform count and free vs. paid."""
    return rates.breakdowns(_load_features(spark, data_dir, rates.BREAKDOWNS))


def edge_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games with empty, missing or extreme values that could degrade a model."""
    return rates.count_edge_cases(
        _load_features(spark, data_dir, rates.EDGE_CASE_FEATURES)
    )


def market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster the catalogue into market segments and write each segment's size, centroid and success rate."""
    assignments, summary = segment_market(read_games(spark, data_dir), segments)
    Output(spark, output_dir).summary("segments", summary)
    return assignments
