"""Run all profiles on a catalogue and publish them as tables and a combined report."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count_if,
    desc,
    min_by,
    struct,
)

from launchodds.catalog.labels import compute_class_balance
from launchodds.features.listing import POST_LAUNCH_FEATURES
from launchodds.features.table import compute_game_features
from launchodds.features.vocabulary import Vocabulary, compute_coverage
from launchodds.functions.numbers import null_as_zero
from launchodds.profiling import dependence, distributions, outliers, rates
from launchodds.session import run_in_parallel
from launchodds.sources import scratch
from launchodds.sources.output import Output

_PROFILED_FEATURES = sorted(
    {
        *distributions.NUMERIC_FEATURES,
        *distributions.SEPARABILITY_FEATURES,
        *dependence.CORRELATION_FEATURES,
        *rates.BREAKDOWNS,
        *rates.EDGE_CASE_FEATURES,
        *POST_LAUNCH_FEATURES,
    }
)


def _top_name_by(df: DataFrame, name_col: str, metric: Column) -> Column:
    """Return the ``name_col`` value with the highest non-null metric, breaking ties by ascending name."""
    return (
        df.where(metric.isNotNull())
        .agg(min_by(name_col, struct(-metric, name_col)))
        .scalar()
    )


def _summarize_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    skewed_features = tables["skewness"].where("needs_log")
    findings = {
        "log_features": skewed_features.agg(
            array_join(array_sort(collect_list("feature")), ",")
        ).scalar(),
        "strongest_feature": _top_name_by(
            tables["separability"], "feature", col("cohens_d")
        ),
        "redundant_pairs": tables["correlations"].agg(count_if("is_high")).scalar(),
        "genre_coverage": tables["coverage"]
        .where("field = 'genres'")
        .select("coverage")
        .scalar(),
        "outlier_values": tables["outliers"]
        .agg(null_as_zero(F.sum("n_outliers")))
        .scalar(),
        "drift": tables["drift"].select("drift").scalar(),
        "leakiest_column": _top_name_by(
            tables["leakage"], "column_name", F.abs("correlation")
        ),
        "undated_games": tables["edge_cases"]
        .where("edge_case = 'no_release_date'")
        .select("games")
        .scalar(),
    }
    return tables["class_balance"].select("games", "positive_pct").withColumns(findings)


def publish_profiles(games: DataFrame, output: Output) -> DataFrame:
    """Write one CSV file per profile plus a combined report, and return a single row of key findings.

    Features are computed once and materialized as temporary Parquet, so each profile reads only the columns it needs.
    """
    spark = games.sparkSession
    vocabulary = Vocabulary.fit(games)
    encoded = scratch.materialize_parquet(
        compute_game_features(games, _PROFILED_FEATURES, **vocabulary.encode())
    )
    features = encoded.withColumn("flags", vocabulary.set_flags())
    profilers = {
        "class_balance": compute_class_balance,
        "skewness": distributions.skewness,
        "separability": distributions.separability,
        "outliers": outliers.outlier_profile,
        "coverage": partial(compute_coverage, vocabulary=vocabulary),
        "genre_rates": lambda df: rates.genre_rates(df).orderBy(
            desc("success_rate"), "flag"
        ),
        "yearly_trend": lambda df: rates.yearly_trend(df).orderBy("release_year"),
        "breakdowns": lambda df: rates.breakdowns(df).orderBy("dimension", "level"),
        "leakage": dependence.leakage,
        "edge_cases": rates.count_edge_cases,
        "correlations": dependence.feature_correlations,
        "histograms": lambda df: distributions.class_histograms(df).orderBy(
            "feature", "success", "bin"
        ),
    }

    def publish(
        name: str, profiler: Callable[[DataFrame], DataFrame]
    ) -> tuple[str, DataFrame]:
        return name, output.summary(name, profiler(features))

    tables = dict(
        run_in_parallel(
            spark,
            [partial(publish, *item) for item in profilers.items()],
            at_once=len(profilers),
        )
    )
    tables["drift"] = output.summary(
        "drift", rates.concept_drift(tables["yearly_trend"])
    )
    findings = output.summary("findings", _summarize_findings(tables))
    sections = {
        name.replace("_", " ").capitalize(): table for name, table in tables.items()
    }
    output.report(
        "Profile of the catalogue", {"Headline findings": findings, **sections}
    )
    return findings
