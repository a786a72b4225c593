"""Success rates by genre, year and other dimensions, plus edge case counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    posexplode,
    size,
    struct,
    when,
)

from launchodds.catalog.labels import compute_success_rates
from launchodds.features.vocabulary import filter_flags_by_field, genre_label
from launchodds.operators.reshape import stack_columns

BREAKDOWNS = ("price_tier", "platform_count", "is_free")

EDGE_CASE_FEATURES = (
    "genre_count",
    "category_count",
    "tag_count",
    "platform_count",
    "was_capped",
    "achievements",
    "description_length",
    "release_year",
)


def genre_rates(features: DataFrame, min_games: int = 30) -> DataFrame:
    """Compute success rates for encoded genres with at least ``min_games`` games. A game counts in all its genres."""
    genres = features.select(
        "success", explode(filter_flags_by_field("flags", "genres")).alias("flag")
    )
    rates = compute_success_rates(genres, "flag").where(col("games") >= min_games)
    return rates.select(
        "flag",
        genre_label(col("flag")).alias("label"),
        *rates.columns[1:],
        (col("success_rate") >= features.agg(avg("success")).scalar()).alias(
            "above_average"
        ),
    )


def yearly_trend(features: DataFrame, min_games: int = 20) -> DataFrame:
    """Compute the release count and success rate for each non-null year with at least ``min_games`` games."""
    yearly_rates = compute_success_rates(features, "release_year")
    return yearly_rates.where(
        col("release_year").isNotNull() & (col("games") >= min_games)
    )


def concept_drift(trend: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute the drift in mean yearly success rate from the early years (including the middle one) to the rest."""
    # collect_list is safe here: four-digit years bound the array size.
    timeline = trend.agg(
        array_sort(collect_list(struct("release_year", "success_rate"))).alias("years")
    )
    indexed_years = timeline.select(
        size("years").alias("n_years"), posexplode("years").alias("position", "year")
    )
    is_early = col("position") <= floor(col("n_years") / 2)
    rate = col("year.success_rate")
    period_rates = (
        indexed_years.where(col("n_years") >= min_years)
        .groupBy("n_years")
        .agg(
            F.max(when(is_early, col("year.release_year"))).alias("split_year"),
            avg(when(is_early, rate)).alias("early_rate"),
            avg(when(~is_early, rate)).alias("late_rate"),
        )
    )
    return period_rates.withColumn("drift", col("late_rate") - col("early_rate"))


def breakdowns(features: DataFrame) -> DataFrame:
    """Compute success rates separately by price tier, platform count and free vs. paid."""
    return compute_success_rates(
        features.unpivot("success", list(BREAKDOWNS), "dimension", "level"),
        "dimension",
        "level",
    )


def count_edge_cases(features: DataFrame) -> DataFrame:
    """Count the games with each kind of empty, missing or extreme value."""
    conditions = {
        "no_genres": col("genre_count") == 0,
        "no_categories": col("category_count") == 0,
        "no_tags": col("tag_count") == 0,
        "no_platform": col("platform_count") == 0,
        "price_over_200": col("was_capped"),
        "no_achievements": col("achievements") == 0,
        "no_description": col("description_length") == 0,
        "no_release_date": col("release_year").isNull(),
    }
    counts = features.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return counts.select(
        stack_columns({name: col(name) for name in conditions}, "edge_case", "games")
    )
