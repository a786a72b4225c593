"""The success label: a game succeeds if enough players reviewed it and most of them liked it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    try_divide,
)

from launchodds.functions.conditions import all_matching_keys, as_flag
from launchodds.functions.numbers import percent
from launchodds.operators.quantiles import medians, quantiles
from launchodds.operators.reshape import stack_columns, fill_missing_groups
from launchodds.operators.small import collect_small, literal_table
from launchodds.sources.tables import require_columns

REVIEW_COLUMNS = ("positive", "negative")

# The share of successful games on which the decision bands and the dashboard were calibrated.
BASE_RATE = 0.163


def review_total() -> Column:
    """Return the sum of the raw review counts. The store's own total often contradicts them and isn't used."""
    return expr("coalesce(positive, 0) + coalesce(negative, 0)")


def positive_ratio() -> Column:
    """Return the share of positive reviews, or null if there are no reviews or the positive count is null."""
    return try_divide("positive", review_total())


@dataclass(frozen=True)
class SuccessRule:
    """The minimum positive ratio and review count for a game to be labelled successful."""

    min_ratio: float | None
    min_total: float | None

    def admits(self) -> Column:
        """Return whether a game meets the rule. The result can be null if its positive ratio is null."""
        total = review_total()
        return (
            (total > 0)
            & (total >= self.min_total)
            & (positive_ratio() >= self.min_ratio)
        )


SIMPLE_RULE = SuccessRule(min_ratio=0.90, min_total=1)
BALANCED_RULE = SuccessRule(min_ratio=0.80, min_total=50)


def success(rule: SuccessRule = BALANCED_RULE) -> Column:
    """Return the success label: 1 or 0, never null."""
    return as_flag(rule.admits())


def label(games: DataFrame, rule: SuccessRule = BALANCED_RULE) -> DataFrame:
    """Add the review total, positive ratio, ``has_reviews_calc`` and ``success`` to the catalogue."""
    return require_columns(games, REVIEW_COLUMNS, "catalogue").withColumns(
        {
            "review_total_calc": review_total(),
            "positive_ratio_calc": positive_ratio(),
            "has_reviews_calc": review_total() > 0,
            "success": success(rule),
        }
    )


def with_success(games: DataFrame) -> DataFrame:
    """Add ``success`` using the default rule, unless the column already exists."""
    if "success" in games.columns:
        return games
    return require_columns(games, REVIEW_COLUMNS, "catalogue").withColumn(
        "success", success()
    )


def compute_success_rates(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the number of ``games``, the number of ``successes`` and the ``success_rate`` for each group."""
    return df.groupBy(*keys).agg(
        count("*").alias("games"),
        count_if(col("success") == 1).alias("successes"),
        avg("success").alias("success_rate"),
    )


def compute_class_balance(games: DataFrame) -> DataFrame:
    """Return a single row with the class counts and balanced class weights."""
    total = count("*")
    successful = count_if(col("success") == 1)
    unsuccessful = total - successful
    return with_success(games).agg(
        total.alias("games"),
        successful.alias("successful"),
        unsuccessful.alias("unsuccessful"),
        percent(successful, total).alias("positive_pct"),
        try_divide(unsuccessful, successful).alias("imbalance_ratio"),
        try_divide(total, 2 * successful).alias("weight_successful"),
        try_divide(total, 2 * unsuccessful).alias("weight_unsuccessful"),
    )


def check_review_consistency(games: DataFrame) -> DataFrame:
    """Return a single row counting mismatches between the store's reported review total and the raw counts."""
    reported_total = col("num_reviews_total")
    total = review_total()
    return require_columns(
        games, [*REVIEW_COLUMNS, "num_reviews_total"], "catalogue"
    ).agg(
        count("*").alias("games"),
        count_if(~reported_total.eqNullSafe(total)).alias("inconsistent_total"),
        count_if((reported_total > 0) & (total == 0)).alias("inconsistent_zero"),
    )


def fit_quantile_rule(games: DataFrame, quantile: float = 0.75) -> SuccessRule:
    """Fit a rule whose thresholds are the given quantile of the reviewed games' positive ratios and review totals."""
    measures = {"ratio": positive_ratio(), "total": review_total().cast("double")}
    values = games.where(review_total() > 0).select(
        stack_columns(measures, "measure", "value")
    )
    thresholds = dict(
        collect_small(quantiles(values, ["measure"], {"threshold": quantile}))
    )
    return SuccessRule(thresholds.get("ratio"), thresholds.get("total"))


def compare_rules(games: DataFrame, rules: dict[str, SuccessRule]) -> DataFrame:
    """Return the number of matching games and their review statistics for each named rule."""
    matches = games.select(
        explode(
            all_matching_keys({name: rule.admits() for name, rule in rules.items()})
        ).alias("option"),
        review_total().alias("total"),
        positive_ratio().alias("ratio"),
    )
    counts = matches.groupBy("option").agg(
        count("*").alias("successful_games"), F.min("total").alias("min_reviews")
    )
    rule_medians = medians(
        matches,
        ["option"],
        {"median_reviews": col("total"), "median_positive_ratio": col("ratio")},
    )
    thresholds = literal_table(
        games.sparkSession,
        [(name, rule.min_ratio, rule.min_total) for name, rule in rules.items()],
        "option string, min_ratio double, min_total double",
    )
    rule_stats = thresholds.join(counts.join(rule_medians, "option"), "option", "left")
    return fill_missing_groups(
        rule_stats, zip(rules), "option string", ["successful_games"]
    ).select(
        *thresholds.columns,
        "successful_games",
        percent(col("successful_games"), games.agg(count("*")).scalar()).alias(
            "pct_of_dataset"
        ),
        "min_reviews",
        floor("median_reviews").alias("median_reviews"),
        "median_positive_ratio",
    )


def compare_success_definitions(games: DataFrame) -> DataFrame:
    """Compare the three candidate rules, of which the balanced one was chosen as the default."""
    require_columns(games, REVIEW_COLUMNS, "catalogue")
    rules = {
        "option_1_simple": SIMPLE_RULE,
        "option_2_balanced": BALANCED_RULE,
        "option_3_relative": fit_quantile_rule(games),
    }
    return compare_rules(games, rules)
