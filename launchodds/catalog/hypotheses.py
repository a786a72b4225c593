"""Success rates by review volume and price band, as an initial test of the pricing hypotheses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from launchodds.catalog.labels import BALANCED_RULE, label, compute_success_rates
from launchodds.functions.conditions import bin_by_upper_edge
from launchodds.operators.quantiles import medians
from launchodds.operators.reshape import stack_columns, fill_missing_groups

# Bin labels mapped to their inclusive upper bounds.
REVIEW_BINS = {
    "0": 0,
    "1-4": 4,
    "5-9": 9,
    "10-24": 24,
    "25-49": 49,
    "50-99": 99,
    "100-499": 499,
    "500-999": 999,
    "1000+": float("inf"),
}
PRICE_BINS = {
    "Free": 0,
    "Budget (<$15)": 14.99,
    "Mid ($15-$50)": 49.99,
    "Premium ($50-$85)": 84.99,
    "AAA ($85+)": 9999,
}

SUMMARIES = {"reviews": REVIEW_BINS, "price": PRICE_BINS, "price_reviewed": PRICE_BINS}


def summarize_bins(games: DataFrame) -> DataFrame:
    """Compute the game count, success rate and exact medians for each bin in ``SUMMARIES``, including empty bins."""
    review_count = col("review_total_calc")
    price = col("price")
    price_bin = when(price >= 0, bin_by_upper_edge(price, PRICE_BINS))
    bins = {
        "reviews": when(
            review_count >= 0, bin_by_upper_edge(review_count, REVIEW_BINS)
        ),
        "price": price_bin,
        "price_reviewed": when(review_count >= BALANCED_RULE.min_total, price_bin),
    }
    binned = (
        label(games)
        .select("*", stack_columns(bins, "summary", "bin"))
        .where("bin IS NOT NULL")
    )
    group_keys = ["summary", "bin"]
    measures = {
        "median_reviews": review_count,
        "median_positive_ratio": col("positive_ratio_calc"),
        "median_price": price,
    }
    bin_stats = (
        compute_success_rates(binned, *group_keys)
        .drop("successes")
        .join(medians(binned, group_keys, measures), group_keys)
    )
    all_bins = [
        (summary, bin_label)
        for summary, edges in SUMMARIES.items()
        for bin_label in edges
    ]
    return fill_missing_groups(
        bin_stats, all_bins, "summary string, bin string", ["games"]
    )
