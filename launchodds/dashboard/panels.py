"""Dashboard panels. Each is computed once per distinct filter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    percentile,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from launchodds.catalog.labels import BASE_RATE
from launchodds.dashboard.views import FILTER_KEYS, Dashboard
from launchodds.functions.numbers import null_as_zero, ratio_or_zero

_VIEW_TOTAL_KEY = ""


def compute_kpis(dashboard: Dashboard) -> DataFrame:
    """Return each view's game count, success rate, mean paid price and median tag count, or 0 where there is no data."""
    kpis = (
        dashboard.totals(col("tag_count"))
        .groupBy(*FILTER_KEYS)
        .agg(
            F.sum("games").alias("games"),
            F.sum("successes").alias("successes"),
            try_divide(F.sum("paid_prices"), F.sum("paid_games")).alias(
                "avg_paid_price"
            ),
            floor(percentile("item", 0.5, col("games")))
            .cast("int")
            .alias("median_tags"),
        )
    )
    rate = ratio_or_zero("successes", "games")
    return (
        dashboard.for_each_view(kpis, "left")
        .fillna(0)
        .withColumns({"success_rate": rate, "delta_vs_base": rate - BASE_RATE})
        .select(
            "view_id",
            "games",
            "successes",
            "success_rate",
            "delta_vs_base",
            "avg_paid_price",
            "median_tags",
        )
    )


def compute_genre_rates(
    dashboard: Dashboard, min_games: int = 100, top_n: int = 12
) -> DataFrame:
    """Return each view's top genres by success rate, among those with enough games, compared with its overall rate."""
    rate = col("success_rate")
    is_view_total = col("item") == _VIEW_TOTAL_KEY
    filter_window = Window.partitionBy(*FILTER_KEYS)
    top_genres = (
        dashboard.totals(explode(array_append("flags", _VIEW_TOTAL_KEY)))
        .withColumn("success_rate", col("successes") / col("games"))
        .withColumn(
            "above_average",
            rate >= F.max(when(is_view_total, rate)).over(filter_window),
        )
        .where(~is_view_total & (col("games") >= min_games))
        .withColumn(
            "place", row_number().over(filter_window.orderBy(rate.desc(), "item"))
        )
        .where(col("place") <= top_n)
        .select(
            *FILTER_KEYS,
            col("item").alias("flag"),
            "games",
            rate,
            "place",
            "above_average",
        )
    )
    return dashboard.for_each_view(top_genres)


def compute_year_trend(dashboard: Dashboard, min_games: int = 50) -> DataFrame:
    """Return each view's release count and success rate by year, if at least two years have enough games."""
    yearly_totals = (
        dashboard.totals(floor("release_year").cast("int"))
        .where(col("games") >= min_games)
        .withColumn("years", count("*").over(Window.partitionBy(*FILTER_KEYS)))
        .where("years >= 2")
    )
    return dashboard.for_each_view(
        yearly_totals.selectExpr(
            *FILTER_KEYS,
            "item AS release_year",
            "games",
            "successes / games AS success_rate",
        )
    )


def compute_price_histogram(
    dashboard: Dashboard,
    num_bins: int = 39,
    max_price: float = 100.0,
    count_threshold: int = 100,
) -> DataFrame:
    """Count each view's paid games up to ``max_price`` by equal-width price bin and outcome.

    Views with ``count_threshold`` or fewer such games are omitted.
    """
    price = col("price")
    bin_index = least(floor(num_bins * price / max_price), lit(num_bins - 1)).cast(
        "int"
    )
    outcomes = struct(
        col("successes").alias("successful"),
        expr("games - successes").alias("unsuccessful"),
    )
    counts_by_bin = map_from_entries(collect_list(struct("item", outcomes)))
    histograms = (
        dashboard.totals(bin_index, where=(price > 0) & (price <= max_price))
        .groupBy(*FILTER_KEYS)
        .agg(F.sum("games").alias("games"), counts_by_bin.alias("bins"))
        .where(col("games") > count_threshold)
    )
    all_bins = dashboard.for_each_view(histograms).withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    counts = try_element_at("bins", "bin")
    return all_bins.select(
        "view_id",
        "bin",
        (max_price * col("bin") / num_bins).alias("lower_edge"),
        *[
            null_as_zero(counts[outcome]).alias(outcome)
            for outcome in ("successful", "unsuccessful")
        ],
    )
