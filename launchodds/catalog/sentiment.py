"""Detect shifts in a game's review sentiment, such as review bombing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, try_divide

from launchodds.catalog.labels import success
from launchodds.operators.running import with_previous
from launchodds.sources.scratch import materialize

MIN_SHIFT = 0.2
# Minimum sample size for both the prior and the new reviews; smaller samples give unreliable ratios.
MIN_REVIEWS = 50


def detect_sentiment_shifts(
    updates: DataFrame, min_shift: float = MIN_SHIFT
) -> DataFrame:
    """Return consecutive crawl pairs where the new and prior reviews' positive ratios differ by at least ``min_shift``."""
    valid_updates = updates.where("listed").dropna(subset=["positive", "negative"])
    crawls = valid_updates.select(
        "appid",
        "crawled_at",
        "update_id",
        "positive",
        "negative",
        success().alias("success"),
    )
    order_by = [col("crawled_at"), col("update_id")]
    lag_columns = ["update_id", "positive", "negative", "success"]
    pairs = with_previous(
        materialize(crawls.distinct()), ["appid"], order_by, lag_columns
    )

    new_positive, new_negative = (
        col(name) - col(f"previous.{name}") for name in ("positive", "negative")
    )
    prior_total = col("previous.positive") + col("previous.negative")
    prior_ratio = try_divide("previous.positive", prior_total)
    recent_ratio = try_divide(new_positive, new_positive + new_negative)
    eligible_pairs = pairs.where(
        (least(new_positive, new_negative) >= 0)
        & (prior_total >= MIN_REVIEWS)
        & (new_positive + new_negative >= MIN_REVIEWS)
    )
    return eligible_pairs.where(
        F.round(F.abs(recent_ratio - prior_ratio), 9) >= min_shift
    ).select(
        "update_id",
        col("previous.update_id").alias("previous_update_id"),
        "appid",
        col("crawled_at").cast("date").alias("day"),
        (new_positive + new_negative).alias("new_reviews"),
        prior_ratio.alias("prior_ratio"),
        recent_ratio.alias("recent_ratio"),
        (recent_ratio - prior_ratio).alias("shift"),
        (col("success") - col("previous.success")).alias("label_change"),
    )
