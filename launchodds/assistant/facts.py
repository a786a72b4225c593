"""Question-independent reference data: success rates by topic and a fact sheet for each title."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    col,
    concat,
    floor,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from launchodds.catalog.labels import compute_success_rates
from launchodds.features.listing import PLATFORMS, price_band
from launchodds.features.vocabulary import filter_flags_by_field, genre_label
from launchodds.functions.conditions import (
    all_matching_keys,
    bin_by_upper_edge,
    first_matching_key,
)
from launchodds.functions.text import format_price
from launchodds.operators.reshape import get_latest_rows

TOPIC_FEATURES = (
    "price",
    "developer_historical_success",
    "platform_count",
    "release_year",
    "language_count",
    "tag_count",
)
FACT_SHEET_FEATURES = (
    "name",
    "release_year",
    "price",
    "developer_historical_success",
    "publisher_historical_success",
    "tag_count",
    "achievements",
    "language_count",
    *PLATFORMS,
)

MIN_GENRE_GAMES = 500
MIN_YEAR_GAMES = 200
RECENT_YEARS = 10


def _topic_item_struct(topic: str, item: Column) -> Column:
    return struct(lit(topic).alias("topic"), item.cast("string").alias("item"))


def compute_topic_rates(features: DataFrame) -> DataFrame:
    """Compute the success rate for each (topic, item) pair in a single pass over the games."""
    price = col("price")
    developer_rate = col("developer_historical_success")
    platform_count = col("platform_count")
    language_count = col("language_count")
    items = array(
        _topic_item_struct("price", price_band(price)),
        _topic_item_struct("price", when(price > 0, "paid")),
        _topic_item_struct(
            "developer",
            first_matching_key(
                {
                    "strong": developer_rate >= 0.5,
                    "some": developer_rate > 0,
                    "none": developer_rate == 0,
                }
            ),
        ),
        _topic_item_struct("platform", when(platform_count > 0, platform_count)),
        _topic_item_struct("year", floor("release_year")),
        _topic_item_struct(
            "language",
            when(
                language_count > 0,
                bin_by_upper_edge(
                    language_count, {"1": 1, "2-5": 5, "6-10": 10}, "11+"
                ),
            ),
        ),
        _topic_item_struct(
            "tags", bin_by_upper_edge(col("tag_count"), {"0": 0, "1-10": 10}, "11+")
        ),
    )
    genres = transform(
        filter_flags_by_field("flags", "genres"),
        lambda flag: _topic_item_struct("genre", flag),
    )
    exploded_items = features.select("success", inline(concat(items, genres))).where(
        "item IS NOT NULL"
    )

    topic = col("topic")
    min_games = first_matching_key(
        {MIN_GENRE_GAMES: topic == "genre", MIN_YEAR_GAMES: topic == "year"}, 1
    )
    recency_rank = row_number().over(
        Window.partitionBy(topic).orderBy(col("item").try_cast("int").desc())
    )
    rates = (
        compute_success_rates(exploded_items, "topic", "item")
        .where(col("games") >= min_games)
        .withColumn("recency", recency_rank)
    )
    return rates.where((topic != "year") | (col("recency") <= RECENT_YEARS)).drop(
        "recency"
    )


def format_game_facts(features: DataFrame) -> DataFrame:
    """Select each game's fact sheet columns and format them for display."""
    platforms = all_matching_keys(
        {platform.capitalize(): col(platform) for platform in PLATFORMS}
    )
    genres = transform(
        filter_flags_by_field("flags", "genres"), lambda flag: genre_label(flag)
    )
    return features.select(
        "name",
        "appid",
        "success",
        "release_year",
        "price",
        format_price(col("price")).alias("price_text"),
        "developer_historical_success",
        "publisher_historical_success",
        "tag_count",
        "achievements",
        "language_count",
        array_join(platforms, ", ").alias("platforms"),
        array_join(genres, ", ").alias("genres"),
    )


def fact_sheets(features: DataFrame) -> DataFrame:
    """Return fact sheets deduplicated by game name, keeping the lowest appid."""
    return get_latest_rows(
        format_game_facts(features).where("name IS NOT NULL"),
        "name",
        [bitwise_not("appid")],
    )
