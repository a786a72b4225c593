"""Row-level game features, defined as SQL expressions over the output of ``parse_catalog``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, stack

from launchodds.functions.conditions import first_matching_key
from launchodds.functions.literals import (
    parse_list_items,
    parse_tag_names,
    parse_tag_votes,
)
from launchodds.functions.numbers import parse_iso_date

LIST_FIELDS = (
    "developers",
    "publishers",
    "genres",
    "categories",
    "supported_languages",
    "full_audio_languages",
    "tags",
)
PLATFORMS = ("windows", "mac", "linux")

SNAPSHOT_YEAR = 2025
SALE_MONTHS = (6, 11, 12)
PRICE_CAP = 200
# Inclusive upper bounds of the models' price tiers 0 to 3; higher prices fall in tier 4.
PRICE_TIER_EDGES = (0, 14.99, 49.99, 84.99)

PRICE_TIER_SQL = " + ".join(f"int(price > {edge}D)" for edge in PRICE_TIER_EDGES)
PLATFORM_COUNT_SQL = " + ".join(f"int({platform} IS TRUE)" for platform in PLATFORMS)

# Date parts are null without a valid release date. Day of week starts at Monday = 0.
CALENDAR_FEATURES = {
    "release_year": "year(release_date)",
    "release_month": "month(release_date)",
    "release_day_of_week": "weekday(release_date)",
    "release_quarter": "quarter(release_date)",
    "released_in_sale_month": f"if(month(release_date) IN {SALE_MONTHS}, 1, 0)",
    "years_since_release": f"{SNAPSHOT_YEAR} - year(release_date)",
}

# A null price is treated as free. The cap stops a few outliers (joke prices) from distorting the scale.
PRICE_FEATURES = {
    "price": f"least(coalesce(price, 0), {PRICE_CAP})",
    "was_capped": f"coalesce(price, 0) > {PRICE_CAP}",
    "is_free": "int(coalesce(price, 0) = 0)",
    "price_tier": f"coalesce({PRICE_TIER_SQL}, 0)",
}

# Counts and presence indicators for the store listing. Counts include duplicate entries.
PRODUCT_FEATURES = {
    "platform_count": PLATFORM_COUNT_SQL,
    "language_count": "size(supported_languages)",
    "audio_language_count": "size(full_audio_languages)",
    "genre_count": "size(genres)",
    "has_genres": "int(size(genres) > 0)",
    "category_count": "size(categories)",
    "has_categories": "int(size(categories) > 0)",
    "tag_count": "size(tags)",
    "has_tags": "int(size(tags) > 0)",
    "achievements": "coalesce(achievements, 0)",
    "has_achievements": "if(achievements > 0, 1, 0)",
    "description_length": "coalesce(length(short_description), 0)",
    "has_website": "if(website != '', 1, 0)",
}

# Metrics known only after launch, used to validate the label. The prefix excludes them from model inputs.
POST_LAUNCH_PREFIX = "eda_"
POST_LAUNCH_FEATURES = {
    "eda_owners_midpoint": "estimated_owners",
    "eda_log_owners": "log1p(estimated_owners)",
    "eda_peak_ccu": "coalesce(peak_ccu, 0)",
    "eda_log_peak_ccu": "log1p(coalesce(peak_ccu, 0))",
    "eda_avg_playtime": "coalesce(average_playtime_forever, 0)",
    "eda_median_playtime": "coalesce(median_playtime_forever, 0)",
    "eda_metacritic_score": "coalesce(metacritic_score, 0)",
    "eda_has_metacritic": "if(metacritic_score > 0, 1, 0)",
    "eda_dlc_count": "coalesce(dlc_count, 0)",
}

ROW_FEATURES = (
    CALENDAR_FEATURES | PRICE_FEATURES | PRODUCT_FEATURES | POST_LAUNCH_FEATURES
)


def parse_list_field(field: str) -> Column:
    """Parse a catalog list column into an array of strings. For ``tags``, return the tag names."""
    return parse_tag_names(field) if field == "tags" else parse_list_items(field)


def _owners_midpoint(column: str) -> Column:
    """Parse a single number or the midpoint of a range such as ``20,000 - 50,000``; return 0 for other text."""
    cleaned = f"replace({column}, ',')"
    low, high = (
        f"double(substring_index({cleaned}, ' - ', {index}))" for index in (1, -1)
    )
    return expr(rf"if({cleaned} RLIKE r'\A\d+( - \d+)?\z', ({low} + {high}) / 2, 0D)")


def parse_catalog(games: DataFrame) -> DataFrame:
    """Parse lists and tags into arrays, the release date into a date, and estimated owners into a number.

    Each column is parsed once regardless of how many features use it. Unused columns are not parsed.
    """
    parsers = dict.fromkeys(LIST_FIELDS, parse_list_field) | {
        "release_date": parse_iso_date,
        "estimated_owners": _owners_midpoint,
    }
    return games.withColumns(
        {
            name: parser(name)
            for name, parser in parsers.items()
            if name in games.columns
        }
    )


def explode_list_fields(
    games: DataFrame, fields: tuple[str, ...] = LIST_FIELDS
) -> DataFrame:
    """Explode the fields into one row per entry, with its 1-based position and, for tags, its vote count."""
    null_votes = expr("CAST(NULL AS array<bigint>)")
    stack_rows = [
        (
            lit(field),
            parse_list_field(field),
            parse_tag_votes(field) if field == "tags" else null_votes,
        )
        for field in fields
    ]
    stack_expr = stack(
        lit(len(stack_rows)), *[column for row in stack_rows for column in row]
    )
    exploded_df = games.select(
        "appid", stack_expr.alias("field", "entries", "votes")
    ).selectExpr("*", "posexplode(entries)")
    return exploded_df.selectExpr(
        "appid",
        "field",
        "pos + 1 AS entry_no",
        "col AS entry",
        "get(votes, pos) AS votes",
    )


def price_band(price: Column) -> Column:
    """Return the price band shown by the dashboard and assistant. Unlike tiers, bands have whole-dollar bounds."""
    return first_matching_key(
        {
            "aaa": price >= 85,
            "premium": price >= 50,
            "mid": price >= 15,
            "budget": price > 0,
            "free": price == 0,
        }
    )
