"""Validate scoring form requests for planned games, assemble their features, then score and explain them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from launchodds.catalog.labels import BASE_RATE
from launchodds.features.listing import PLATFORMS, PLATFORM_COUNT_SQL, PRICE_TIER_SQL
from launchodds.functions.conditions import first_matching_key
from launchodds.functions.constants import double_array, name_at, string_array
from launchodds.functions.numbers import quantize_for_ranking
from launchodds.scoring.model import Model

# Inclusive (min, max) bounds for the form's numeric fields, followed by its allowed genres.
LIMITS = {
    "price": (0, 100),
    "release_year": (2010, 2026),
    "required_age": (0, 21),
    "achievements": (0, 500),
    "dlc_count": (0, 20),
    "description_length": (0, 5000),
    "supported_language_count": (1, 30),
    "full_audio_language_count": (0, 20),
    "genre_count": (1, 10),
    "category_count": (1, 15),
    "tag_count": (0, 50),
    "developer_game_count": (0, 100),
    "developer_historical_success": (0, 1),
    "publisher_historical_success": (0, 1),
}
GENRE_CHOICES = [
    "action",
    "adventure",
    "casual",
    "indie",
    "rpg",
    "simulation",
    "strategy",
    "sports",
    "racing",
]
FORM_FIELDS = (*LIMITS, *PLATFORMS, "selected_genres")

# SQL expressions for the features derived from the form; null when the source field was omitted.
PROVIDED_FEATURES = {
    **{field: field for field in (*LIMITS, *PLATFORMS)},
    **{
        f"genre_{genre}": f"array_position(selected_genres, '{genre}') > 0"
        for genre in GENRE_CHOICES
    },
    "language_count": "supported_language_count",
    "audio_language_count": "full_audio_language_count",
    "is_free": "price = 0",
    "price_tier": PRICE_TIER_SQL,
    "has_achievements": "achievements > 0",
    "has_tags": "tag_count > 0",
    "platform_count": PLATFORM_COUNT_SQL,
}


def validation_errors() -> Column:
    """Return an array of ``(field, problem)`` structs, one for each invalid field in a request."""
    errors = {
        field: first_matching_key(
            {"too_low": col(field) < min_value, "too_high": col(field) > max_value}
        )
        for field, (min_value, max_value) in LIMITS.items()
    }
    unknown_genres = array_except("selected_genres", string_array(GENRE_CHOICES))
    errors["selected_genres"] = when(size(unknown_genres) > 0, "unknown_choice")
    checks = [
        struct(lit(field).alias("field"), error.alias("problem"))
        for field, error in errors.items()
    ]
    return F.filter(array(*checks), lambda check: check["problem"].isNotNull())


def assemble_features(requests: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Add ``stated`` (provided values or null) and ``features`` (nulls imputed) as arrays in ``defaults`` order."""
    provided_sql = ", ".join(
        f"double({PROVIDED_FEATURES.get(name, 'NULL')})" for name in defaults
    )
    features = zip_with(
        "stated",
        double_array(defaults.values()),
        lambda value, default: coalesce(value, default),
    )
    return requests.withColumn("stated", expr(f"array({provided_sql})")).withColumn(
        "features", features
    )


def input_values(requests: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Return one row per request and model feature, flagging defaulted values."""
    exploded_df = assemble_features(requests, defaults).select(
        "request_id", "stated", posexplode_outer("features")
    )
    return exploded_df.select(
        "request_id",
        name_at(list(defaults), "pos").alias("feature"),
        col("col").alias("feature_value"),
        get("stated", "pos").isNull().alias("defaulted"),
    )


def score(requests: DataFrame, model: Model) -> DataFrame:
    """Add each request's success probability and columns comparing it with the base rate."""
    probability = col("probability")
    distance = F.abs(probability - BASE_RATE)
    return model.score(assemble_features(requests, model.defaults)).select(
        *requests.columns,
        probability,
        (probability >= BASE_RATE).alias("above_base"),
        "band",
        first_matching_key(
            {"High": distance > 0.25, "Medium": distance > 0.10}, "Low"
        ).alias("confidence"),
        (probability / BASE_RATE).alias("lift"),
    )


def top_attributions(requests: DataFrame, model: Model, top_n: int = 12) -> DataFrame:
    """Return each request's top features by absolute attribution, ranked with a per-row array sort."""
    ranked = array_sort(
        transform(
            "attributions",
            lambda value, i: struct(
                (-quantize_for_ranking(F.abs(value))).alias("rank"),
                i.alias("i"),
                value.alias("value"),
            ),
        )
    )
    explained_df = model.explain(
        assemble_features(requests, model.defaults).select("request_id", "features")
    )
    return explained_df.select(
        "request_id", "features", posexplode(F.slice(ranked, 1, top_n))
    ).select(
        "request_id",
        (col("pos") + 1).alias("place"),
        name_at(model.features, col("col.i")).alias("feature"),
        get("features", col("col.i")).alias("feature_value"),
        col("col.value").alias("attribution"),
    )
