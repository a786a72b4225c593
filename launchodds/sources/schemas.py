"""Schema definitions for the input tables."""

from collections.abc import Mapping

GAMES = {
    "appid": "bigint",
    "name": "string",
    "release_date": "string",
    "required_age": "bigint",
    "price": "double",
    "dlc_count": "bigint",
    "detailed_description": "string",
    "about_the_game": "string",
    "short_description": "string",
    "reviews": "string",
    "header_image": "string",
    "website": "string",
    "support_url": "string",
    "support_email": "string",
    "windows": "boolean",
    "mac": "boolean",
    "linux": "boolean",
    "metacritic_score": "bigint",
    "metacritic_url": "string",
    "achievements": "bigint",
    "recommendations": "bigint",
    "notes": "string",
    "supported_languages": "string",
    "full_audio_languages": "string",
    "packages": "string",
    "developers": "string",
    "publishers": "string",
    "categories": "string",
    "genres": "string",
    "screenshots": "string",
    "movies": "string",
    "user_score": "bigint",
    "score_rank": "double",
    "positive": "bigint",
    "negative": "bigint",
    "estimated_owners": "string",
    "average_playtime_forever": "bigint",
    "average_playtime_2weeks": "bigint",
    "median_playtime_forever": "bigint",
    "median_playtime_2weeks": "bigint",
    "discount": "bigint",
    "peak_ccu": "bigint",
    "tags": "string",
    "pct_pos_total": "bigint",
    "num_reviews_total": "bigint",
    "pct_pos_recent": "bigint",
    "num_reviews_recent": "bigint",
}

GAME_UPDATES = {
    "update_id": "bigint",
    "appid": "bigint",
    "crawled_at": "timestamp_ntz",
    "listed": "boolean",
    "name": "string",
    "release_date": "string",
    "price": "double",
    "developers": "string",
    "publishers": "string",
    "genres": "string",
    "positive": "bigint",
    "negative": "bigint",
}

QUESTIONS = {
    "question_id": "bigint",
    "session_id": "bigint",
    "asked_at": "timestamp_ntz",
    "question": "string",
}

DASHBOARD_VIEWS = {
    "view_id": "bigint",
    "opened_at": "timestamp_ntz",
    "year_from": "int",
    "year_to": "int",
    "price_filter": "string",
    "selected_genres": "array<string>",
    "success_filter": "string",
}

SCORE_REQUESTS = {
    "request_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "preset": "string",
    "price": "double",
    "release_year": "int",
    "required_age": "int",
    "achievements": "int",
    "dlc_count": "int",
    "description_length": "int",
    "windows": "boolean",
    "mac": "boolean",
    "linux": "boolean",
    "supported_language_count": "int",
    "full_audio_language_count": "int",
    "genre_count": "int",
    "category_count": "int",
    "tag_count": "int",
    "developer_game_count": "int",
    "developer_historical_success": "double",
    "publisher_historical_success": "double",
    "selected_genres": "array<string>",
}

HOLDOUT_SCORES = {
    "appid": "bigint",
    "fold": "int",
    "score_a": "double",
    "score_b": "double",
    "score_c": "double",
}

MODEL_INPUTS = {"feature": "string", "feature_order": "int", "default_value": "double"}

MODEL_TREES = {
    "node_id": "bigint",
    "tree_id": "bigint",
    "feature": "string",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "leaf_value": "double",
    "cover": "double",
}

TABLES = {
    "games": GAMES,
    "game_updates": GAME_UPDATES,
    "catalog_files": {"file_name": "string", "body": "string"},
    "questions": QUESTIONS,
    "dashboard_views": DASHBOARD_VIEWS,
    "score_requests": SCORE_REQUESTS,
    "holdout_scores": HOLDOUT_SCORES,
    "metric_files": {"run_id": "bigint", "file_name": "string", "body": "string"},
    "model_inputs": MODEL_INPUTS,
    "model_trees": MODEL_TREES,
    "column_roles": {
        "column_name": "string",
        "classification": "string",
        "reason": "string",
    },
}


def ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
