"""Keyword-based intent detection. Keywords match as substrings of the lowercased question, even inside words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    when,
)

from launchodds.assistant.lookup import find_games
from launchodds.functions.conditions import all_matching_keys, first_matching_key
from launchodds.functions.text import contains_any
from launchodds.operators.substrings import SubstringIndex

# Keywords that indicate a request for a list of games.
LIST_KEYWORDS = (
    "top",
    "best",
    "most successful",
    "highest",
    "leading",
    "suggest",
    "recommend",
    "any games",
    "show me",
    "list",
    "find me",
    "give me",
)

# Keywords for each genre flag.
GENRE_KEYWORDS = {
    "genre_action": ("action",),
    "genre_adventure": ("adventure",),
    "genre_casual": ("casual",),
    "genre_indie": ("indie",),
    "genre_rpg": ("rpg",),
    "genre_simulation": ("simulation",),
    "genre_strategy": ("strategy",),
    "genre_sports": ("sports",),
    "genre_racing": ("racing",),
    "genre_horror": ("horror",),
    "genre_free_to_play": ("free to play", "free_to_play", "freetoplay"),
    "genre_early_access": ("early access",),
    "genre_massively_multiplayer": ("massively multiplayer", "mmo"),
}

# Keywords that restrict a list to free or paid games.
FREE_KEYWORDS = (" free ", "free game", "f2p", "free-to-play")
PAID_KEYWORDS = ("paid", "premium games")

# Keywords that trigger each topic.
TOPIC_KEYWORDS = {
    "genre": ("genre",),
    "price": (
        "price",
        "cost",
        "free",
        "paid",
        "expensive",
        "cheap",
        "budget",
        "premium",
    ),
    "developer": ("developer", "publisher", "studio", "track record", "experience"),
    "platform": ("platform", "windows", "mac", "linux"),
    "year": ("year", "release", "trend", "temporal", "time", "when"),
    "overall": ("success rate", "percent", "how many", "total", "count"),
    "model": ("model", "accuracy", "performance", "roc", "auc", "f1", "predict"),
    "features": ("feature", "important", "shap", "matter", "driver", "predictor"),
    "language": ("language", "localization", "translate"),
    "tags": (" tag ", " tags", "category"),
}

FILTER_COLUMNS = ("top_n", "year_filter", "genre_filters", "free_filter")

DEFAULT_LIST_LENGTH = 5
MAX_IMPLIED_LIST_LENGTH = 20
_MAX_INT = 2**31 - 1
_YEAR_PATTERN = r"(?<!\w)(19[89]\d|20[0-3]\d)(?!\w)"


def _lowercase_question() -> Column:
    return lower(coalesce("question", lit("")))


def _extract_first_number(
    text: Column, pattern: str, max_value: int = _MAX_INT
) -> Column:
    digits = regexp_extract(text, pattern, 1)
    return when(digits != "", least(digits.try_cast("int"), lit(max_value)))


def with_filters(questions: DataFrame, genre_flags: Sequence[str]) -> DataFrame:
    """Add the top-N, year, genre and free/paid filter columns. Only genres in ``genre_flags`` are matched."""
    text = col("_text")
    list_length = coalesce(
        _extract_first_number(text, r"top\s++(\d+)"),
        _extract_first_number(
            text, r"(?<!\d)(\d++)\s++(?:games|titles)", MAX_IMPLIED_LIST_LENGTH
        ),
        lit(DEFAULT_LIST_LENGTH),
    )
    genre_conditions = {
        flag: contains_any(text, GENRE_KEYWORDS[flag])
        for flag in sorted(genre_flags)
        if flag in GENRE_KEYWORDS
    }
    mentions_free = (text.contains("free") & text.contains("to play")) | contains_any(
        text, FREE_KEYWORDS
    )
    filters = {
        "top_n": when(contains_any(text, LIST_KEYWORDS), list_length),
        "year_filter": _extract_first_number(col("question"), _YEAR_PATTERN),
        "genre_filters": array_join(all_matching_keys(genre_conditions), ","),
        "free_filter": first_matching_key(
            {True: mentions_free, False: contains_any(text, PAID_KEYWORDS)}
        ),
    }
    return (
        questions.withColumn("_text", _lowercase_question())
        .withColumns(filters)
        .drop("_text")
    )


def with_topics(parsed_questions: DataFrame, title_index: SubstringIndex) -> DataFrame:
    """Add each question's matched game, if any, and its ``topics`` array to the output of ``with_filters``."""
    topic_conditions = {
        topic: contains_any(col("_text"), keywords)
        for topic, keywords in TOPIC_KEYWORDS.items()
    }
    topic_conditions["genre"] |= col("genre_filters") != ""
    topics = all_matching_keys(
        {
            "game_lookup": col("appid").isNotNull(),
            "top_n": col("top_n").isNotNull(),
            **topic_conditions,
        }
    )
    return (
        parsed_questions.join(
            find_games(parsed_questions, title_index), "question_id", "left"
        )
        .withColumn("_text", _lowercase_question())
        .withColumn("topics", topics)
        .withColumn(
            "topics",
            when(size("topics") > 0, col("topics")).otherwise(lit(["overall"])),
        )
        .drop("_text")
    )
