"""Match questions to the game titles they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from launchodds.functions.text import starts_with_any, strip
from launchodds.operators.joins import LookupTable
from launchodds.operators.substrings import SubstringIndex
from launchodds.sources.scratch import materialize

# Patterns for extracting candidate titles: quoted text, or text following a keyword.
QUOTED_TITLE_PATTERNS = (r'"([^"]+)"', r"'([^']+)'")
TITLE_AFTER_KEYWORD_PATTERN = (
    r"(?i)(?:about|for|of|like|play|liked|played|enjoyed)\s+([A-Za-z0-9'\-:!?\s]{3,60})"
)
# Text with one of these prefixes is treated as a sentence rather than a standalone title.
QUESTION_PREFIXES = (
    "what",
    "which",
    "how",
    "why",
    "when",
    "where",
    "do ",
    "does",
    "is ",
    "are ",
    "can ",
    "show",
)

MOST_WORDS, FEWEST_WORDS = 8, 2
MIN_TITLE_LENGTH = 3
MIN_SUBSTRING_LENGTH = 4


def build_title_index(games: DataFrame) -> SubstringIndex:
    """Build a substring index of distinct lowercased names, preferring the shortest name, then the lowest appid."""
    sort_key = struct(length("name").alias("length"), "appid", "name")
    games_by_name = games.where("name IS NOT NULL").groupBy(lower("name").alias("text"))
    return SubstringIndex.of(
        materialize(games_by_name.agg(F.min(sort_key).alias("rank"))),
        MIN_SUBSTRING_LENGTH,
    )


def _extract_title_candidates(question: Column) -> dict[str, Column]:
    """Return an array of candidate titles for each extraction strategy, highest priority first."""
    after_keyword = rtrim(
        strip(regexp_extract(question, TITLE_AFTER_KEYWORD_PATTERN, 1)), lit("?!")
    )
    words = regexp_extract_all(after_keyword, lit(r"\S+"), 0)
    word_counts = sequence(least(size(words), lit(MOST_WORDS)), lit(FEWEST_WORDS))
    prefixes = transform(
        word_counts, lambda count: array_join(F.slice(words, 1, count), " ")
    )
    is_sentence = starts_with_any(lower(strip(question)), QUESTION_PREFIXES)
    return {
        "quoted": concat(
            *[
                regexp_extract_all(question, lit(pattern), 1)
                for pattern in QUOTED_TITLE_PATTERNS
            ]
        ),
        "keyword": when(size(words) >= FEWEST_WORDS, prefixes),
        "whole": when(~is_sentence, array(translate(question, "?!.,", ""))),
    }


def find_games(parsed_questions: DataFrame, title_index: SubstringIndex) -> DataFrame:
    """Return ``strategy``, ``appid`` and ``name`` for each question that references a game, excluding list requests.

    Uses the first candidate that matches a name exactly or, if it meets the minimum length, as a substring.
    """
    strategies = [
        struct(
            lit(priority).alias("trust"),
            lit(strategy).alias("strategy"),
            texts.alias("texts"),
        )
        for priority, (strategy, texts) in enumerate(
            _extract_title_candidates(col("question")).items()
        )
    ]
    candidates = materialize(
        parsed_questions.where("top_n IS NULL")
        .select("question_id", inline(array(*strategies)))
        .select("question_id", "trust", "strategy", posexplode("texts"))
        .select(
            "question_id",
            "trust",
            "pos",
            "strategy",
            lower(strip(col("col"))).alias("phrase"),
        )
    )
    matches = title_index.best_containing(
        candidates.where(length("phrase") >= MIN_TITLE_LENGTH)
    )
    first_match = F.min(
        struct("trust", "pos", "strategy", "rank.appid", "rank.name")
    ).alias("first")
    matched_questions = (
        LookupTable(matches, ["phrase"])
        .join_to(candidates, ["question_id"])
        .groupBy("question_id")
        .agg(first_match)
    )
    return matched_questions.select(
        "question_id", "first.strategy", "first.appid", "first.name"
    )
