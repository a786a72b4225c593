"""Route questions to the relevant statistics and format the results as readable context."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    format_string,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from launchodds.assistant import facts, intents
from launchodds.assistant.lists import ListRequests
from launchodds.assistant.lookup import build_title_index
from launchodds.catalog.labels import compute_success_rates
from launchodds.features.table import engineer_features
from launchodds.features.vocabulary import GENRES_ONLY, genre_label
from launchodds.functions.conditions import all_matching_keys
from launchodds.functions.constants import name_at, string_array
from launchodds.functions.numbers import ratio_or_zero
from launchodds.functions.text import format_count, format_percent, format_price
from launchodds.operators.joins import LookupTable
from launchodds.operators.small import materialize_small
from launchodds.session import run_in_parallel
from launchodds.sources.scratch import materialize

# Answer blocks and their captions, in display order.
BLOCKS = {
    "overall": "Catalogue",
    "game_lookup": "Game",
    "top_n": "Filters",
    "genre": "Genre",
    "price": "Price band",
    "developer": "Developer's track record",
    "platform": "Number of platforms",
    "year": "Release year",
    "language": "Number of languages",
    "tags": "Number of tags",
}
# In a top-N request, keywords for these topics act as filters rather than requests for statistics.
_FILTER_TOPICS = ("genre", "price", "year")
_STATISTICS_TOPICS = ("developer", "platform", "language", "tags")

# Longer lists are split across context parts, so row size stays bounded as the catalogue grows.
PLACES_PER_PART = 10_000


@dataclass(frozen=True)
class Grounding:
    """Grounding data for each question's answer, as DataFrames keyed by ``question_id``."""

    intents: DataFrame
    figures: DataFrame
    top_games: DataFrame
    fact_sheets: DataFrame


def _compute_catalog_figures(
    question_intents: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute the small table of catalogue-wide statistics once and join it to the questions by topic."""
    year = col("release_year")
    yearly_rates = compute_success_rates(
        games.where(year == floor(year)), floor(year).cast("string").alias("item")
    )
    catalog_stats = materialize_small(
        facts.compute_topic_rates(games)
        .unionByName(
            compute_success_rates(games).withColumns(
                {"topic": lit("overall"), "item": lit("all")}
            )
        )
        .unionByName(yearly_rates.withColumn("topic", col("item")))
    )
    block_conditions = {
        "overall": lit(True),
        **{topic: array_contains("topics", topic) for topic in _STATISTICS_TOPICS},
        **{
            topic: array_contains("topics", topic) & col("top_n").isNull()
            for topic in _FILTER_TOPICS
        },
    }
    blocks = question_intents.select(
        "question_id",
        "year_filter",
        explode(all_matching_keys(block_conditions)).alias("block"),
    )
    topic = coalesce(
        when(col("block") == "year", col("year_filter").cast("string")), "block"
    )
    return blocks.withColumn("topic", topic).join(broadcast(catalog_stats), "topic")


def _build_fact_sheets(question_intents: DataFrame, games: DataFrame) -> DataFrame:
    game_matches = question_intents.where("appid IS NOT NULL").select(
        "question_id", "appid"
    )
    referenced_games = LookupTable(
        game_matches.select("appid").distinct(), ["appid"]
    ).join_to(games, ["appid"], "left_semi")
    return LookupTable(facts.format_game_facts(referenced_games), ["appid"]).join_to(
        game_matches, ["question_id"]
    )


def build_grounding(questions: DataFrame, catalog: DataFrame) -> Grounding:
    """Detect each question's intents and retrieve the relevant catalogue data. Expects deduplicated questions."""
    spark = questions.sparkSession
    features = engineer_features(
        catalog,
        list(dict.fromkeys(facts.FACT_SHEET_FEATURES + facts.TOPIC_FEATURES)),
        GENRES_ONLY,
    )
    genre_flags = features.vocabulary.flags()
    parsed_questions = materialize(intents.with_filters(questions, genre_flags))

    def resolve_list_requests() -> tuple[DataFrame, DataFrame, DataFrame]:
        games = features.materialized().rows
        requests = ListRequests(parsed_questions, games, genre_flags)
        return games, requests.matches(), materialize(requests.top_games())

    question_intents, (games, match_counts, top_games) = run_in_parallel(
        spark,
        [
            lambda: materialize(
                intents.with_topics(parsed_questions, build_title_index(catalog))
            ),
            resolve_list_requests,
        ],
    )
    fact_sheets, catalog_stats = run_in_parallel(
        spark,
        [
            lambda: _build_fact_sheets(question_intents, games),
            lambda: _compute_catalog_figures(question_intents, games),
        ],
    )
    figures = (
        catalog_stats.select("question_id", "block", "item", "games", "successes")
        .union(
            match_counts.selectExpr(
                "question_id", "'top_n'", "'matches'", "games", "successes"
            )
        )
        .union(
            fact_sheets.selectExpr(
                "question_id", "'game_lookup'", "name", "1L", "bigint(success)"
            )
        )
    )
    return Grounding(question_intents, figures, top_games, fact_sheets)


def block_order(block: Column | str) -> Column:
    """Return the zero-based display position of a block."""
    return (array_position(string_array(BLOCKS), block) - 1).cast("int")


def block_caption() -> Column:
    """Return the caption for the ``block`` column."""
    return name_at(list(BLOCKS.values()), block_order(col("block")))


def item_label() -> Column:
    """Return the display label for the ``item`` column."""
    return when(col("block") == "genre", genre_label(col("item"))).otherwise(
        col("item")
    )


def _build_context_lines(
    rows: DataFrame,
    section: Column,
    position: Column,
    text: Column,
    part: Column | int = 1,
) -> DataFrame:
    line = struct(
        section.alias("section"),
        position.cast("double").alias("position"),
        text.alias("text"),
    )
    return rows.select(
        "question_id", lit(part).cast("int").alias("part"), line.alias("line")
    )


def _format_figure_lines(figures: DataFrame) -> DataFrame:
    rate = ratio_or_zero("successes", "games")
    text = format_string(
        "%s, %s: %s games, %s successful (%s).",
        *[
            block_caption(),
            item_label(),
            format_count("games"),
            format_count("successes"),
            format_percent(rate),
        ],
    )
    position = when(col("block") == "year", 0.0).otherwise(-rate)
    return _build_context_lines(
        figures.where("block != 'game_lookup'"),
        block_order(col("block")),
        position,
        text,
    )


def _format_list_lines(top_games: DataFrame) -> DataFrame:
    rank = col("place")
    entry = format_string(
        "%d. %s (%d), %s, %d tags",
        rank,
        "name",
        floor("release_year"),
        format_price(col("price")),
        "tag_count",
    )
    return _build_context_lines(
        top_games, block_order("top_n"), rank, entry, ceil(rank / PLACES_PER_PART)
    )


def _format_fact_sheet_lines(fact_sheets: DataFrame) -> DataFrame:
    text = concat_ws(
        "\n",
        format_string(
            "Game: %s (%s)",
            "name",
            expr("if(success = 1, 'successful', 'not successful')"),
        ),
        format_string(
            "- Release year: %d; price: %s", floor("release_year"), "price_text"
        ),
        format_string(
            "- Success rate of earlier games: developer %s, publisher %s",
            format_percent(col("developer_historical_success")),
            format_percent(col("publisher_historical_success")),
        ),
        format_string(
            "- Tags: %d; achievements: %d; languages: %d",
            "tag_count",
            "achievements",
            "language_count",
        ),
        concat(lit("- Platforms: "), nullif("platforms", lit(""))),
        concat(lit("- Genres: "), nullif("genres", lit(""))),
    )
    return _build_context_lines(fact_sheets, block_order("game_lookup"), lit(0), text)


def contexts(grounding: Grounding, notes: Mapping[str, str] | None = None) -> DataFrame:
    """Build a readable ``context`` for each question from its statistics, ranked list and fact sheet.

    The main context is ``part`` 1; lists longer than ``PLACES_PER_PART`` continue in subsequent parts.
    ``notes`` maps topics not covered by the catalogue, such as ``model`` and ``features``, to text to append.
    """
    line_dfs = [
        _format_figure_lines(grounding.figures),
        _format_list_lines(grounding.top_games),
        _format_fact_sheet_lines(grounding.fact_sheets),
    ]
    for topic, note in (notes or {}).items():
        topic_questions = grounding.intents.where(array_contains("topics", topic))
        line_dfs.append(
            _build_context_lines(topic_questions, lit(len(BLOCKS)), lit(0), lit(note))
        )
    text = array_join(sort_array(collect_list("line"))["text"], "\n")
    return (
        reduce(DataFrame.union, line_dfs)
        .groupBy("question_id", "part")
        .agg(text.alias("context"))
    )
