"""Assistant jobs. Each reads its input tables from ``data_dir``; jobs that write output also take an ``output_dir``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from launchodds.assistant import answers, facts, intents, model_facts
from launchodds.assistant.lists import LISTED_FEATURES, ListRequests
from launchodds.assistant.lookup import find_games, build_title_index
from launchodds.assistant.phrasing import phrase_answers
from launchodds.errors import MissingInputError
from launchodds.evaluation.runs import compare_models
from launchodds.features.table import engineer_features
from launchodds.features.vocabulary import GENRES_ONLY, Vocabulary
from launchodds.plans.results import saved_rankings
from launchodds.scoring.jobs import attribution_ranking
from launchodds.session import run_in_parallel
from launchodds.sources.output import Output
from launchodds.sources.tables import read_games, read_table

log = logging.getLogger(__name__)


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "questions")
        .select("question_id", "question")
        .distinct()
    )


def _read_questions_with_filters(
    spark: SparkSession, data_dir: str, games: DataFrame
) -> DataFrame:
    return intents.with_filters(
        _read_questions(spark, data_dir), Vocabulary.fit(games, GENRES_ONLY).flags()
    )


def _read_questions_with_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    games = read_games(spark, data_dir)
    return intents.with_topics(
        _read_questions_with_filters(spark, data_dir, games), build_title_index(games)
    )


def _load_model_facts(
    spark: SparkSession, data_dir: str, rebuild_dir: str | None
) -> DataFrame:
    """Load model facts from a completed rebuild if given, otherwise from logged training runs and the deployed model."""
    if rebuild_dir:
        return model_facts.build_model_facts(*saved_rankings(spark, rebuild_dir))
    comparison = compare_models(read_table(spark, data_dir, "metric_files"))
    return model_facts.build_model_facts(
        comparison, attribution_ranking(spark, data_dir)
    )


def question_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-N limit and the year, genre and free/paid filters from each question."""
    return _read_questions_with_filters(
        spark, data_dir, read_games(spark, data_dir)
    ).select("question_id", *intents.FILTER_COLUMNS)


def question_game_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the game referenced in each question by exact or substring match on its name."""
    parsed_questions = intents.with_filters(
        _read_questions(spark, data_dir), genre_flags=[]
    )
    return find_games(parsed_questions, build_title_index(read_games(spark, data_dir)))


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify questions by topic, returning one row per question and topic."""
    return _read_questions_with_topics(spark, data_dir).selectExpr(
        "question_id", "explode_outer(topics) AS topic"
    )


def question_model_facts(
    spark: SparkSession, data_dir: str, rebuild_dir: str | None = None
) -> DataFrame:
    """Return models ranked by ROC AUC for model questions, and the top ten features for feature questions."""
    actions = [
        lambda: _read_questions_with_topics(spark, data_dir),
        lambda: _load_model_facts(spark, data_dir, rebuild_dir),
    ]
    return model_facts.join_facts_to_questions(*run_in_parallel(spark, actions))


def question_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top successful games by tag count that match each list request's filters."""
    features = engineer_features(
        read_games(spark, data_dir), LISTED_FEATURES, GENRES_ONLY
    )
    genre_flags = features.vocabulary.flags()
    parsed_questions = intents.with_filters(
        _read_questions(spark, data_dir), genre_flags
    )
    return ListRequests(parsed_questions, features.rows, genre_flags).top_games()


def topic_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates by genre, price band, developer track record, platforms, recent year, languages and tags."""
    return facts.compute_topic_rates(
        engineer_features(
            read_games(spark, data_dir), facts.TOPIC_FEATURES, GENRES_ONLY
        ).rows
    )


def game_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the assistant's fact sheet for each title."""
    return facts.fact_sheets(
        engineer_features(
            read_games(spark, data_dir), facts.FACT_SHEET_FEATURES, GENRES_ONLY
        ).rows
    )


def question_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild_dir: str | None = None,
) -> DataFrame:
    """Return the grounding statistics for each question, and write its intents, top games and context.

    If ``rebuild_dir`` points to a completed rebuild, contexts also cover its models and most important features.
    """
    output = Output(spark, output_dir)
    notes = (
        model_facts.format_fact_sentences(
            _load_model_facts(spark, data_dir, rebuild_dir)
        )
        if rebuild_dir
        else None
    )
    grounding = answers.build_grounding(
        _read_questions(spark, data_dir), read_games(spark, data_dir)
    )
    run_in_parallel(
        spark,
        [
            lambda: output.parquet("intents", grounding.intents),
            lambda: output.parquet("top_games", grounding.top_games),
            lambda: output.parquet("contexts", answers.contexts(grounding, notes)),
        ],
    )
    return grounding.figures


def answer_phrasing(
    spark: SparkSession, data_dir: str, rebuild_dir: str | None = None
) -> DataFrame:
    """Generate a short answer to each question, falling back to its raw context.

    Model and feature facts come from ``rebuild_dir``, or else from the logged runs and deployed model, if available.
    """

    def load_notes() -> dict[str, str]:
        try:
            return model_facts.format_fact_sentences(
                _load_model_facts(spark, data_dir, rebuild_dir)
            )
        except MissingInputError as exc:
            log.warning("Answers say nothing of the models. %s", exc)
            return {}

    actions = [
        lambda: answers.build_grounding(
            _read_questions(spark, data_dir), read_games(spark, data_dir)
        ),
        load_notes,
    ]
    grounding, notes = run_in_parallel(spark, actions)
    return phrase_answers(grounding, notes=notes)
