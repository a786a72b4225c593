"""Generate short natural-language answers from grounding data."""

import logging
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from launchodds.assistant.answers import (
    BLOCKS,
    Grounding,
    block_caption,
    block_order,
    contexts,
    item_label,
)
from launchodds.functions.numbers import ratio_or_zero
from launchodds.functions.text import format_count, format_percent

# An answer generator, such as an LLM: takes a batch of questions and contexts, and returns an answer or None for each.
Phraser = Callable[[Sequence[str], Sequence[str]], Sequence[str | None]]

QUESTIONS_PER_CALL = 64

_NUM_TOP_ITEMS = 3


def _format_block_sentence() -> Column:
    """Format the sentence for one answer block from its ``best`` and ``worst`` items."""
    block = col("block")
    item = col("best.item")
    caption = lower(block_caption())
    games = format_count("best.games")
    successes = format_count("best.successes")
    rate = format_percent(col("best.rate"))
    min_rate = format_percent(col("worst.rate"))
    has_no_successes = col("best.successes") == 0
    fmt = format_string
    range_sentence = fmt(
        "By %s, the success rate runs from %s (%s) up to %s (%s).",
        caption,
        min_rate,
        "worst.item",
        rate,
        item,
    )
    return (
        when(
            block == "overall",
            fmt("Of all %s games, %s succeeded, or %s.", games, successes, rate),
        )
        .when(
            (block == "game_lookup") & has_no_successes,
            fmt("%s doesn't count as a success so far.", item),
        )
        .when(block == "game_lookup", fmt("%s counts as a success.", item))
        .when(
            (block == "top_n") & has_no_successes,
            fmt("%s games fit, but no successful one.", games),
        )
        .when(
            block == "top_n",
            fmt(
                "%s games fit, and %s of them succeeded%s.", games, successes, "led_by"
            ),
        )
        .when(
            col("items") == 1,
            fmt("For the %s %s, %s of %s games succeeded.", caption, item, rate, games),
        )
        .otherwise(range_sentence)
    )


def _phrase_with_templates(grounding: Grounding, notes: Mapping[str, str]) -> DataFrame:
    """Build a templated ``phrase`` for each question that has statistics or a note for at least one of its topics."""
    rate = ratio_or_zero("successes", "games")
    item_stats = struct(
        rate.alias("rate"), item_label().alias("item"), "games", "successes"
    )
    blocks = (
        grounding.figures.join(
            grounding.intents.select("question_id", "topics"), "question_id"
        )
        .where(array_contains("topics", col("block")))
        .groupBy("question_id", "block")
        .agg(
            F.max(item_stats).alias("best"),
            F.min(item_stats).alias("worst"),
            count("*").alias("items"),
        )
    )
    names = array_join(
        sort_array(collect_list(struct("place", "name")))["name"],
        "; ",
        "an unnamed game",
    )
    top_games_by_question = grounding.top_games.where(
        col("place") <= _NUM_TOP_ITEMS
    ).groupBy("question_id")
    sentences = (
        blocks.join(
            top_games_by_question.agg(concat(lit(", led by "), names).alias("led_by")),
            "question_id",
            "left",
        )
        .fillna({"led_by": ""})
        .select(
            "question_id",
            block_order(col("block")).alias("order"),
            _format_block_sentence().alias("sentence"),
        )
    )
    for order, (topic, note) in enumerate(notes.items(), start=len(BLOCKS)):
        topic_questions = grounding.intents.where(array_contains("topics", topic))
        sentences = sentences.union(
            topic_questions.select("question_id", lit(order), lit(note))
        )
    sorted_sentences = sort_array(collect_list(struct("order", "sentence")))["sentence"]
    return sentences.groupBy("question_id").agg(
        array_join(sorted_sentences, " ").alias("phrase")
    )


def _apply_phraser(phraser: Phraser) -> Column:
    def try_phrase_batch(
        questions: pa.Array, context_texts: pa.Array
    ) -> list[str | None]:
        try:
            answers = phraser(
                questions.fill_null("").to_pylist(), context_texts.to_pylist()
            )
            return [
                answer or None for answer, _ in zip(answers, questions, strict=True)
            ]
        except Exception:
            logging.getLogger(__name__).exception(
                "Phrasing failed; the plain figures stand in."
            )
            return [None] * len(questions)

    @arrow_udf("string")
    def phrase(questions: pa.Array, context_texts: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + QUESTIONS_PER_CALL)
            for start in range(0, len(questions), QUESTIONS_PER_CALL)
        )
        return pa.array(
            [
                answer
                for batch in batches
                for answer in try_phrase_batch(questions[batch], context_texts[batch])
            ],
            pa.string(),
        )

    return phrase.asNondeterministic()("question", "context")


def phrase_answers(
    grounding: Grounding,
    phraser: Phraser | None = None,
    notes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Generate an ``answer`` for each question, falling back to the raw context with ``phrased`` set to false.

    The phraser receives only the first part of each context. Without a phraser, answers are rendered from templates
    in Spark and no data leaves the cluster.
    """
    first_parts = contexts(grounding, notes).where("part = 1")
    question_contexts = grounding.intents.select("question_id", "question").join(
        first_parts, "question_id"
    )
    if phraser:
        answers = question_contexts.withColumn("phrase", _apply_phraser(phraser))
    else:
        answers = question_contexts.join(
            _phrase_with_templates(grounding, notes or {}), "question_id", "left"
        )
    return answers.selectExpr(
        "question_id",
        "coalesce(phrase, context) AS answer",
        "phrase IS NOT NULL AS phrased",
    )
