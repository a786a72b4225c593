"""Tests for assistant context building and answer generation. All questions and games are synthetic."""

import pytest
from pyspark.sql.functions import collect_list, sort_array, struct

from launchodds.assistant import answers, intents, lists, phrasing
from launchodds.assistant.lists import ListRequests
from launchodds.assistant.phrasing import phrase_answers
from launchodds.operators.small import literal_table
from tests.support import collect_by_key, games

QUESTIONS = [
    "Tell me about Inkwell Bay",
    "top 2 indie games",
    "best games of 1999",
    "Does price matter?",
    "And the model?",
]


def create_questions_df(spark, texts):
    return literal_table(spark, enumerate(texts), "question_id bigint, question string")


@pytest.fixture(scope="module")
def grounding(spark):
    successful_game = {
        "positive": 99,
        "release_date": "2021-03-04",
        "genres": "['Indie', 'Free To Play']",
    }
    catalog_df = games(
        spark,
        {
            **successful_game,
            "name": "Inkwell Bay",
            "price": 4.5,
            "tags": "{'Calm': 3}",
            "windows": True,
            "linux": True,
        },
        {**successful_game, "name": "Second Kiln", "price": 0.0},
        {**successful_game, "name": "Third Kiln", "price": 0.0},
        {"name": "Flop", "price": 20.0},
    )
    return answers.build_grounding(create_questions_df(spark, QUESTIONS), catalog_df)


def test_contexts_include_statistics_lists_and_game_details(grounding):
    contexts = collect_by_key(
        "question_id",
        answers.contexts(grounding, {"model": "A note on models."}),
        "context",
    )
    catalog_summary = "Catalogue, all: 4 games, 3 successful (75.0%)."
    assert contexts[0].splitlines() == [
        catalog_summary,
        "Game: Inkwell Bay (successful)",
        "- Release year: 2021; price: $4.50",
        "- Success rate of earlier games: developer 75.0%, publisher 75.0%",
        "- Tags: 1; achievements: 0; languages: 0",
        "- Platforms: Windows, Linux",
        "- Genres: Free To Play, Indie",
    ]
    assert contexts[1].splitlines() == [
        catalog_summary,
        "Filters, matches: 3 games, 3 successful (100.0%).",
        "1. Inkwell Bay (2021), $4.50, 1 tags",
        "2. Second Kiln (2021), Free, 0 tags",
    ]
    assert "Price band, paid: 2 games, 1 successful (50.0%)." in contexts[3]
    assert contexts[4] == f"{catalog_summary}\nA note on models."


def test_templates_render_answers_when_data_is_available(grounding):
    actual = collect_by_key(
        "question_id", phrase_answers(grounding, notes={"model": "A note on models."})
    )
    assert [
        (actual[question_id]["answer"], actual[question_id]["phrased"])
        for question_id in range(5)
    ] == [
        ("Inkwell Bay counts as a success.", True),
        (
            "3 games fit, and 3 of them succeeded, led by Inkwell Bay; Second Kiln.",
            True,
        ),
        ("0 games fit, but no successful one.", True),
        (
            "By price band, the success rate runs from 0.0% (mid) up to 100.0% (free).",
            True,
        ),
        ("A note on models.", True),
    ]
    fallback = collect_by_key("question_id", phrase_answers(grounding))[4]
    assert (fallback["answer"], fallback["phrased"]) == (
        "Catalogue, all: 4 games, 3 successful (75.0%).",
        False,
    )


def test_falls_back_to_statistics_when_phraser_fails(grounding, monkeypatch):
    def fake_phraser(questions, contexts):
        if "model" in questions[0]:
            raise ConnectionError("a made-up outage")
        return [f"{len(context.splitlines())} lines" for context in contexts]

    monkeypatch.setattr(phrasing, "QUESTIONS_PER_CALL", 1)
    actual = collect_by_key("question_id", phrase_answers(grounding, fake_phraser))
    assert (actual[1]["answer"], actual[1]["phrased"]) == ("4 lines", True)
    assert actual[4]["answer"].startswith("Catalogue") and not actual[4]["phrased"]


def test_long_lists_are_complete_across_pages_and_slices(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lists, "_PAGE_BITS", 4)
    catalog_df = spark.range(3000).selectExpr(
        "id AS appid",
        "1 AS success",
        "string(id) AS name",
        "2020.5D AS release_year",
        "1D AS price",
        "int(id % 2) AS tag_count",
        "array('genre_indie') AS flags",
    )
    questions_df = create_questions_df(
        spark, ["top 99999", "top 1700 indie", "top 1", "top 5 of 2020"]
    )
    requests_df = intents.with_filters(questions_df, ["genre_indie"])
    top_games_df = ListRequests(requests_df, catalog_df, ["genre_indie"]).top_games()
    appids_by_rank = sort_array(collect_list(struct("place", "appid")))["appid"]
    expected_appids = [*range(1, 3000, 2), *range(0, 3000, 2)]
    assert dict(top_games_df.groupBy("question_id").agg(appids_by_rank).collect()) == {
        0: expected_appids,
        1: expected_appids[:1700],
        2: [1],
    }


def test_context_includes_full_list(spark, monkeypatch):
    catalog_df = games(
        spark, *[{"name": f"Kiln {n}", "positive": 99} for n in range(1, 321)]
    )
    grounding = answers.build_grounding(
        create_questions_df(spark, ["top 300 games"]), catalog_df
    )
    [full_context] = collect_by_key(
        "part", answers.contexts(grounding), "context"
    ).values()
    assert [line.split(" (")[0] for line in full_context.splitlines()[2:]] == [
        f"{n}. Kiln {n}" for n in range(1, 301)
    ]
    monkeypatch.setattr(answers, "PLACES_PER_PART", 120)
    parts = collect_by_key("part", answers.contexts(grounding), "context")
    assert "\n".join(parts[part] for part in (1, 2, 3)) == full_context
