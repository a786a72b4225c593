"""Tests for dashboard KPIs, genre filters and input validation."""

import json
import random

import pytest

from launchodds.dashboard.jobs import dashboard_kpis
from launchodds.dashboard.views import build_inclusion_exclusion_terms
from launchodds.errors import MissingInputError
from tests.support import collect_by_key, write_tables


def test_game_matching_multiple_selected_genres_is_counted_once(spark, tmp_path):
    catalog = [
        {
            "appid": 1,
            "release_date": "2019-01-01",
            "price": 10.0,
            "genres": "['RPG', 'Free To Play', 'Indie']",
        },
        {"appid": 2, "release_date": "2024-01-01", "price": 20.0, "genres": "['RPG']"},
    ]
    selections = [
        ["Rpg", "Free To Play", "Indie"],
        ["Indie", "Opera"],
        ["Opera"],
        [None],
    ]
    views = [
        {"view_id": view_id, "selected_genres": labels}
        for view_id, labels in enumerate(selections)
    ]
    kpis_df = dashboard_kpis(
        spark,
        write_tables(tmp_path / "in", games=catalog, dashboard_views=views),
        tmp_path,
    )
    assert collect_by_key("view_id", kpis_df, "games") == {0: 2, 1: 1, 2: 0, 3: 2}
    assert collect_by_key("view_id", kpis_df, "avg_paid_price") == {
        0: 15,
        1: 10,
        2: 0,
        3: 15,
    }
    filter_choices = json.loads((tmp_path / "filter_choices.json").read_text())
    assert filter_choices == {
        "first_year": 2019,
        "last_year": 2024,
        "genre_labels": ["Free To Play", "Indie", "Rpg"],
    }


def test_dashboard_raises_on_missing_games_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="games"):
        dashboard_kpis(spark, write_tables(tmp_path, dashboard_views=[]))


def test_game_counts_are_correct_for_all_selection_sizes(spark, tmp_path):
    rng = random.Random(1)
    genres = [f"G{letter}" for letter in "abcdefghijklmno"]
    genres_by_game = [rng.sample(genres, rng.randint(0, 4)) for _ in range(300)]
    catalog = [
        {"appid": appid, "release_date": "2020-01-01", "genres": repr(game_genres)}
        for appid, game_genres in enumerate(genres_by_game)
    ]
    views = [
        {"view_id": size, "selected_genres": rng.sample(genres, size)}
        for size in range(1, 16)
    ]
    kpis_df = dashboard_kpis(
        spark, write_tables(tmp_path, games=catalog, dashboard_views=views)
    )
    expected = {
        view["view_id"]: sum(
            bool({*game_genres} & {*view["selected_genres"]})
            for game_genres in genres_by_game
        )
        for view in views
    }
    assert collect_by_key("view_id", kpis_df, "games") == expected


def test_inclusion_exclusion_term_count_stays_small_for_large_selections(spark):
    selections_df = spark.range(1, 16).selectExpr(
        "id", "false AS any_genre", "shiftleft(1L, int(id)) - 1 AS genres"
    )
    term_counts = collect_by_key(
        "id",
        build_inclusion_exclusion_terms(selections_df, 15).groupBy("id").count(),
        "count",
    )
    assert (term_counts[2], term_counts[13], max(term_counts.values())) == (3, 5, 129)
