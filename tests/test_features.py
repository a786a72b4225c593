"""Feature engineering tests on inputs small enough to verify by hand."""

import pytest

from launchodds.catalog.upsert import apply_catalog_updates
from launchodds.errors import MissingColumnError
from launchodds.features.history_store import HistoryStore
from launchodds.features.matrix import Matrix
from launchodds.features.table import BASE_FEATURES, engineer_features
from launchodds.features.track_records import (
    compute_point_in_time_track_records,
    select_releases,
    with_histories,
    with_track_records,
)
from launchodds.features.vocabulary import Vocabulary
from launchodds.operators.small import literal_table
from launchodds.sources.tables import read_games, read_table
from tests.support import assert_same_rows, collect_by_key, games, collect_records


def make_release(developer, release_date, is_success):
    return {
        "developers": developer and repr([developer]),
        "release_date": release_date,
        "positive": 100 * is_success,
    }


def test_track_records_match_hand_computed_values(spark):
    catalog_df = games(
        spark,
        make_release("A", "Coming soon", False),
        make_release("A", "2020-01-01", True),
        make_release("A", "2020-01-01", False),
        make_release(None, "2019-01-01", True),
        make_release("Unknown", "2021-01-01", False),
    )
    result_df = with_track_records(select_releases(catalog_df))
    assert collect_by_key("appid", result_df, "developer_game_count") == {
        1: 2,
        2: 0,
        3: 1,
        4: 0,
        5: 1,
    }
    assert collect_by_key("appid", result_df, "developer_historical_success") == {
        1: 0.5,
        2: 0.4,
        3: 1.0,
        4: 0.4,
        5: 1.0,
    }


def test_point_in_time_track_records_exclude_same_day_and_later_releases(spark):
    earlier = [
        make_release("A", "2019-05-05", True),
        make_release("B", "2019-06-06", False),
        make_release("A", "2020-01-01", False),
    ]
    later = [
        make_release("A", "2020-01-01", True),
        make_release("A", "2024-01-01", True),
        make_release("A", None, True),
    ]
    before = collect_by_key(
        "appid", compute_point_in_time_track_records(games(spark, *earlier))
    )
    after = collect_by_key(
        "appid", compute_point_in_time_track_records(games(spark, *earlier, *later))
    )
    assert (
        all(after[appid] == record for appid, record in before.items())
        and 6 not in after
    )
    assert [before[appid]["developer_rate"] for appid in (1, 2, 3)] == [None, 1.0, 1.0]
    assert before[3]["market_rate"] == 0.5


def test_flag_name_collision_resolves_to_less_frequent_term(spark):
    catalog_df = games(
        spark,
        {
            "categories": repr(["Co-Op", "Co-Op", "Co Op", "Kid's"]),
            "genres": repr(["It's"]),
        },
    )
    assert Vocabulary.fit(catalog_df).terms == {
        "cat_co_op": ("categories", "Co Op"),
        "cat_kids": ("categories", "Kid's"),
        "genre_it's": ("genres", "It's"),
    }


def test_flag_colliding_with_base_feature_gets_suffix(spark):
    matrix = Matrix.from_games(games(spark, {"genres": "['Count', 'a.b']"}, {}))
    assert matrix.names == [*BASE_FEATURES, "genre_a.b", "genre_count flag"]
    features = collect_by_key("appid", matrix.rows, "features")
    assert (
        features[1][-2:] == [1, 1]
        and features[1][matrix.names.index("genre_count")] == 2
    )


def test_all_null_input_produces_non_null_features(spark):
    (game,) = collect_records(engineer_features(games(spark, {})).wide())
    assert [name for name, value in game.items() if value is None] == ["name"]
    assert game["release_year"] == 0 and game["is_free"] == 1


def test_matrix_contains_only_numeric_prelaunch_features(spark):
    schema = "appid bigint, name string, success int, eda_owners int, text string, nan double, yes boolean"
    wide_df = literal_table(spark, [(1, "9", 1, 5, "word", float("nan"), True)], schema)
    matrix = Matrix.from_table(wide_df)
    assert (matrix.names, matrix.rows.first().features) == (
        ["text", "nan", "yes"],
        [0, 0, 1],
    )
    with pytest.raises(MissingColumnError, match="success"):
        Matrix.from_table(wide_df.drop("success"))
    with pytest.raises(MissingColumnError, match="release_year"):
        matrix.is_older()


def test_history_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    catalog_df = read_games(spark, awkward_dir)
    updated_df = apply_catalog_updates(
        catalog_df, read_table(spark, awkward_dir, "game_updates")
    )
    store = HistoryStore(spark, tmp_path)
    store.create(catalog_df)
    assert set(
        collect_by_key("appid", store.refresh(updated_df), "change").values()
    ) == {"added", "changed", "removed"}
    assert store.refresh(updated_df).isEmpty()
    assert_same_rows(store.read(), with_histories(select_releases(updated_df)))
