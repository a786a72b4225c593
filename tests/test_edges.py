"""Boundary cases for each job, checked against hand-computed results. All rows are synthetic."""

import json
import math
from datetime import date

import pytest

from launchodds.assistant import jobs as assistant
from launchodds.dashboard import jobs as dashboard
from launchodds.profiling import jobs as profiling
from launchodds.scoring import jobs as scoring
from tests.support import collect_by_key, collect_records, write_tables


def make_games(
    count: int, successes: int = 0, year: int = 2020, **columns
) -> list[dict]:
    """Build ``count`` otherwise identical games, of which the first ``successes`` are successful."""
    return [
        {"positive": 50 * (n < successes), "release_date": f"{year}-06-01", **columns}
        for n in range(count)
    ]


def write_data_dir(path, games: list[dict], **tables) -> str:
    return write_tables(
        path,
        games=[{"appid": appid, **game} for appid, game in enumerate(games)],
        **tables,
    )


def assert_rows(result_df, *expected: tuple) -> None:
    actual = sorted(
        (tuple(row.values()) for row in collect_records(result_df)), key=str
    )
    assert actual == [pytest.approx(row) for row in sorted(expected, key=str)]


def make_stump_tables(
    feature: str, threshold: float, left_value: float, right_value: float
) -> dict:
    """Build the ``model_inputs`` and ``model_trees`` tables for a decision stump."""
    root = {
        "node_id": 0,
        "feature": feature,
        "threshold": threshold,
        "left_id": 1,
        "right_id": 2,
        "cover": 2.0,
    }
    leaves = [
        {"node_id": node_id, "leaf_value": value, "cover": 1.0}
        for node_id, value in ((1, left_value), (2, right_value))
    ]
    return {
        "model_inputs": [
            {"feature": feature, "feature_order": 1, "default_value": 0.0}
        ],
        "model_trees": [{"tree_id": 0, **node} for node in (root, *leaves)],
    }


def make_tuning_file(run_id: int, score, **best_params) -> dict:
    body = json.dumps({"best_roc_auc": score, "best_params": best_params})
    return {"run_id": run_id, "file_name": "tuning.json", "body": body}


def test_genre_rates_require_100_games_and_break_ties_by_flag(spark, tmp_path):
    games = (
        make_games(100, 50, genres="['RPG', 'Indie']")
        + make_games(100, 10, genres="['Racing']")
        + make_games(99, 90, genres="['X']")
    )
    data_dir = write_data_dir(
        tmp_path, [*games, *make_games(1)], dashboard_views=[{"view_id": 1}]
    )
    assert_rows(
        dashboard.dashboard_genre_rates(spark, data_dir),
        (1, "genre_indie", 100, 0.5, 1, True),
        (1, "genre_rpg", 100, 0.5, 2, True),
        (1, "genre_racing", 100, 0.1, 3, False),
    )


def test_year_trend_requires_two_years_with_50_games(spark, tmp_path):
    games = (
        make_games(50, 5, 2017)
        + make_games(50, 10, 2018)
        + make_games(49, 0, 2019)
        + make_games(50, 25, 2020)
    )
    views = [{"view_id": 1}, {"view_id": 2, "year_from": 2019}]
    trend_df = dashboard.dashboard_year_trend(
        spark, write_data_dir(tmp_path, games, dashboard_views=views)
    )
    assert_rows(trend_df, (1, 2018, 50, 0.2), (1, 2020, 50, 0.5))


def test_price_histogram_requires_101_paid_games(spark, tmp_path):
    games = (
        make_games(100, 30, price=2.56)
        + make_games(1, 1, 2021, price=100.0)
        + make_games(5, price=0.0)
        + make_games(5, price=100.01)
    )
    views = [{"view_id": 1}, {"view_id": 2, "year_to": 2020}]
    histogram_df = dashboard.dashboard_price_histogram(
        spark, write_data_dir(tmp_path, games, dashboard_views=views)
    )
    bin_counts = {0: (30, 70), 38: (1, 0)}
    assert_rows(
        histogram_df,
        *[
            (1, bin_id, 100 * bin_id / 39, *bin_counts.get(bin_id, (0, 0)))
            for bin_id in range(39)
        ],
    )


def test_parses_filters_from_questions(spark, tmp_path):
    expected = {
        "top 99999999999 of 1979, 2040 or 2039": (2147483647, 2039, "", None),
        "List 21 games: RPG, indie, horror": (20, None, "genre_indie,genre_rpg", None),
        "a laptop from x1980, paid": (5, None, "", False),
        "7 games, paid or f2p, 1980": (None, 1980, "", True),
        "free": (None, None, "", None),
        None: (None, None, "", None),
    }
    questions = [
        {"question_id": question_id, "question": text}
        for question_id, text in enumerate(expected)
    ]
    data_dir = write_data_dir(
        tmp_path, make_games(1, genres="['RPG', 'Indie']"), questions=questions
    )
    assert_rows(
        assistant.question_filters(spark, data_dir),
        *[(n, *row) for n, row in enumerate(expected.values())],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark, tmp_path):
    games = [
        {"achievements": n, "positive": 50 * (n == 25)}
        for n in (0, 9, 10, 11, 12, 13, 14, 20, 25)
    ]
    data_dir = write_data_dir(tmp_path, games)
    feature_filter = "feature = 'achievements'"
    assert_rows(
        profiling.box_plot_statistics(spark, data_dir).where(feature_filter),
        ("achievements", 10, 12, 14, 9, 20, 1, 1),
    )
    assert_rows(
        profiling.outlier_profile(spark, data_dir).where(feature_filter),
        (
            "achievements",
            10,
            14,
            23,
            24.6,
            4,
            20,
            2,
            200 / 9,
            100,
            12.5,
            "successful",
            114 / 9,
            113 / 9,
            25,
            "cap_p99",
        ),
    )


def test_concept_drift_requires_five_years_with_20_games(spark, tmp_path):
    four_year_games = (
        make_games(20, 10, 2011)
        + make_games(40, 10, 2012)
        + make_games(20, 0, 2014)
        + make_games(20, 4, 2015)
        + make_games(19, 19, 2013)
    )
    assert_rows(
        profiling.concept_drift(
            spark, write_data_dir(tmp_path / "four", four_year_games)
        )
    )
    five_year_dir = write_data_dir(
        tmp_path / "five", four_year_games + make_games(20, 0, 2016)
    )
    assert_rows(
        profiling.concept_drift(spark, five_year_dir), (5, 2014, 0.25, 0.1, -0.15)
    )


@pytest.fixture(scope="module")
def two_folds(tmp_path_factory) -> str:
    """Two folds with one success and one failure each. Model b ranks both correctly, a only the first, and c scores one game."""
    score_rows = [
        (0, 1, 0.9, 0.8, 0.7),
        (2, 1, 0.1, 0.3, None),
        (1, 2, 0.4, 0.6, None),
        (3, 2, 0.4, 0.2, None),
    ]
    scores = [
        dict(zip(("appid", "fold", "score_a", "score_b", "score_c"), row, strict=True))
        for row in score_rows
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("folds"), make_games(4, 2), holdout_scores=scores
    )


def test_strong_band_includes_probability_of_one_half(spark, tmp_path):
    strong_games = make_games(
        1, 1, price=5.0, estimated_owners="10 - 30", peak_ccu=4
    ) + make_games(1, price=9.0, estimated_owners="1,000")
    data_dir = write_data_dir(
        tmp_path,
        strong_games + make_games(1, price=4.99),
        **make_stump_tables("price", 5.0, -math.log(9), 0.0),
    )
    assert_rows(
        scoring.score_band_outcomes(spark, data_dir),
        ("strong", 2, 0.5, 0.5, 0.5 / 0.163, 510, 2),
        ("above_average", 0, *[None] * 5),
        ("slightly_above", 0, *[None] * 5),
        ("below_base", 1, 0.1, 0, 0, 0, 0),
    )


def test_presets_use_most_frequent_request_values(spark, tmp_path):
    prices = {
        "untouched": [9.0, 9.0],
        "raised": [1.0, 1.0, 9.0],
        "tied": [None, 9.0, 1.0],
        "empty": [None, None, 9.0],
    }
    preset_prices = [
        (preset, price) for preset, values in prices.items() for price in values
    ] + [(None, 9.0)]
    requests = [
        {"request_id": i, "preset": preset, "price": price}
        for i, (preset, price) in enumerate(preset_prices)
    ]
    duplicates = [requests[4]] * 5
    data_dir = write_tables(
        tmp_path,
        score_requests=requests + duplicates,
        **make_stump_tables("price", 5.0, -math.log(9), 0.0),
    )
    assert_rows(
        scoring.preset_outcomes(spark, data_dir),
        ("untouched", 0.5, "strong", 2, 0.5, 0, 0),
        *[
            (preset, 0.1, "below_base", 3, 0.7 / 3, 1, 1)
            for preset in ("raised", "tied", "empty")
        ],
    )


def test_model_questions_are_answered_with_computed_metrics(spark, tmp_path):
    forest_file = {"file_name": "forest.csv", "body": "fold,roc_auc,f1\n1,0.8,0.5\n"}
    metric_files = [
        make_tuning_file(1, 0.7),
        make_tuning_file(2, 0.9),
        {"run_id": 1, **forest_file},
    ]
    texts = ["How good is the model?", "Which feature is important?", "Hello there"]
    questions = [
        {"question_id": question_id, "question": text}
        for question_id, text in enumerate(texts)
    ]
    tables = {
        "questions": questions,
        "metric_files": metric_files,
        **make_stump_tables("price", 5.0, -1.0, 3.0),
    }
    data_dir = write_data_dir(tmp_path, make_games(2, price=9.0), **tables)
    assert_rows(
        assistant.question_model_facts(spark, data_dir),
        (0, "model", "forest", 1, 0.8, 0.5),
        (0, "model", "tuned", 2, 0.8, None),
        (1, "features", "price", 1, 2.0, None),
    )
    answers = collect_by_key(
        "question_id", assistant.answer_phrasing(spark, data_dir), "answer"
    )
    assert (
        answers[0]
        == "The best model is forest. By mean ROC AUC: forest 0.800, tuned 0.800."
    )
    assert (
        answers[1]
        == "The most influential feature is price. By mean influence: price 2.000."
    )
