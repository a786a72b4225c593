"""Tests for ordinal quality grading, using synthetic texts graded by their ratio of junk words."""

import random

import numpy as np
import pytest

from launchodds.llm.quality import (
    QualityModel,
    cumulative_link_loss,
    fit_quality,
    grade_texts,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records

JUNK_RATIO_BY_GRADE = {1: 0.9, 2: 0.5, 4: 0.2, 5: 0.0}
RATINGS_SCHEMA = "doc_id long, grade int"


def get_grade(doc_id: int) -> int:
    return list(JUNK_RATIO_BY_GRADE)[doc_id % 4]


def generate_graded_text(doc_id: int) -> str:
    junk_count = round(80 * JUNK_RATIO_BY_GRADE[get_grade(doc_id)])
    words = generate_text(doc_id, 80 - junk_count).split() + random.Random(
        doc_id
    ).choices(["buy", "now", "click"], k=junk_count)
    return " ".join(random.Random(doc_id).sample(words, 80))


@pytest.fixture(scope="module")
def training(spark) -> tuple:
    ratings = [(doc_id, get_grade(doc_id)) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 3),
        (200, 3),
        (999, 3),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*map(generate_graded_text, range(200)), None]),
        "grade",
    )
    return docs_df, with_conflicting_columns(
        create_df(spark, ratings, RATINGS_SCHEMA), "text"
    )


@pytest.fixture(scope="module")
def model(training) -> QualityModel:
    return fit_quality(*training)


def test_cumulative_link_loss_and_gradient_match_reference():
    rng = np.random.default_rng(1)
    ranks = np.array([0, 1, 2, 3, 3, 1])
    params = rng.normal(size=9)

    def compute_reference_loss(x: np.ndarray) -> float:
        thresholds = np.cumsum([x[6], *np.exp(x[7:])])
        probabilities = np.diff(
            1 / (1 + np.exp(x[:6, None] - thresholds)), prepend=0, append=1
        )
        return -np.log(probabilities[np.arange(6), ranks]).sum()

    loss, score_grad, threshold_grad = cumulative_link_loss(
        params[:6], ranks, params[6:]
    )
    numerical_grad = [
        (compute_reference_loss(params + step) - compute_reference_loss(params - step))
        / 2e-6
        for step in np.eye(9) * 1e-6
    ]
    assert loss == pytest.approx(compute_reference_loss(params))
    assert [*score_grad, *threshold_grad] == pytest.approx(numerical_grad, abs=1e-6)


def test_predicts_grade_of_unseen_texts(spark, model):
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    holdout_df = create_df(
        spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(1000, 1100)]
    )
    actual = collect_by_key("doc_id", grade_texts(holdout_df, model, min_grade=4))
    assert (
        np.mean(
            [
                abs(row["expected_grade"] - get_grade(doc_id)) < 0.5
                for doc_id, row in actual.items()
            ]
        )
        >= 0.95
    )
    assert all(
        row["keep"] == (get_grade(doc_id) >= 4) for doc_id, row in actual.items()
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs_df, ratings_df = training
    first, second = (
        fit_quality(df, ratings_df, max_examples=40)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(first.weights, second.weights)
    assert (
        0
        < np.count_nonzero(fit_quality(docs_df, ratings_df, max_features=800).weights)
        <= 800
    )


def test_grades_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (1, ""),
        (None, generate_text(1, 50_000)),
        (None, generate_text(1, 50_000)),
    ]
    graded = collect_records(
        grade_texts(with_conflicting_columns(create_df(spark, rows), "keep"), model, 4)
    )
    assert (
        graded[0]["expected_grade"] == graded[1]["expected_grade"]
        and graded[2] == graded[3]
    )
    assert all(
        1 <= row["expected_grade"] <= 5 and 0 <= row["tail_probability"] <= 1
        for row in graded
    )
    assert grade_texts(create_documents_df(spark, []), model, 4).count() == 0


def test_handles_too_few_grades_and_tied_ratings(spark):
    docs_df = create_documents_df(spark, ["one", "two"])

    def predict_first_row(model: QualityModel) -> tuple:
        return tuple(
            grade_texts(docs_df, model, 3)
            .select("expected_grade", "tail_probability", "keep")
            .first()
        )

    assert predict_first_row(
        fit_quality(docs_df, create_df(spark, [], RATINGS_SCHEMA))
    ) == (None, None, True)
    assert predict_first_row(
        fit_quality(docs_df, create_df(spark, [(0, 2)], RATINGS_SCHEMA))
    ) == (2, 0, False)
    assert predict_first_row(
        fit_quality(docs_df, create_df(spark, [(0, 2), (0, 3)], RATINGS_SCHEMA))
    ) == (2.5, 0.5, True)
