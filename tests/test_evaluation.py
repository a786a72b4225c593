"""Tests for approximate metrics, the meta-model and model comparison notes."""

import numpy as np
import pytest

from launchodds.evaluation import metrics
from launchodds.operators.small import literal_table
from tests.support import collect_by_key


def test_mean_roc_curve_uses_max_tpr_on_vertical_segments(spark):
    ranked_rows = [
        ("m", 1, success, 1 - rank / 10)
        for rank, success in enumerate([1, 0, 1, 1, 0, 1])
    ]
    scores_df = literal_table(
        spark, ranked_rows, "model string, fold int, success int, score double"
    )
    curve_df = metrics.compute_mean_roc_curves(
        metrics.compute_score_counts(scores_df), grid_points=5
    )
    assert collect_by_key("fpr", curve_df, "mean_tpr") == {
        0: 0,
        0.25: 0.25,
        0.5: 0.75,
        0.75: 0.75,
        1: 1,
    }
